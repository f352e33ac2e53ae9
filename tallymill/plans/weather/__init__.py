"""Ingestion, archiving and climate reports for daily weather station readings."""
