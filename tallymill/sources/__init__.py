"""Readers for Parquet tables, text and CSV files, and relational databases."""
