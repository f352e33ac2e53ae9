"""Analyses of raw delivered files, before a schema is applied."""
