"""Analyses, organized as one package per domain.

Each analysis is a function from DataFrames to a DataFrame. In each package, ``queries`` binds the analyses to
a directory of input tables, and ``duckdb_sql`` defines the expected results in plain SQL for the tests.
"""
