"""Temporary column names that cannot collide with a caller's columns."""

from pyspark.sql import DataFrame


def unused_column_name(df: DataFrame) -> str:
    """Return a name that needs no quoting and is longer than every column name in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)
