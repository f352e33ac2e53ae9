"""Date and time expressions that return null for invalid input and ignore the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to an instant, which
shifts times that fall in a daylight-saving gap. These expressions use wall-clock time throughout.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def parse_yyyymmdd(column: str) -> Column:
    """Parse an eight-digit ``yyyymmdd`` integer as a date, or return null if it is invalid."""
    return expr(f"""if({column} BETWEEN 10000101 AND 99991231,
               date(try_make_timestamp_ntz(
                   {column} div 10000, {column} div 100 % 100, {column} % 100, 0, 0, 0)),
               NULL)""")


def parse_iso_date(column: str) -> Column:
    """Parse a string in strict ``yyyy-MM-dd`` format as a date, or return null if it is invalid."""
    return expr(
        rf"if({column} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({column} AS date), NULL)"
    )


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(column, "week")


def epoch_day(column: str) -> Column:
    """Return the number of days since 1970-01-01, for window ranges and date arithmetic."""
    return expr(f"unix_date(date({column}))")


def month_index(column: str) -> Column:
    """Return the number of months since year 0, a cheap grouping key where ``+ 1`` is the next month."""
    return expr(f"year({column}) * 12 + month({column}) - 1")


def format_month_index(column: str) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return expr(
        f"date_format(make_date({column} div 12, {column} % 12 + 1, 1), 'yyyy-MM')"
    )


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"CAST(date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}), 0, 0)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with microsecond precision."""
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def time_bucket_index(column: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide bucket that contains a timestamp, counted from year 1."""
    return expr(f"""(CAST(datediff(date({column}), DATE'0001-01-01') AS bigint) * 1440
             + hour({column}) * 60 + minute({column})) div {minutes}""")
