"""Gaps-and-islands operations on dates and time intervals.

Each window partition has at most one row per day or time bucket, so its size is bounded by the
time range regardless of how many raw rows the group has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, unix_date

from tallymill.functions.dates import time_bucket_index


def label_consecutive_days(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str = "run"
) -> DataFrame:
    """Label each run of consecutive days within a group. ``df`` must have one row per group and day."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn(output_col, unix_date(date_col) - row_number)


def find_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the missing date ranges between a group's rows. ``df`` is as for :func:`label_consecutive_days`."""
    previous_date = lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.withColumn("_previous", previous_date)
        .selectExpr(
            *keys,
            "date_add(_previous, 1) AS gap_start",
            f"date_sub({date_col}, 1) AS gap_end",
            f"datediff({date_col}, _previous) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each group's ``(start, end, weight)`` intervals that are at most ``gap_minutes`` apart.

    Intervals that start in the same time bucket of that length always merge, so they are
    pre-aggregated before sorting. Weights are summed.
    """
    merge_aggs = [
        expr("min(start) AS start"),
        expr("max(end) AS end"),
        expr("sum(weight) AS weight"),
    ]
    bucketed = intervals.groupBy(*keys, time_bucket_index("start", gap_minutes)).agg(
        *merge_aggs
    )
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_interval_flag = expr(
        f"if(start - _reach <= INTERVAL {gap_minutes} MINUTES, 0, 1)"
    )
    return (
        bucketed.withColumn("_reach", max_previous_end)
        .withColumn("_span", F.sum(new_interval_flag).over(window))
        .groupBy(*keys, "_span")
        .agg(*merge_aggs)
        .drop("_span")
    )
