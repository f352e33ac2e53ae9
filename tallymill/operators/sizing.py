"""Partition sizing by row count, for stages that hold a task's rows in memory.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle
partition count. Narrow rows need many times their compressed size once they are sorted or grouped.
"""

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough partitions for at most about ``ROWS_PER_TASK`` rows each, using all cores unless the input is small."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 100 * row_count // ROWS_PER_TASK
    )
    return max(min_partitions, row_count // ROWS_PER_TASK + 1)


def repartition_by_size(
    df: DataFrame, row_count: int, *keys: str | Column
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``. Aggregations and windows within those keys need no further shuffle."""
    return df.repartition(estimate_partition_count(df.sparkSession, row_count), *keys)
