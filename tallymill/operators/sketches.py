"""Fixed-size, mergeable sketches that can be stored in place of the rows they summarize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# Counters per frequent-items sketch. Keeps the count error below 0.025% of the total row count.
MAX_TRACKED_VALUES = 12_000
_MERGE_TASKS = 256


def build_hll_sketch(column: str) -> Column:
    """Aggregate values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, HLL_PRECISION)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of the non-null rows, with ``rows_estimate``.

    Each task keeps a fixed number of counters. The sketches are merged in two stages so that no
    single task receives a sketch from every other task.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must be from 0.001 to 1.")
    max_results = 2 * round(1 / min_share)
    partial_sketches = (
        df.filter(isnotnull(column))
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_VALUES}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    # Group by a constant so that empty input yields no row; approx_top_k_combine cannot handle empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch"),
        expr("sum(total) AS total"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {max_results}))"
        )
        .filter(f"count >= {min_share} * total")
        .selectExpr(f"item AS {column}", "count AS rows_estimate")
    )
