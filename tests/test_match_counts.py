"""Tests that match counts and running sums scale by adding tasks while keeping task size bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallymill.operators import sizing
from tallymill.operators.ordering import add_global_row_number
from tallymill.operators.range_joins import OverlapCondition, count_matches
from tests.support import assert_same_rows, make_df, collect_rows
from tests.test_overlaps import (
    INTERVAL_SCHEMA,
    brute_force_match_counts,
    intervals_overlap,
    generate_interval_tables,
)
from tests.test_range_joins import RANGES, TINY_LAYOUT


def test_running_sum_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 700)
    for options in ({}, {"row_count": 5_000}):
        running_sum_df = add_global_row_number(
            spark.range(10_000),
            ["id"],
            "place",
            running_sums={"so_far": "id"},
            **options,
        )
        assert_same_rows(
            running_sum_df, [(n, n + 1, n * (n + 1) // 2) for n in range(10_000)]
        )
        partition_stats_df = (
            running_sum_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count("*"), F.max("so_far"))
        )
        assert (
            max(row_count for _, row_count, _ in collect_rows(partition_stats_df))
            <= 700
        )


def test_overlap_counts_match_brute_force_for_hot_and_cold_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    left_rows, right_rows = generate_interval_tables()
    condition = OverlapCondition("low", "high", "opens", "closes")
    counts_df = count_matches(
        make_df(spark, left_rows, RANGES),
        make_df(spark, right_rows, INTERVAL_SCHEMA),
        "key",
        condition,
        layout=TINY_LAYOUT,
    )
    assert_same_rows(
        counts_df,
        brute_force_match_counts(
            left_rows, right_rows, lambda *pair: intervals_overlap(*pair, True)
        ),
    )
