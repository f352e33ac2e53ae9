import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallymill.operators.joins import join_lookup, join_nullable_keys, skew_join
from tests.support import assert_same_rows, get_executed_plan, make_df, collect_rows


def nested_loop_join(left_rows, right_rows, how):
    joined_rows = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key is not None and key == right_key
    ]
    matched_keys = {key for key, _, _ in joined_rows}
    if how in ("left", "full"):
        joined_rows += [
            (key, a, None) for key, a in left_rows if key not in matched_keys
        ]
    if how in ("right", "full"):
        joined_rows += [
            (key, None, b) for key, b in right_rows if key not in matched_keys
        ]
    return joined_rows


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_join_matches_nested_loop_join_for_all_skew_patterns(
    spark, as_if_large, how
):
    rng = random.Random(3)
    row_counts_by_key = {
        "hot on both sides": (30, 25),
        "hot on the left": (40, 2),
        "hot on the right": (1, 40),
        "only on the left": (30, 0),
        "only on the right": (0, 30),
        None: (25, 25),
        **{f"rare {i}": (rng.randrange(3), rng.randrange(3)) for i in range(30)},
    }
    left_rows, right_rows = (
        [
            (key, rng.choice([None, 1, 2]))
            for key, counts in row_counts_by_key.items()
            for _ in range(counts[side])
        ]
        for side in (0, 1)
    )
    joined_df = skew_join(
        make_df(spark, left_rows, "key string, a int"),
        make_df(spark, right_rows, "key string, b int"),
        "key",
        how,
        rows_per_task=4,
        sample_fraction=1.0,
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, nested_loop_join(left_rows, right_rows, how))


@pytest.mark.parametrize(
    "hot_row", ["7 AS key, id AS b", "7 AS key, 0 AS b", "int(NULL) AS key, 0 AS b"]
)
def test_skew_join_spreads_hot_keys_duplicates_and_nulls_across_partitions(
    spark, as_if_large, hot_row
):
    left_df = spark.range(100).selectExpr("int(id) AS key", "id AS a")
    right_df = spark.range(0, 64_000, numPartitions=64).selectExpr(*hot_row.split(", "))
    joined_df = skew_join(left_df, right_df, "key", "full", rows_per_task=1000)
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_skew_join_spreads_each_of_many_hot_keys_across_partitions(spark, as_if_large):
    key_expr = "id % 1000 * if(id % 2 = 0, 1, -10000000000) AS key"
    left_df = spark.range(900).selectExpr(key_expr, "id AS a")
    right_df = spark.range(60_000).selectExpr(key_expr, "id AS b")
    joined_df = skew_join(
        left_df, right_df, "key", "full", rows_per_task=4, sample_fraction=1.0
    )
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", "full")))
    key_partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert key_partition_counts_df.agg(F.max("count")).first()[0] < 55


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_skew_join_on_composite_key_with_different_column_names(
    spark, as_if_large, rows_per_task
):
    left_df = spark.range(90).selectExpr(
        "nullif(id % 3, 2) AS day", "nullif(id % 5, 4) AS origin", "id AS a"
    )
    right_df = spark.range(70).selectExpr(
        "id % 2 AS day", "nullif(id % 7, 3) AS destination", "id AS b"
    )
    joined_df = skew_join(
        left_df,
        right_df,
        {"day": "day", "origin": "destination"},
        "full",
        rows_per_task,
        1.0,
    )
    expected_df = spark.sql(
        """SELECT coalesce(l.day, r.day), origin, a, destination, b
           FROM {left} l FULL JOIN {right} r ON l.day = r.day AND origin = destination""",
        left=left_df,
        right=right_df,
    )
    assert joined_df.columns == ["day", "origin", "a", "destination", "b"]
    assert_same_rows(joined_df, collect_rows(expected_df))


def test_skew_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="join type"):
        skew_join(spark.range(1), spark.range(1), "id", "cross")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_lets_aqe_split_skewed_partition(spark, as_if_large, how):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 1) AS key", "xxhash64(id) AS load"
    )
    lookup_df = spark.range(100).groupBy(expr("id % 50 AS key")).count()
    assert "skew=true" in get_executed_plan(
        join_lookup(skewed_df, lookup_df, "key", how)
    )


def test_join_nullable_keys_is_null_safe(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("x", 3)], "key string, a int")
    right_df = make_df(spark, [(None, 10), ("", 20)], "key string, b int")
    joined_df = join_nullable_keys(left_df, right_df, ["key"], "left")
    assert Counter(collect_rows(joined_df)) == Counter(
        [(None, 1, 10), ("", 2, 20), ("x", 3, None)]
    )
