import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallymill.operators import range_joins
from tallymill.operators.range_joins import (
    JOIN_TYPES,
    BandCondition,
    JoinLayout,
    as_of_join,
    conditional_join,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, collect_rows

TINY_LAYOUT = JoinLayout(
    busy_rows=8, bucket_rows=3, rows_per_task=10, sample_fraction=1.0
)
ROW_COUNTS_BY_KEY = {
    "busy on both sides": (50, 60),
    "busy on the left": (40, 2),
    "busy on the right": (2, 40),
    "only on the left": (20, 0),
    "only on the right": (0, 20),
    None: (20, 20),
    **{f"quiet {i}": (i % 4, i % 5) for i in range(20)},
}
RANGES = "key string, low int, high int, a int"
POINTS = "key string, at int, b int"


def generate_ranges_and_points() -> tuple[list[tuple], list[tuple]]:
    """Generate low-cardinality rows so that ties, duplicates, nulls, and empty and reversed ranges are common."""
    rng = random.Random(5)
    values = [None, *range(12), 7, 7, 7]
    tags = [None, 0, 1, 1]
    ranges = [
        (key, *rng.choices(values, k=2), rng.choice(tags))
        for key in ROW_COUNTS_BY_KEY
        for _ in range(ROW_COUNTS_BY_KEY[key][0])
    ]
    points = [
        (key, rng.choice(values), rng.choice(tags))
        for key in ROW_COUNTS_BY_KEY
        for _ in range(ROW_COUNTS_BY_KEY[key][1])
    ]
    return ranges + ranges[:9], points


def nested_loop_join(
    left: list[tuple], right: list[tuple], predicate, how: str
) -> list[tuple]:
    def is_match(left_row: tuple, right_row: tuple) -> bool:
        return (
            left_row[0] is not None
            and left_row[0] == right_row[0]
            and predicate(left_row, right_row)
        )

    if how in ("semi", "anti"):
        return [
            left_row
            for left_row in left
            if any(is_match(left_row, right_row) for right_row in right)
            == (how == "semi")
        ]
    rows = [
        (*left_row, *right_row[1:])
        for left_row in left
        for right_row in right
        if is_match(left_row, right_row)
    ]
    if how in ("left", "full"):
        rows += [
            (*left_row, *[None] * len(right[0][1:]))
            for left_row in nested_loop_join(left, right, predicate, "anti")
        ]
    if how in ("right", "full"):
        unmatched = [
            right_row
            for right_row in right
            if not any(is_match(left_row, right_row) for left_row in left)
        ]
        rows += [
            (right_row[0], *[None] * len(left[0][1:]), *right_row[1:])
            for right_row in unmatched
        ]
    return rows


def in_half_open_range_and_alike(span: tuple, point: tuple) -> bool:
    return (
        None not in (*span, *point)
        and span[1] <= point[1] < span[2]
        and span[3] == point[2]
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_band_join_matches_nested_loop_for_all_skew_patterns(spark, as_if_large, how):
    ranges, points = generate_ranges_and_points()
    band = BandCondition("at", "low", "high", "a = b", include_end=False)
    joined_df = conditional_join(
        make_df(spark, ranges, RANGES),
        make_df(spark, points, POINTS),
        "key",
        band,
        how,
        TINY_LAYOUT,
    )
    assert joined_df.columns == [
        "key",
        "low",
        "high",
        "a",
        *([] if how in ("semi", "anti") else ["at", "b"]),
    ]
    assert_same_rows(
        joined_df, nested_loop_join(ranges, points, in_half_open_range_and_alike, how)
    )


@pytest.mark.parametrize("how", ["full", "anti"])
def test_band_join_supports_points_on_left(spark, how):
    ranges, points = generate_ranges_and_points()
    band = BandCondition(
        "at", "low", "high", "a = b", include_end=False, point_on_left=True
    )
    joined_df = conditional_join(
        make_df(spark, points, POINTS),
        make_df(spark, ranges, RANGES),
        "key",
        band,
        how,
        TINY_LAYOUT,
    )
    expected = nested_loop_join(
        points,
        ranges,
        lambda point, span: in_half_open_range_and_alike(span, point),
        how,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    ("condition", "plain"),
    [
        (
            BandCondition("at", "low", "high", include_start=False),
            "at > low AND at <= high",
        ),
        (BandCondition("at", start="low"), "at >= low"),
        (BandCondition("string(at)", end="string(high)"), "string(at) <= string(high)"),
        (
            BandCondition("sqrt(at - 2)", "-0D * low", "sqrt(high - 5)"),
            "sqrt(at - 2) BETWEEN -0D * low AND sqrt(high - 5)",
        ),
        ("(low + at) % 5 = 0 OR a IS NULL", "(low + at) % 5 = 0 OR a IS NULL"),
    ],
)
def test_matches_native_join_for_open_bounds_strings_nan_and_arbitrary_conditions(
    spark, condition, plain
):
    ranges, points = generate_ranges_and_points()
    left_df = make_df(spark, ranges, RANGES)
    right_df = make_df(spark, points, POINTS).withColumnRenamed("key", "other")
    joined_df = conditional_join(
        left_df, right_df, {"key": "other"}, condition, "outer", TINY_LAYOUT
    )
    assert_same_rows(
        joined_df,
        collect_rows(
            left_df.join(right_df, expr(f"key = other AND ({plain})"), "outer")
        ),
    )


@pytest.mark.parametrize("layout", [TINY_LAYOUT, JoinLayout()])
def test_supports_composite_key_and_dataframe_column_references(spark, layout):
    ranges, points = generate_ranges_and_points()
    left_df = make_df(spark, ranges, RANGES)
    right_df = make_df(spark, points, "other string, at int, b bigint")
    within_tolerance = F.abs(left_df.low - right_df.at) <= 1
    joined_df = conditional_join(
        left_df, right_df, {"key": "other", "a": "b"}, within_tolerance, "left", layout
    )
    assert_same_rows(
        joined_df,
        collect_rows(
            left_df.join(
                right_df, expr("key = other AND a = b") & within_tolerance, "left"
            )
        ),
    )


def test_band_join_supports_no_join_key_and_empty_inputs(spark):
    ranges_df = spark.range(5).selectExpr("id * 10 AS low")
    points_df = spark.range(0, 30, 4).toDF("at")
    band = BandCondition("at", "low", "low + 4")
    expected = [(0, 0), (0, 4), (10, 12), (20, 20), (20, 24), (30, None), (40, None)]
    assert_same_rows(conditional_join(ranges_df, points_df, [], band, "left"), expected)
    assert_same_rows(
        conditional_join(ranges_df, points_df.limit(0), [], band, "anti"),
        collect_rows(ranges_df),
    )
    assert (
        collect_rows(
            conditional_join(ranges_df.limit(0), points_df.limit(0), [], band, "full")
        )
        == []
    )


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate row pairs compared per task in each bucket join."""
    pair_counts = []
    original_join = range_joins.skew_join

    def join_and_count_pairs(*args):
        candidates_df = original_join(*args)
        pair_counts.append(
            [
                count
                for _, count in collect_rows(
                    candidates_df.groupBy(spark_partition_id()).count()
                )
            ]
        )
        return candidates_df

    monkeypatch.setattr(range_joins, "skew_join", join_and_count_pairs)
    return pair_counts


def test_hot_key_is_spread_across_tasks_with_bounded_candidate_pairs(
    spark, as_if_large, meetings
):
    # The points get progressively sparser, so no fixed bucket width would suit them all.
    ranges_df = spark.range(30_000).selectExpr(
        "7 AS key", "id * id AS low", "(id + 2) * (id + 2) AS high"
    )
    points_df = spark.range(30_002).selectExpr("7 AS key", "id * id AS at")
    assert (
        conditional_join(
            ranges_df, points_df, "key", BandCondition("at", "low", "high")
        ).count()
        == 90_000
    )
    (pairs_per_task,) = meetings
    assert sum(pairs_per_task) < 30_000 * (3 + 2 * JoinLayout.bucket_rows) and max(
        pairs_per_task
    ) < 0.4 * sum(pairs_per_task)


def test_many_ranges_matching_one_point_are_spread_across_tasks(
    spark, as_if_large, meetings
):
    ranges_df = spark.range(40_000).selectExpr("7 AS key", "0 AS low")
    points_df = make_df(spark, [(7, 1)], "key int, at int")
    joined_df = conditional_join(
        ranges_df,
        points_df,
        "key",
        BandCondition("at", "low"),
        layout=JoinLayout(rows_per_task=500),
    )
    assert joined_df.count() == 40_000
    assert max(meetings[0]) < 0.4 * 40_000


def test_existence_join_short_circuits_after_first_buckets_of_long_range(
    spark, meetings
):
    ranges_df, points_df = (
        spark.range(20_000).selectExpr("7 AS key", f"id AS {name}")
        for name in ("low", "at")
    )
    band = BandCondition(
        "at", "low", also="low >= 3 OR at = 19999", include_start=False
    )
    assert collect_rows(
        conditional_join(ranges_df, points_df, "key", band, "anti")
    ) == [(7, 19_999)]
    assert sum(map(sum, meetings)) < 20_000 * (3 + 2 * JoinLayout.bucket_rows)


def test_join_without_skew_shuffles_each_side_once(spark, as_if_large):
    left_df, right_df = (
        spark.range(3_000).selectExpr("id % 500 AS key", f"id AS {name}")
        for name in ("low", "at")
    )
    plan = get_executed_plan(
        conditional_join(
            left_df, right_df, "key", BandCondition("at", "low", "low + 600"), "full"
        )
    )
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Join") == 1


def test_rejects_invalid_join_arguments(spark):
    df = spark.range(1).selectExpr("id", "id AS at")
    with pytest.raises(ValueError, match="join type"):
        conditional_join(df, df, "id", "true", "cross")
    with pytest.raises(ValueError, match="pair all rows"):
        conditional_join(df, df.toDF("a", "b"), [], "id < a")
    with pytest.raises(ValueError, match="columns at"):
        conditional_join(df, df, "id", "true")


@pytest.mark.parametrize("layout", [TINY_LAYOUT, JoinLayout()])
@pytest.mark.parametrize(
    ("forward", "strict"), [(False, False), (False, True), (True, False), (True, True)]
)
def test_as_of_join_matches_nested_loop(spark, as_if_large, forward, strict, layout):
    left, right = generate_ranges_and_points()

    def find_nearest(key: str, time: int) -> tuple:
        key_matches = [
            (at, b)
            for right_key, at, b in right
            if None not in (key, time, at) and right_key == key
        ]
        candidates = [
            (at, b)
            for at, b in key_matches
            if (at > time if forward else at < time) or at == time and not strict
        ]
        ranked = sorted(
            candidates,
            key=lambda row: (row[0], -1 if row[1] is None else row[1]),
            reverse=not forward,
        )
        return ranked[0] if ranked else (None, None)

    joined_df = as_of_join(
        make_df(spark, left, RANGES),
        make_df(spark, right, POINTS),
        "key",
        "low",
        "at",
        forward,
        strict,
        layout,
    )
    assert Counter(collect_rows(joined_df)) == Counter(
        (*row, *find_nearest(*row[:2])) for row in left
    )


def test_as_of_join_carries_match_forward_across_hot_key_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    left_df = spark.range(50_000).selectExpr("7 AS key", "id")
    right_df = make_df(spark, [(7, 10)], "key int, at bigint")
    joined_df = as_of_join(left_df, right_df, "key", "id", "at")
    partition_counts = collect_rows(
        joined_df.groupBy(spark_partition_id()).agg(F.count("*"), F.count("at"))
    )
    assert (
        sum(matched for _, _, matched in partition_counts) == 49_990
        and max(total for _, total, _ in partition_counts) < 20_000
    )
