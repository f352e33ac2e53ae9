"""Tests for interval overlap joins, match counts, and the two reports built on them. Vendor names are fictional."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallymill.operators.range_joins import (
    JOIN_TYPES,
    BandCondition,
    OverlapCondition,
    conditional_join,
    count_matches,
)
from tallymill.plans.freight import queries as freight
from tallymill.plans.sessions import queries as sessions
from tests.support import assert_same_rows, make_df, collect_rows, write_tables
from tests.test_range_joins import (
    POINTS,
    RANGES,
    TINY_LAYOUT,
    nested_loop_join,
    generate_ranges_and_points,
)

INTERVAL_SCHEMA = "key string, opens int, closes int, b int"


def generate_interval_tables() -> tuple[list[tuple], list[tuple]]:
    ranges, points = generate_ranges_and_points()
    rng = random.Random(8)
    return ranges, [
        (key, start, rng.choice([None, start, *range(12)]), b)
        for key, start, b in points
    ]


def intervals_overlap(left_row: tuple, right_row: tuple, include_end: bool) -> bool:
    if None in (*left_row[1:3], *right_row[1:3]):
        return False
    return bool(
        {*range(left_row[1], left_row[2] + include_end)}
        & {*range(right_row[1], right_row[2] + include_end)}
    )


def brute_force_match_counts(
    left: list[tuple], right: list[tuple], predicate
) -> list[tuple]:
    return [
        (*left_row, len(nested_loop_join([left_row], right, predicate, "inner")))
        for left_row in left
    ]


@pytest.mark.parametrize(
    ("how", "include_end"), list(zip(JOIN_TYPES, [True, False] * 3))
)
def test_overlap_join_matches_nested_loop_for_all_skew_patterns(
    spark, as_if_large, how, include_end
):
    def overlaps_with_equal_tag(left_row: tuple, right_row: tuple) -> bool:
        return (
            intervals_overlap(left_row, right_row, include_end)
            and left_row[3] is not None
            and left_row[3] == right_row[3]
        )

    left, right = generate_interval_tables()
    overlap = OverlapCondition("low", "high", "opens", "closes", "a = b", include_end)
    joined_df = conditional_join(
        make_df(spark, left, RANGES),
        make_df(spark, right, INTERVAL_SCHEMA),
        "key",
        overlap,
        how,
        TINY_LAYOUT,
    )
    assert_same_rows(
        joined_df, nested_loop_join(left, right, overlaps_with_equal_tag, how)
    )


@pytest.mark.parametrize("include_end", [True, False])
def test_overlap_counts_match_nested_loop(spark, as_if_large, include_end):
    left, right = generate_interval_tables()
    overlap = OverlapCondition(
        "low", "high", "opens", "closes", include_end=include_end
    )
    counts_df = count_matches(
        make_df(spark, left, RANGES),
        make_df(spark, right, INTERVAL_SCHEMA),
        "key",
        overlap,
    )
    assert counts_df.columns == ["key", "low", "high", "a", "matches"]
    assert_same_rows(
        counts_df,
        brute_force_match_counts(
            left, right, lambda *pair: intervals_overlap(*pair, include_end)
        ),
    )


@pytest.mark.parametrize("point_on_left", [False, True])
@pytest.mark.parametrize(
    ("ends", "holds"),
    [
        (
            {"start": "low", "end": "high"},
            lambda low, at, high: None not in (low, high) and low <= at <= high,
        ),
        (
            {
                "start": "low",
                "end": "high",
                "include_start": False,
                "include_end": False,
            },
            lambda low, at, high: None not in (low, high) and low < at < high,
        ),
        ({"start": "low"}, lambda low, at, high: low is not None and low <= at),
        (
            {"end": "high", "include_end": False},
            lambda low, at, high: high is not None and at < high,
        ),
    ],
)
def test_counts_band_matches_with_points_on_either_side(
    spark, ends, holds, point_on_left
):
    def in_band(*pair: tuple) -> bool:
        interval, point = pair[::step]
        return point[1] is not None and holds(interval[1], point[1], interval[2])

    step = -1 if point_on_left else 1
    tables = generate_ranges_and_points()[::step]
    input_dfs = [
        make_df(spark, rows, schema)
        for rows, schema in zip(tables, (RANGES, POINTS)[::step])
    ]
    counts_df = count_matches(
        *input_dfs, "key", BandCondition("at", point_on_left=point_on_left, **ends)
    )
    assert_same_rows(counts_df, brute_force_match_counts(*tables, in_band))


def test_counts_ten_billion_overlaps_without_join_key_or_materializing_pairs(spark):
    left_df = spark.range(100_000).selectExpr("-id AS low", "id AS high")
    overlap = OverlapCondition("low", "high", "opens", "closes")
    right_df = left_df.toDF("opens", "closes")
    assert collect_rows(
        count_matches(left_df, right_df, [], overlap).groupBy("matches").count()
    ) == [(100_000, 100_000)]
    assert collect_rows(
        count_matches(left_df.filter("high = 3"), right_df.limit(0), [], overlap)
    ) == [(-3, 3, 0)]


@pytest.mark.parametrize("as_given", [str, expr])
def test_count_matches_rejects_residual_predicate(spark, as_given):
    band = BandCondition("at", "low", "high", as_given("a = b"))
    with pytest.raises(ValueError, match="without their pairs"):
        count_matches(
            make_df(spark, [], RANGES), make_df(spark, [], POINTS), "key", band
        )


def test_parallel_user_sessions(spark, tmp_path):
    def make_ts(hour: int) -> datetime:
        return datetime(2024, 3, 10, hour)

    user_sessions = [
        (1, 10),
        (1, 10),
        (1, 11),
        (1, 12),
        (1, 13),
        (1, 14),
        (2, 11),
        (None, 10),
        (None, 11),
        (1, None),
    ]
    event_hours = {10: [1, 2, 5], 11: [2], 12: [5, 6], 13: [7, 7], None: [2]}
    input_dir = write_tables(
        tmp_path,
        user_session_channel=[
            (*user_session, "direct") for user_session in user_sessions
        ],
        session_timestamp=[
            (session, make_ts(hour))
            for session in event_hours
            for hour in event_hours[session]
        ]
        + [(14, None)],
    )
    expected = [
        (1, 10, 1, 5, 2),
        (1, 11, 2, 2, 1),
        (1, 12, 5, 6, 1),
        (1, 13, 7, 7, 0),
        (2, 11, 2, 2, 0),
    ]
    assert_same_rows(
        sessions.parallel_user_sessions(spark, input_dir),
        [
            (user, session, make_ts(start), make_ts(end), overlap_count)
            for user, session, start, end, overlap_count in expected
        ],
    )


def test_lane_rate_undercuts(spark, tmp_path):
    def make_date(day: int) -> date:
        return date(2024, 1, day)

    quotes = [
        (1, 2, 50, "Ash"),
        (8, 2, 30, "Ash"),
        (4, 2, 45, "Birch"),
        (8, 2, 30, "Cedar"),
        (2, 3, 1, "Dogwood"),
    ]
    lines = [
        (
            f"On {make_date(day)} the cost per ton from 1 to {arrival} is ${cost}.00 at {vendor}",
        )
        for day, arrival, cost, vendor in quotes
    ]
    input_dir = write_tables(tmp_path, transfer_cost_text=lines)
    columns = [
        "vendor",
        "valid_from",
        "cheaper_rivals",
        "undercut_from",
        "best_rival",
        "best_rival_cost",
    ]
    # Cedar's rate starts on the exclusive end date of Ash's first rate, and an equal price is not an undercut.
    common_expected = [
        ("Birch", make_date(4), 2, make_date(8), "Ash", Decimal(30)),
        ("Ash", make_date(8), 0, None, None, None),
        ("Cedar", make_date(8), 0, None, None, None),
        ("Dogwood", make_date(2), 0, None, None, None),
    ]
    any_saving_df = freight.lane_rate_undercuts(spark, input_dir)
    assert_same_rows(
        any_saving_df.select(columns),
        [
            ("Ash", make_date(1), 1, make_date(4), "Birch", Decimal(45)),
            *common_expected,
        ],
    )
    over_ten_percent_df = freight.lane_rate_undercuts(
        spark, input_dir, least_saving_percent=10.0
    )
    assert_same_rows(
        over_ten_percent_df.select(columns),
        [("Ash", make_date(1), 0, None, None, None), *common_expected],
    )
