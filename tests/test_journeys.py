"""Tests for ad follow-up sessions and funnels, checked against hand-computed rows and brute-force search."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from tallymill.operators.range_joins import JoinLayout
from tallymill.plans.sessions import duckdb_sql as sql
from tallymill.plans.sessions import funnels, inputs, queries
from tests.support import assert_matches_sql, assert_same_rows, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


def at_hour(hours: float) -> datetime:
    """Return a timestamp offset by `hours` from two days before a DST transition in the session time zone."""
    return datetime(2024, 3, 8) + timedelta(hours=hours)


def write_session_tables(tables_dir, sessions: list[tuple]) -> str:
    return write_tables(
        tables_dir,
        user_session_channel=[
            (user_id, session_id, channel)
            for user_id, session_id, channel, *_ in sessions
        ],
        session_timestamp=[
            (session_id, ts)
            for _, session_id, _, *timestamps in sessions
            for ts in timestamps
        ],
    )


@pytest.fixture(scope="module")
def ads_dir(tmp_path_factory):
    sessions = [
        (1, 10, "search_ads", at_hour(5), at_hour(0), None),
        (1, 10, "organic"),
        (1, 11, "search_ads", at_hour(0)),
        (1, 12, "direct", at_hour(20) - ONE_MICROSECOND),
        (1, 12, "organic"),
        (1, 13, "search_ads", at_hour(20)),
        (1, 14, "direct", at_hour(188) - ONE_MICROSECOND),
        (1, 15, "direct", at_hour(188)),
        (1, 16, "Direct", at_hour(21)),
        (2, 20, "search_ads", at_hour(0)),
        (2, 21, "organic"),
        (2, None, "search_ads", at_hour(0)),
        (None, 30, "search_ads", at_hour(0)),
        (None, 31, "direct", at_hour(1)),
    ]
    return write_session_tables(tmp_path_factory.mktemp("ads"), sessions * 2)


FOLLOW_UPS = [
    (1, 10, at_hour(0), 12, at_hour(20) - ONE_MICROSECOND, "both"),
    (1, 11, at_hour(0), 10, at_hour(0), "both"),
    (1, 11, at_hour(0), 12, at_hour(20) - ONE_MICROSECOND, "both"),
    (1, 13, at_hour(20), 14, at_hour(188) - ONE_MICROSECOND, "both"),
    (2, 20, at_hour(0), None, None, "ad_only"),
    (2, None, None, None, None, "ad_only"),
    (None, 30, at_hour(0), None, None, "ad_only"),
    (1, None, None, 15, at_hour(188), "unpaid_only"),
    (2, None, None, 21, None, "unpaid_only"),
    (None, None, None, 31, at_hour(1), "unpaid_only"),
]
ROWS_WITH_FOLLOW_UP = [(1, 10, at_hour(0)), (1, 11, at_hour(0)), (1, 13, at_hour(20))]
ROWS_WITHOUT_FOLLOW_UP = [row[:3] for row in FOLLOW_UPS if row[5] == "ad_only"]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("outer", FOLLOW_UPS),
        ("inner", [row for row in FOLLOW_UPS if row[5] == "both"]),
        ("left", [row for row in FOLLOW_UPS if row[5] != "unpaid_only"]),
        ("right", [row for row in FOLLOW_UPS if row[5] != "ad_only"]),
        ("semi", ROWS_WITH_FOLLOW_UP),
        ("anti", ROWS_WITHOUT_FOLLOW_UP),
    ],
)
def test_follow_ups_for_each_join_type(spark, ads_dir, tmp_path, how, expected):
    assert_same_rows(
        queries.ad_follow_up_sessions(spark, ads_dir, str(tmp_path), how=how), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/followed_ads"), ROWS_WITH_FOLLOW_UP
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unfollowed_ads"), ROWS_WITHOUT_FOLLOW_UP
    )


def test_rerun_with_custom_join_condition_overwrites_both_outputs(
    spark, ads_dir, tmp_path
):
    queries.ad_follow_up_sessions(spark, ads_dir, str(tmp_path))
    late_condition = "unpaid_start IS NULL OR unpaid_start > ad_start + INTERVAL 7 DAYS"
    result_df = queries.ad_follow_up_sessions(
        spark, ads_dir, str(tmp_path), how="inner", condition=late_condition
    )
    expected_pairs = [(10, 14), (10, 15), (11, 14), (11, 15), (20, 21), (None, 21)]
    assert_same_rows(
        result_df.select("ad_sessionid", "unpaid_sessionid"), expected_pairs
    )
    for name, session_ids in (
        ("followed_ads", [10, 11, 20, None]),
        ("unfollowed_ads", [13, 30]),
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}").select("ad_sessionid"),
            [(session_id,) for session_id in session_ids],
        )


def test_follow_ups_match_sql_with_skewed_user(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    sessions = [
        (
            rng.choice([0, 0, None, session_id % 97]),
            session_id,
            rng.choice(["search_ads", "direct"]),
            at_hour(rng.randrange(900)),
        )
        for session_id in range(6_000)
    ]
    tables_dir = write_session_tables(tmp_path, sessions)
    assert_matches_sql(
        queries.ad_follow_up_sessions(spark, tables_dir), sql.AD_FOLLOW_UPS, tables_dir
    )


def test_funnel_matches_hand_computed_rows(spark, tmp_path):
    sessions = [
        # The first touchpoint is too early to complete the funnel in time; the second meets the time limit exactly.
        (1, 10, "social", at_hour(0), at_hour(1), at_hour(2)),
        (1, 11, "search_ads", at_hour(3)),
        (1, 12, "direct", at_hour(721), at_hour(722)),
        (2, 20, "social", at_hour(0)),
        (2, 20, "search_ads"),
        (2, 21, "direct", at_hour(1)),
        (3, 30, "social", at_hour(0)),
        (3, 31, "search_ads", at_hour(9), at_hour(8)),
        (3, 32, "direct", at_hour(720) + ONE_MICROSECOND, at_hour(4)),
        (4, 40, "search_ads", at_hour(0)),
        (5, 50, "social", None),
        (None, 60, "social", at_hour(0)),
    ]
    tables_dir = write_session_tables(tmp_path / "in", sessions * 2)
    expected = [
        (1, 3, at_hour(1), at_hour(721)),
        (2, 1, at_hour(0), at_hour(0)),
        (3, 2, at_hour(0), at_hour(8)),
    ]
    assert_same_rows(queries.channel_funnel(spark, tables_dir, str(tmp_path)), expected)
    expected_stages = [(1, "social", 3), (2, "search_ads", 2), (3, "direct", 1)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/funnel_stages"), expected_stages)

    queries.channel_funnel(
        spark, tables_dir, str(tmp_path), stages="search_ads,search_ads,email", hours=1
    )
    expected_stages = [(1, "search_ads", 4), (2, "search_ads", 1), (3, "email", 0)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/funnel_stages"), expected_stages)


def test_furthest_funnel_stages_match_brute_force(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    stages = "abac"
    time_limit = timedelta(hours=6)
    touchpoints = [
        (
            rng.choice([0, session_id % 9]),
            session_id,
            rng.choice("abcx"),
            at_hour(rng.randrange(40)),
        )
        for session_id in range(200)
    ]
    expected = []
    for user_id in range(9):
        stage_timestamps = [
            {
                ts
                for row_user_id, _, row_channel, ts in touchpoints
                if (row_user_id, row_channel) == (user_id, channel)
            }
            for channel in stages
        ]
        paths = [
            (-length, path[0], path[-1])
            for length in range(1, len(stages) + 1)
            for path in itertools.product(*stage_timestamps[:length])
            if all(prev_ts < next_ts for prev_ts, next_ts in itertools.pairwise(path))
            and path[-1] - path[0] <= time_limit
        ]
        expected += [
            (user_id, -neg_length, first_ts, last_ts)
            for neg_length, first_ts, last_ts in sorted(paths)[:1]
        ]
    tables = inputs.from_folder(spark, write_session_tables(tmp_path, touchpoints))
    result_df = funnels.find_furthest_stages(
        *tables,
        list(stages),
        time_limit,
        JoinLayout(rows_per_task=10, sample_fraction=1.0),
    )
    assert_same_rows(result_df, expected)
    assert len({stage for _, stage, _, _ in expected}) > 2
