"""Tests for the bot detection signals and their shuffle cost."""

import pytest

from tallymill.operators import sizing
from tallymill.plans.sessions.automation import score_behaviour, exclude_automated
from tests.support import assert_same_rows
from tests.workload import run_and_trace, get_shuffle_nodes

NUM_SESSIONS = 6_000


def session_tables(spark):
    """Build channel and timestamp tables with two sessions per user, each active at 00:00, 01:00 and the next 00:00."""
    channels_df = spark.range(NUM_SESSIONS).selectExpr(
        "id div 2 AS userid", "id AS sessionid"
    )
    hours_df = channels_df.selectExpr("sessionid", "explode(array(0, 1, 24)) AS hours")
    return channels_df, hours_df.selectExpr(
        "sessionid", "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, hours) AS ts"
    )


def test_exclude_automated_keeps_human_sessions_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2_000)
    channels_df, timestamps_df = session_tables(spark)
    human_df, nodes = run_and_trace(
        spark,
        lambda: exclude_automated(
            channels_df, score_behaviour(channels_df, timestamps_df)
        ),
    )
    assert human_df.count() == NUM_SESSIONS
    assert (
        max(node.rows / node.partitions for node in get_shuffle_nodes(nodes)) <= 2_000
    )


def test_all_signals_share_shuffles(spark, as_if_large):
    scores_df, nodes = run_and_trace(
        spark, lambda: score_behaviour(*session_tables(spark))
    )
    signals_df = scores_df.drop("entity_id", "score", "is_automated", "reason")
    assert_same_rows(
        signals_df.groupBy(signals_df.columns).count(),
        [
            ("session", 3, 2, 2, 1, 2, 0, 0, 1, NUM_SESSIONS),
            ("user", 6, 2, 2, 2, 2, 2, 2, 0, NUM_SESSIONS // 2),
        ],
    )
    assert len(get_shuffle_nodes(nodes)) <= 9


def test_each_table_is_shuffled_by_session_only_once(spark, as_if_large):
    channels_df, timestamps_df = session_tables(spark)
    _, nodes = run_and_trace(spark, lambda: score_behaviour(channels_df, timestamps_df))
    by_session = 4 * NUM_SESSIONS
    by_user_hour = 3 * NUM_SESSIONS
    by_user = 3 * NUM_SESSIONS // 2
    sample = NUM_SESSIONS // 10
    assert (
        sum(node.rows for node in get_shuffle_nodes(nodes))
        <= by_session + by_user_hour + by_user + sample
    )


@pytest.mark.parametrize("seconds, users", [(72_000, 1), (1, 40_000)])
def test_scores_skewed_session_alongside_normal_sessions(
    spark, as_if_large, seconds, users
):
    channels_df, timestamps_df = session_tables(spark)
    hot_users_df = spark.range(users).selectExpr("id AS userid", "-1L AS sessionid")
    hot_events_df = spark.range(seconds).selectExpr(
        "-1L AS sessionid",
        "TIMESTAMP_NTZ'2024-02-01' + make_dt_interval(0, 0, 0, id) AS ts",
    )
    scores_df = score_behaviour(
        channels_df.union(hot_users_df).union(hot_users_df),
        timestamps_df.union(hot_events_df).union(hot_events_df),
    )
    active_hours = (seconds + 3_599) // 3_600
    peak_hourly_events = min(seconds, 3_600)
    assert_same_rows(
        scores_df.filter("entity_id <= 0").drop("score", "is_automated", "reason"),
        [
            (
                "session",
                -1,
                seconds,
                1,
                active_hours,
                peak_hourly_events,
                1,
                0,
                0,
                users,
            ),
            ("session", 0, 3, 2, 2, 1, 2, 0, 0, 1),
            (
                "user",
                0,
                seconds + 6,
                3,
                max(active_hours, 2),
                max(peak_hourly_events, 2),
                2,
                2,
                2,
                0,
            ),
        ],
    )
