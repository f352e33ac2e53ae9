"""Tests for channel reports on skewed session keys, mixed with normal and malformed sessions."""

from datetime import datetime

import pytest

from tallymill.plans.sessions import channels, duckdb_sql
from tallymill.plans.sessions import queries as sessions
from tests.support import assert_matches_sql, write_tables

REPORTS = [
    (sessions.channel_attribution, duckdb_sql.ATTRIBUTION),
    (sessions.monthly_channel_users, duckdb_sql.MONTH_AND_CHANNEL_TOTALS),
]
CHANNELS = ["ads", "Ads", "", None, "email"]
JAN, FEB, MAR = (datetime(2024, month, 5) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic skewed sessions: 1 has many users, 2 has many duplicate rows, and 3 has only a null timestamp."""
    hot_key_rows = range(2 * channels.CROWDED_SESSION_ROWS)
    channel_rows = [
        *((i % 997 or None, 1, CHANNELS[i % 5]) for i in hot_key_rows),
        *((7, 2, CHANNELS[i % 2]) for i in hot_key_rows),
        *((i, 3, "ads") for i in hot_key_rows),
        *((i % 9, None, "ads") for i in hot_key_rows),
        *(
            (session_id % 40, session_id, CHANNELS[session_id % 5])
            for session_id in range(10, 400)
        ),
        *(
            (session_id % 40, session_id, CHANNELS[session_id % 3])
            for session_id in range(10, 400, 4)
        ),
        *(
            (session_id % 7 or None, session_id, CHANNELS[session_id % 5])
            for session_id in range(10, 400, 6)
        ),
    ]
    timestamp_rows = [
        (1, JAN),
        (1, FEB),
        (1, FEB),
        (1, None),
        (2, MAR),
        (3, None),
        (None, JAN),
    ]
    timestamp_rows += [
        (session_id, [JAN, FEB, MAR, None][session_id % 7 % 4])
        for session_id in range(20, 420)
    ]
    timestamp_rows += [(session_id, MAR) for session_id in range(20, 420, 9)]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        data_dir, user_session_channel=channel_rows, session_timestamp=timestamp_rows
    )


@pytest.mark.parametrize(
    ("report", "statement"), REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
class TestReports:
    def test_matches_sql_for_skewed_and_normal_sessions(
        self, spark, crowded_dir, report, statement
    ):
        assert_matches_sql(report(spark, crowded_dir), statement, crowded_dir)

    def test_matches_sql_without_broadcast_joins(
        self, spark, crowded_dir, as_if_large, report, statement
    ):
        assert_matches_sql(report(spark, crowded_dir), statement, crowded_dir)

    def test_skew_threshold_does_not_affect_results(
        self, spark, crowded_dir, monkeypatch, report, statement
    ):
        monkeypatch.setattr(channels, "CROWDED_SESSION_ROWS", 10**9)
        assert_matches_sql(report(spark, crowded_dir), statement, crowded_dir)
