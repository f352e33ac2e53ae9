import csv
from datetime import datetime, timedelta

import pytest

from tallymill.plans.sessions import activity, automation, inputs, queries, views
from tallymill.plans.sessions.duckdb_sql import NUMBERED_LOG
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql,
    write_tables,
)

NEW_YEAR = datetime(2024, 1, 1)


def test_exported_files_in_name_order_match_numbered_log(
    spark, odd_dir, as_if_large, tmp_path
):
    for _ in range(2):
        queries.session_log_export(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / "session_log").glob("part-*"))
    exported_rows = [
        row
        for file in files
        for row in csv.reader(file.read_text(encoding="utf-8").splitlines())
    ]

    def format_csv_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return "" if value is None else str(value)

    assert len(files) > 1
    assert exported_rows == [
        list(map(format_csv_value, row))
        for row in sorted(collect_rows(run_sql(NUMBERED_LOG, odd_dir)))
    ]


def test_views_are_replaced_and_column_names_are_case_insensitive(spark, odd_dir):
    views.ask(*inputs.from_folder(spark, odd_dir), views.USERS_PER_CHANNEL)
    channels_df = make_input_df(spark, "user_session_channel", [(1, 5, "email")]).toDF(
        "UserId", "SESSIONID", "Channel"
    )
    timestamps_df = make_input_df(spark, "session_timestamp", [(5, NEW_YEAR)]).toDF(
        "sessionID", "TS"
    )
    assert collect_rows(
        views.ask(channels_df, timestamps_df, views.MONTHLY_USERS_NEWEST_FIRST)
    ) == [("2024-01", 1)]
    assert collect_rows(spark.table("user_session_channel")) == [(1, 5, "email")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "Pacific/Apia"])
def test_monthly_users_is_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    channels_df = make_input_df(spark, "user_session_channel", [(1, 5, "email")])
    timestamps_df = make_input_df(
        spark, "session_timestamp", [(5, NEW_YEAR - timedelta(microseconds=1))]
    )
    assert collect_rows(activity.monthly_users(channels_df, timestamps_df)) == [
        ("2023-12", 1)
    ]


def test_detects_each_automation_pattern_without_flagging_humans(spark, tmp_path):
    hour, day = timedelta(hours=1), timedelta(days=1)
    scenarios = {
        "commuter": [
            [NEW_YEAR + day * i + 8 * hour, NEW_YEAR + day * i + 17 * hour]
            for i in range(25)
        ],
        "re-sent rows": [[NEW_YEAR] * 700],
        "hours_in_a_day": [[NEW_YEAR + hour * i] for i in range(20)],
        "events_in_an_hour": [[NEW_YEAR + timedelta(seconds=i) for i in range(700)]],
        "days_in_a_session": [[NEW_YEAR + day * i for i in range(12)]],
        "sessions_in_a_day": [[NEW_YEAR + timedelta(minutes=i)] for i in range(40)],
        "sessions_at_once": [
            [NEW_YEAR + timedelta(minutes=i), NEW_YEAR + timedelta(minutes=30)]
            for i in range(8)
        ],
    }
    sessions = [
        (user, 100 * user + i, times)
        for user, user_sessions in enumerate(scenarios.values())
        for i, times in enumerate(user_sessions)
    ]
    rows_with_nulls = [(None, 0, None), (9, None, None)]
    input_dir = write_tables(
        tmp_path,
        user_session_channel=[(user, session, "email") for user, session, _ in sessions]
        + rows_with_nulls,
        session_timestamp=[
            (session, ts) for _, session, times in sessions for ts in [*times, None]
        ],
    )
    scores_df = queries.automated_user_detection(spark, input_dir)
    assert_same_rows(
        scores_df.filter("is_automated").select("entity", "entity_id", "reason"),
        [("user", user, name) for user, name in enumerate(scenarios) if user > 1]
        + [
            ("session", 300, "events_in_an_hour"),
            ("session", 400, "days_in_a_session"),
        ],
    )
    assert collect_rows(queries.human_monthly_active_users(spark, input_dir)) == [
        (None, 2),
        ("2024-01", 2),
    ]


def test_sums_events_across_user_sessions_and_flags_shared_session_instead_of_its_users(
    spark, tmp_path
):
    bot_sessions = [
        (
            1,
            session,
            [NEW_YEAR + timedelta(seconds=100 * session + i / 5) for i in range(500)],
        )
        for session in range(25)
    ]
    human_session = (2, 200, [NEW_YEAR])
    input_dir = write_tables(
        tmp_path,
        user_session_channel=[
            (user, session, "ads")
            for user, session, _ in [*bot_sessions, human_session]
        ]
        + [(user, 100, "ads") for user in range(2, 5002)],
        session_timestamp=[
            (session, ts)
            for _, session, times in [*bot_sessions, human_session]
            for ts in times
        ]
        + [(100, NEW_YEAR)],
    )
    flagged_df = queries.automated_user_detection(spark, input_dir).filter(
        "is_automated"
    )
    assert_same_rows(
        flagged_df.select(
            "entity", "entity_id", "reason", "events_in_an_hour", "users_in_a_session"
        ),
        [
            ("user", 1, "events_in_an_hour", 12_500, 0),
            ("session", 100, "users_in_a_session", 1, 5_000),
        ],
    )
    assert collect_rows(queries.human_monthly_active_users(spark, input_dir)) == [
        ("2024-01", 1)
    ]


def test_scores_are_unique_per_entity_and_flag_rate_is_low(
    spark, data_dir, typical_dir
):
    scores_df = queries.automated_user_detection(spark, data_dir)
    scores = collect_rows(
        scores_df.select("entity", "entity_id", "score", "is_automated")
    )
    assert len({row[:2] for row in scores}) == len(scores)
    assert all(
        0 < score < 1 and is_automated == (score >= 0.5)
        for _, _, score, is_automated in scores
    )
    if data_dir == typical_dir:
        assert 0 < sum(row[3] for row in scores) < 0.01 * len(scores)


def test_automation_thresholds_can_be_lowered(spark):
    channels_df = make_input_df(spark, "user_session_channel", [(1, 5, "email")])
    timestamps_df = make_input_df(
        spark, "session_timestamp", [(5, NEW_YEAR), (5, NEW_YEAR + timedelta(hours=1))]
    )
    scores_df = automation.score_behaviour(
        channels_df, timestamps_df, automation.AutomationThresholds(hours_in_a_day=2)
    )
    assert collect_rows(scores_df.select("score", "is_automated")) == [(0.5, True)] * 2
