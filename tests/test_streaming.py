"""Tests that streaming queries match batch results regardless of arrival order, batching or restarts."""

import random
from datetime import datetime
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.plans.freight import duckdb_sql as freight_sql
from tallymill.plans.freight.sentences import read_output
from tallymill.sources.tables import read_table, stream_parquet
from tallymill.storage.versioned import VersionedTable
from tallymill.streaming import duckdb_sql as sql
from tallymill.streaming import queries
from tallymill.streaming.sessions import UserVisits
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

STREAMS = {
    queries.stream_station_min_temperature: sql.STATION_MINIMUMS,
    queries.stream_customer_spend_stats: sql.CUSTOMER_SPEND,
    queries.stream_latest_lane_quote: sql.RATE_CARD,
    queries.stream_top_languages: sql.LANGUAGE_RANKINGS,
    queries.stream_monthly_active_users: sql.MONTHLY_USERS,
    queries.stream_channel_hourly_sessions: sql.HOURLY_SESSIONS,
    queries.stream_user_visits: sql.USER_VISITS,
}
STATIC_CHANNEL_QUERIES = {
    queries.stream_channel_hourly_sessions,
    queries.stream_user_visits,
}


def write_incremental_batches(folder, channels_first=False, parts=3):
    """Write the next batch of randomly ordered rows to every table each time the generator is advanced."""
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    if channels_first:
        write_tables(folder, user_session_channel=tables.pop("user_session_channel"))
    for part in range(parts):
        yield write_tables(
            folder, part, **{name: rows[part::parts] for name, rows in tables.items()}
        )


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the sink finished writing a batch."""
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_results_match_batch_after_failure_and_replay(
    spark, stream, tmp_path, monkeypatch
):
    batches = write_incremental_batches(
        tmp_path / "in", stream in STATIC_CHANNEL_QUERIES
    )
    state_dir = tmp_path / "state"

    data_dir = next(batches)
    stream(spark, data_dir, str(state_dir))

    next(batches)
    original_commit = VersionedTable._commit

    def fail_before_result_commit(table, *args, **kwargs):
        if table._path.endswith("/result"):
            raise RuntimeError("lost the machine")
        return original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(VersionedTable, "_commit", fail_before_result_commit)
        stream(spark, data_dir, str(state_dir))
    assert_matches_sql(
        stream(spark, data_dir, str(state_dir)), STREAMS[stream], data_dir
    )

    delete_last_commit(state_dir / "checkpoint")
    next(batches)
    assert_matches_sql(
        stream(spark, data_dir, str(state_dir)), STREAMS[stream], data_dir
    )


def test_long_running_stream_compacts_its_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        VersionedTable,
        "__init__",
        partialmethod(VersionedTable.__init__, max_folders=2),
    )
    *_, data_dir = write_incremental_batches(
        tmp_path / "in", channels_first=True, parts=6
    )
    timestamps_df = stream_parquet(
        spark,
        f"{data_dir}/session_timestamp.parquet",
        "session_timestamp",
        batch_bytes=1,
    )
    job = UserVisits(spark, str(tmp_path / "state"))
    visits_df = job.catch_up(
        read_table(spark, data_dir, "user_session_channel"), timestamps_df
    )
    assert_matches_sql(visits_df, sql.USER_VISITS, data_dir)
    assert (tmp_path / "state" / "checkpoint" / "commits" / "5").exists()
    assert len({Path(file).parents[1] for file in visits_df.inputFiles()}) <= 3


@pytest.mark.parametrize(
    "stream",
    [queries.stream_monthly_active_users, *sorted(STATIC_CHANNEL_QUERIES, key=str)],
)
def test_batch_with_late_data_reads_only_affected_month_partitions(
    spark, stream, tmp_path
):
    history = [(month, datetime(2023, month, 28, 23, 50)) for month in range(1, 13)]
    channels = [(session % 3, session, "ads") for session in range(1, 14)]
    data_dir = write_tables(
        tmp_path / "in", user_session_channel=channels, session_timestamp=history
    )
    stream(spark, data_dir, str(tmp_path / "state"))

    # Corrupt the files in all other month partitions so that reading any of them would fail.
    affected_partitions = {f"period={2023 * 12 + month - 1}" for month in (3, 12)}
    unaffected_files = {
        file: file.read_bytes()
        for file in (tmp_path / "state").glob("*/*/period=*/part-*")
        if file.parent.name not in affected_partitions
    }
    for file in unaffected_files:
        file.write_bytes(b"spoilt")
    write_tables(
        tmp_path / "in",
        1,
        session_timestamp=[
            (2, datetime(2023, 3, 1, 0, 5)),
            (13, datetime(2023, 12, 30)),
        ],
    )
    stream(spark, data_dir, str(tmp_path / "state"))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert len(unaffected_files) >= 10
    assert_matches_sql(
        stream(spark, data_dir, str(tmp_path / "state")), STREAMS[stream], data_dir
    )


def test_each_line_is_written_exactly_once_to_both_sinks_after_replay(spark, tmp_path):
    state_dir = tmp_path / "state"
    for data_dir in write_incremental_batches(tmp_path / "in"):
        records_df = queries.stream_parse_transfer_costs(
            spark, data_dir, str(state_dir)
        )
        assert_matches_sql(records_df, freight_sql.EXTRACTED_FIELDS, data_dir)
        for file_format in ("csv", "json"):
            delete_last_commit(state_dir / f"checkpoint-{file_format}")
    expected_csv_sql = f"SELECT * EXCLUDE (file_format) FROM ({freight_sql.OUTPUTS_READ_BACK}) WHERE file_format = 'csv'"
    assert_matches_sql(
        read_output(spark, str(state_dir), "csv"), expected_csv_sql, data_dir
    )
