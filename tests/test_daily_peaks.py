"""Tests for daily peak concurrency when the session starts and ends at one timestamp span several tasks."""

from datetime import date, datetime, timedelta

from tallymill.operators import sizing
from tallymill.plans.sessions.concurrency import compute_daily_peaks
from tests.support import assert_same_rows, make_input_df
from tests.workload import run_and_trace, get_shuffle_nodes


def test_computes_peaks_with_bounded_task_size_when_sessions_end_and_start_at_midnight(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 800)
    midnight = datetime(2024, 1, 2)
    microsecond = timedelta(microseconds=1)
    intervals = [
        (midnight - n * microsecond, midnight - microsecond) for n in range(1, 2_001)
    ]
    intervals += [(midnight, midnight + n * microsecond) for n in range(500)]
    intervals += [
        (midnight + n * microsecond, midnight + (n + 1) * microsecond)
        for n in range(1_000, 2_500, 3)
    ]
    timestamps_df = make_input_df(
        spark,
        "session_timestamp",
        [(n, ts) for n, interval in enumerate(intervals) for ts in interval],
    )
    peaks_df, nodes = run_and_trace(spark, lambda: compute_daily_peaks(timestamps_df))
    expected = [
        (date(2024, 1, 1), 2_000, 2_000, midnight - microsecond),
        (date(2024, 1, 2), 1_000, 500, midnight),
    ]
    assert_same_rows(peaks_df, expected)
    assert max(node.rows / node.partitions for node in get_shuffle_nodes(nodes)) <= 800
