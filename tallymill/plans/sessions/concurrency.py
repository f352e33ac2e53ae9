"""Session concurrency metrics for capacity planning and shared login detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lead, lit, when

from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import add_global_row_number
from tallymill.operators.range_joins import OverlapCondition, count_matches
from tallymill.storage.scratch import materialize, materialize_and_count

_ORIGIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def compute_daily_peaks(timestamps: DataFrame) -> DataFrame:
    """Return ``(day, open_sessions, peak_sessions, peak_ts)`` for each day with an open session.

    A session is open from its first to its last timestamp, inclusive. ``peak_ts`` is the earliest
    time at which the day reaches its peak concurrency. The running sum of open and close events is
    computed over sorted range partitions; only one row per day goes through a single task.
    """
    first_micros, last_micros = (
        f"bigint(CAST({agg_func}(ts) - {_ORIGIN_TIMESTAMP} AS decimal(18, 6)) * 1000000)"
        for agg_func in ("min", "max")
    )
    spans, session_count = materialize_and_count(
        timestamps.dropna(subset=["sessionid", "ts"])
        .groupBy("sessionid")
        .agg(expr(f"{first_micros} AS first"), expr(f"{last_micros} AS last"))
        .drop("sessionid"),
        "session-spans",
    )
    events = spans.selectExpr(
        "stack(2, first, 1L, 1L, last + 1, -1L, 0L) AS (instant, change, opened)"
    )
    # A marker row at midnight captures the day's starting concurrency. It sorts after any events at that instant.
    midnight_markers = events.selectExpr(
        f"instant - pmod(instant, {_MICROS_PER_DAY}) AS instant",
        "0L AS change",
        "NULL AS opened",
    ).distinct()
    # Sort close events first within an instant, so intermediate running sums cannot create a false peak.
    sort_keys = ["instant", asc_nulls_last("opened")]
    running_counts = add_global_row_number(
        events.union(midnight_markers),
        sort_keys,
        "row",
        running_sums={"level": "change"},
        row_count=2 * session_count,
    )
    # Keep only the marker at midnight: the count before that instant's events belongs to the previous day.
    running_counts = running_counts.filter(
        f"pmod(instant, {_MICROS_PER_DAY}) > 0 OR opened IS NULL"
    )
    daily_stats = running_counts.groupBy(
        expr(
            f"int((instant - pmod(instant, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}) AS number"
        )
    ).agg(
        expr(
            f"sum(if(pmod(instant, {_MICROS_PER_DAY}) > 0, opened, if(opened IS NULL, level, 0))) AS open_sessions"
        ),
        expr(
            f"max(struct(level, -pmod(instant, {_MICROS_PER_DAY}) AS earliness)) AS peak"
        ),
        expr("max_by(level, row) AS left_open"),
    )
    # Forward-fill the count of sessions still open across days with no events.
    gap_days = when(
        col("left_open") > 0,
        lead("number").over(Window.orderBy("number")) - col("number") - 1,
    )
    time_of_peak = "if(later = 0, -peak.earliness, 0) * INTERVAL '0.000001' SECOND"
    return (
        daily_stats.withColumn("quiet_days", coalesce(gap_days, lit(0)))
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS later")
        .selectExpr(
            f"date_add(date({_ORIGIN_TIMESTAMP}), number + later) AS day",
            "if(later = 0, open_sessions, left_open) AS open_sessions",
            "if(later = 0, peak.level, left_open) AS peak_sessions",
            f"{_ORIGIN_TIMESTAMP} + make_dt_interval(number + later) + {time_of_peak} AS peak_ts",
        )
        .filter("open_sessions > 0")
    )


def count_concurrent_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return ``(userid, sessionid, session_start, session_end, parallel_sessions)`` per user and session.

    ``parallel_sessions`` counts the user's other sessions that overlap this one, which can indicate a
    shared login. Sessions without a user or timestamp are excluded, and duplicate rows count once.
    Overlaps are counted without generating the pairs, which grow quadratically with the number of
    sessions for a hot key such as a guest account.
    """
    spans = (
        timestamps.dropna(subset=["sessionid", "ts"])
        .groupBy("sessionid")
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"))
    )
    user_spans = join_lookup(
        channels.select("userid", "sessionid").dropna().distinct(), spans, "sessionid"
    )
    sessions = materialize(
        user_spans.select("userid", "sessionid", "session_start", "session_end"),
        "session-spans",
    )
    other_sessions = sessions.selectExpr(
        "userid", "session_start AS other_start", "session_end AS other_end"
    )
    overlap_condition = OverlapCondition(
        "session_start", "session_end", "other_start", "other_end"
    )
    # Every session overlaps itself, so subtract one from the match count.
    match_counts = count_matches(sessions, other_sessions, "userid", overlap_condition)
    return match_counts.selectExpr(
        *sessions.columns, "matches - 1 AS parallel_sessions"
    )
