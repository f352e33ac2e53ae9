"""Session reports by acquisition channel. Channel names are case- and whitespace-sensitive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from tallymill.functions.dates import format_month_index, seconds_between
from tallymill.operators.joins import find_hot_keys, join_lookup
from tallymill.operators.ordering import add_lag_columns
from tallymill.operators.pairs import count_cooccurrences
from tallymill.operators.quantiles import describe_groups
from tallymill.plans.sessions.activity import get_known_user_months
from tallymill.plans.sessions.log import seen_sessions
from tallymill.storage.scratch import materialize

CROWDED_SESSION_ROWS = 20_000
_SAMPLE_FRACTION = 0.01


def session_spans(timestamps: DataFrame) -> DataFrame:
    """Return ``(sessionid, first_ts, last_ts)`` for each session with a non-null timestamp."""
    return (
        timestamps.filter("ts IS NOT NULL")
        .groupBy("sessionid")
        .agg(expr("min(ts) AS first_ts"), expr("max(ts) AS last_ts"))
    )


def log_rows_per_channel(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count session log rows per channel, in descending order, without building the row-level join."""
    channel_counts = channels.groupBy("sessionid", "channel").agg(
        expr("count(*) AS listings")
    )
    timestamp_counts = timestamps.groupBy("sessionid").agg(
        expr("count(*) AS sightings")
    )
    return (
        channel_counts.join(timestamp_counts, "sessionid")
        .groupBy("channel")
        .agg(expr("sum(listings * sightings) AS count"))
        .orderBy(desc("count"), "channel")
    )


def monthly_totals(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count distinct users and sessions by month and channel, by month, by channel and overall.

    At each grain, a user or session is counted only in its first (month, channel) cell of the group.
    Subtotals are then plain sums over the cells, which avoids duplicating rows per grain before a
    shuffle. A session with a single joined row is first at every grain, so its ID is set to null and
    it is pre-aggregated. Only the per-cell count of those sessions is shuffled.
    """
    hot_session_ids = _find_hot_sessions(channels)
    regular_rows, hot_rows = _split_by_hot_sessions(channels, hot_session_ids)
    hot_timestamps = timestamps.join(hot_session_ids, "sessionid", "left_semi").hint(
        "rebalance"
    )
    has_multiple_rows = count("*").over(Window.partitionBy("sessionid")) > 1
    cells = (
        get_known_user_months(regular_rows, timestamps)
        .withColumn("sessionid", when(has_multiple_rows, col("sessionid")))
        .unionByName(get_known_user_months(hot_rows, hot_timestamps))
        .selectExpr(
            "stack(2, true, userid, false, sessionid) AS (is_user, id)",
            "month",
            "channel",
        )
        .groupBy("is_user", "id", "month", "channel")
        .agg(expr("count_if(id IS NULL) AS single_sessions"))
    )
    month_window = Window.partitionBy("is_user", "id").orderBy("month", "channel")
    channel_window = Window.partitionBy("is_user", "id").orderBy("channel", "month")
    is_first_by_grain = {
        "month_channel": lit(True),
        "month": ~lag("month").over(month_window).eqNullSafe(col("month")),
        "channel": lag("month").over(channel_window).isNull()
        | ~lag("channel").over(channel_window).eqNullSafe(col("channel")),
        "all": lag("month").over(month_window).isNull(),
    }
    count_exprs = (
        expr(f"count_if(in_{grain} AND id IS NOT NULL) + sum(single_sessions)")
        for grain in is_first_by_grain
    )
    cell_counts = (
        cells.withColumns(
            {f"in_{grain}": is_first for grain, is_first in is_first_by_grain.items()}
        )
        .groupBy("is_user", "month", "channel")
        .agg(array(*count_exprs).alias("credits"))
    )
    grain_index = grouping_id().cast("int")
    user_count, session_count = (
        get(
            array(
                *(
                    F.sum(when(entity_filter, col("credits")[i]))
                    for i in range(len(is_first_by_grain))
                )
            ),
            grain_index,
        )
        for entity_filter in (col("is_user"), ~col("is_user"))
    )
    return (
        cell_counts.cube("month", "channel")
        .agg(
            get(lit(list(is_first_by_grain)), grain_index).alias("grain"),
            user_count.alias("users"),
            session_count.alias("sessions"),
        )
        .select(
            "grain",
            format_month_index("month").alias("month"),
            "channel",
            "users",
            "sessions",
        )
    )


def attribution(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return each user's first-touch and last-touch channel, breaking ties by session ID, then channel.

    One row per (session, user) is flagged while the data is partitioned by session for the join.
    Counting the flags gives the distinct session count, so all aggregates share one shuffle by user.
    Hot sessions are partitioned by user as well, and joined separately.
    """
    spans = session_spans(timestamps)
    hot_session_ids = _find_hot_sessions(channels)
    is_first_row = (
        row_number().over(Window.partitionBy("sessionid", "userid").orderBy("channel"))
        == 1
    )
    regular_rows, hot_rows = (
        df.withColumn("is_marked", is_first_row)
        for df in _split_by_hot_sessions(
            _filter_known_user_and_channel(channels), hot_session_ids
        )
    )
    return (
        regular_rows.join(spans, "sessionid")
        .unionByName(
            join_lookup(
                hot_rows,
                spans.join(hot_session_ids, "sessionid", "left_semi"),
                "sessionid",
            )
        )
        .groupBy("userid")
        .agg(
            expr("min(struct(first_ts AS ts, sessionid, channel)) AS first"),
            expr("max(struct(last_ts AS ts, sessionid, channel)) AS last"),
            expr("count_if(is_marked) AS sessions"),
            expr("bigint(size(collect_set(channel))) AS channels"),
        )
        .selectExpr(
            "userid",
            "first.channel AS first_channel",
            "first.ts AS first_ts",
            "last.channel AS last_channel",
            "last.ts AS last_ts",
            "sessions",
            "channels",
        )
    )


def transitions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count channel transitions between each user's consecutive sessions, including self-transitions."""
    sessions = (
        _filter_known_user_and_channel(channels)
        .groupBy("sessionid", "userid")
        .agg(expr("min(channel) AS to_channel"))
    )
    with_previous_channel = add_lag_columns(
        join_lookup(sessions, session_spans(timestamps), "sessionid"),
        ["userid"],
        ["first_ts", "sessionid"],
        values={"from_channel": "to_channel"},
    )
    transition_counts = (
        with_previous_channel.filter("from_channel IS NOT NULL")
        .groupBy("from_channel", "to_channel")
        .agg(expr("count(*) AS moves"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_channel"))
    return transition_counts.withColumn("move_share", col("moves") / outgoing_total)


def compute_audience_overlap(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the shared user count and Jaccard similarity for each pair of channels with users in common."""
    audiences = (
        seen_sessions(_filter_known_user_and_channel(channels), timestamps)
        .select("userid", "channel")
        .distinct()
    )
    return count_cooccurrences(
        materialize(audiences, "audiences"), "userid", "channel"
    ).selectExpr(
        "first AS channel_a",
        "second AS channel_b",
        "shared AS shared_users",
        "shared / (first_groups + second_groups - shared) AS jaccard",
    )


def compute_duration_stats(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute session duration statistics per channel, in seconds. A bounce is a zero-duration session."""
    durations = session_spans(timestamps).select(
        "sessionid", seconds_between("first_ts", "last_ts").alias("seconds")
    )
    sessions = (
        channels.select("sessionid", "channel").distinct().join(durations, "sessionid")
    )
    return describe_groups(
        sessions, ["channel"], "seconds", tallies={"bounces": "seconds = 0"}
    ).selectExpr(
        "channel",
        "count AS sessions",
        "bounces",
        "mean AS avg_seconds",
        "median AS median_seconds",
        "double(maximum) AS max_seconds",
    )


def _filter_known_user_and_channel(channels: DataFrame) -> DataFrame:
    return channels.filter("userid IS NOT NULL AND channel IS NOT NULL")


def _find_hot_sessions(channels: DataFrame) -> DataFrame:
    """Return a materialized table of the session IDs that have too many rows for a single task.

    Hot keys are detected by sampling. They only affect partitioning, never a report's results.
    """
    session_ids = channels.select("sessionid").filter("sessionid IS NOT NULL")
    hot_keys, _ = find_hot_keys(
        session_ids, session_ids.limit(0), CROWDED_SESSION_ROWS, _SAMPLE_FRACTION
    )
    return hot_keys.select(hot_keys[0].alias("sessionid"))


def _split_by_hot_sessions(
    channels: DataFrame, hot_session_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return regular rows partitioned by session, and deduplicated hot rows partitioned by session and user."""
    rows = channels.select("sessionid", "userid", "channel").filter(
        "sessionid IS NOT NULL"
    )
    # If the IDs are not broadcast, a repartition would merge with the join's shuffle and prevent skew splitting.
    regular_rows = rows.join(hot_session_ids, "sessionid", "left_anti").hint(
        "rebalance", "sessionid"
    )
    hot_rows = (
        rows.distinct()
        .join(hot_session_ids, "sessionid", "left_semi")
        .repartition("sessionid", "userid")
    )
    return regular_rows, hot_rows
