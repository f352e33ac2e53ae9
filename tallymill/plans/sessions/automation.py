"""Bot detection: score sessions and accounts for automated or heavily shared usage."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    expr,
    lit,
    rank,
    row_number,
)

from tallymill.operators.joins import find_hot_keys
from tallymill.operators.sizing import repartition_by_size
from tallymill.storage.scratch import materialize

HOT_SESSION_ROWS = 20_000
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class AutomationThresholds:
    """Thresholds for plausible activity by one person. Each field name is also a ``reason`` value in the scores."""

    hours_in_a_day: int = 18
    events_in_an_hour: int = 600
    days_in_a_session: int = 10
    sessions_in_a_day: int = 30
    sessions_at_once: int = 6
    users_in_a_session: int = 10


def score_behaviour(
    channels: DataFrame,
    timestamps: DataFrame,
    thresholds: AutomationThresholds = AutomationThresholds(),
) -> DataFrame:
    """Return one automation score per ``entity`` (``user`` or ``session``) and ``entity_id``.

    Each row has the entity's maximum value of every signal in :class:`AutomationThresholds`. The
    signal with the highest ratio to its threshold is the ``reason`` and determines the ``score``,
    which ranges from 0 to 1 and is 0.5 at the threshold. ``is_automated`` is true at or above it.
    A user is scored across all their sessions, but not on how many other users share them: a shared
    session is flagged itself. Within an hour, a session is open from its first timestamp to its
    last. Duplicate timestamps count once.

    Each table is shuffled by session once, and that shuffle is reused for both the session signals
    and the join with users. To handle skew, hot sessions and all users are pre-aggregated by hour
    across many tasks. The hourly rows are then combined to compute all signals in a single pass.
    """
    row_count = max(channels.count(), timestamps.count())
    signal_thresholds = asdict(thresholds)
    splits = list(_iter_session_hours_and_users(channels, timestamps, row_count))
    session_profiles = reduce(
        DataFrame.unionByName,
        [_build_session_profiles(hours, users) for hours, users in splits],
    )
    user_session_hours = reduce(
        DataFrame.unionByName,
        [users.join(_add_day_columns(hours), "sessionid") for hours, users in splits],
    )
    count_exprs = [
        f"bigint(coalesce({name}, 0)) AS {name}"
        for name in ("events", "active_days", *signal_thresholds)
    ]
    profiles = session_profiles.unionByName(
        _build_user_profiles(user_session_hours, row_count), allowMissingColumns=True
    ).selectExpr("entity", "entity_id", *count_exprs)
    ratios_sql = ", ".join(
        f"struct({name} / {limit} AS load, '{name}' AS reason)"
        for name, limit in signal_thresholds.items()
    )
    return profiles.withColumn("worst", expr(f"greatest({ratios_sql})")).selectExpr(
        *profiles.columns,
        "pow(worst.load, 2) / (1 + pow(worst.load, 2)) AS score",
        "worst.load >= 1 AS is_automated",
        "worst.reason AS reason",
    )


def exclude_automated(channels: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of ``channels`` whose user or session is flagged as automated."""
    flagged = materialize(
        scores.filter("is_automated").select("entity", "entity_id"), "automated"
    )
    for entity in ("session", "user"):
        flagged_ids = flagged.filter(f"entity = '{entity}'").selectExpr(
            f"entity_id AS {entity}id"
        )
        channels = channels.join(flagged_ids, f"{entity}id", "left_anti")
    return channels


def _iter_session_hours_and_users(
    channels: DataFrame, timestamps: DataFrame, row_count: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the hourly aggregates and distinct users of regular sessions, then those of hot sessions, if any.

    A session is hot if sampling estimates more than ``HOT_SESSION_ROWS`` rows for it in either
    table. The sample only affects partitioning, not the scores.
    """
    events = timestamps.filter("sessionid IS NOT NULL AND ts IS NOT NULL").select(
        "sessionid", "ts"
    )
    session_users = channels.filter(
        "sessionid IS NOT NULL AND userid IS NOT NULL"
    ).select("sessionid", "userid")
    hot_keys, hot_key_count = find_hot_keys(
        events.select("sessionid"),
        session_users.select("sessionid"),
        HOT_SESSION_ROWS,
        _SAMPLE_FRACTION,
    )
    hot_sessions = broadcast(hot_keys.select(hot_keys[0].alias("sessionid")))

    # Every consumer of these two shuffles needs both columns, so Spark reuses the exchanges and writes each once.
    regular_events, regular_users = (
        repartition_by_size(
            df.join(hot_sessions, "sessionid", "anti") if hot_key_count else df,
            row_count,
            "sessionid",
        )
        for df in (events, session_users)
    )
    yield _aggregate_session_hours(regular_events), regular_users.distinct()

    if hot_key_count:
        hot_events, hot_users = (
            df.join(hot_sessions, "sessionid", "semi") for df in (events, session_users)
        )
        hot_hours = _aggregate_session_hours(
            repartition_by_size(
                hot_events, row_count, "sessionid", expr("date(ts)"), expr("hour(ts)")
            )
        )
        yield (
            repartition_by_size(
                materialize(hot_hours, "busy-hours"), row_count, "sessionid"
            ),
            materialize(
                repartition_by_size(
                    hot_users, row_count, "sessionid", "userid"
                ).distinct(),
                "busy-owners",
            ),
        )


def _aggregate_session_hours(events: DataFrame) -> DataFrame:
    """Aggregate by session and hour: distinct ``events``, start offset ``first_second`` and duration ``seconds``."""
    start_sql, end_sql = (
        f"(minute({agg_func}(ts)) * 60 + second({agg_func}(ts)))"
        for agg_func in ("min", "max")
    )
    return (
        events.selectExpr("*", "date(ts) AS day", "hour(ts) AS hour")
        .groupBy("sessionid", "day", "hour")
        .agg(
            *map(
                expr,
                [
                    "count(DISTINCT ts) AS events",
                    f"{start_sql} AS first_second",
                    f"{end_sql} - {start_sql} AS seconds",
                ],
            )
        )
    )


def _add_day_columns(session_hours: DataFrame) -> DataFrame:
    """Add ``nth_day``, the day's rank within its session, and ``counts_day``, true for one row per session and day."""
    day_window = Window.partitionBy("sessionid").orderBy("day")
    return session_hours.withColumns(
        {
            "nth_day": dense_rank().over(day_window),
            "counts_day": row_number().over(day_window) == rank().over(day_window),
        }
    )


def _build_session_profiles(
    session_hours: DataFrame, session_users: DataFrame
) -> DataFrame:
    user_counts = session_users.groupBy("sessionid").agg(
        expr("count(*) AS users_in_a_session")
    )
    return (
        session_hours.groupBy("sessionid", "day")
        .agg(
            *map(
                expr,
                [
                    "sum(events) AS events",
                    "count(*) AS hours",
                    "max(events) AS events_in_an_hour",
                ],
            )
        )
        .groupBy("sessionid")
        .agg(
            expr("sum(events) AS events"),
            expr("count(*) AS active_days"),
            expr("max(hours) AS hours_in_a_day"),
            expr("max(events_in_an_hour) AS events_in_an_hour"),
        )
        .join(user_counts, "sessionid", "full")
        .withColumnRenamed("sessionid", "entity_id")
        .withColumns(
            {"entity": lit("session"), "days_in_a_session": col("active_days")}
        )
    )


def _build_user_profiles(user_session_hours: DataFrame, row_count: int) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name)
        for name in ("events_in_an_hour", "days_in_a_session", "sessions_at_once")
    ]
    return (
        repartition_by_size(
            _aggregate_user_hours(user_session_hours, row_count), row_count, "userid"
        )
        .groupBy("userid", "day")
        .agg(
            expr("sum(events_in_an_hour) AS events"),
            expr("count(day) AS hours"),
            expr("sum(sessions) AS sessions"),
            *max_exprs,
        )
        .groupBy(col("userid").alias("entity_id"))
        .agg(
            expr("sum(events) AS events"),
            expr("count(day) AS active_days"),
            expr("max(hours) AS hours_in_a_day"),
            expr("max(sessions) AS sessions_in_a_day"),
            *max_exprs,
        )
        .withColumn("entity", lit("user"))
    )


def _aggregate_user_hours(user_session_hours: DataFrame, row_count: int) -> DataFrame:
    """Aggregate by user and hour. Summing ``sessions`` over a day gives that day's distinct session count."""
    group_keys = ["userid", "day", "hour"]
    return (
        repartition_by_size(user_session_hours, row_count, *group_keys)
        .selectExpr(
            "*",
            "stack(2, first_second, 1, first_second + seconds + 1, -1) AS (second, change)",
        )
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy(group_keys).orderBy("second")),
        )
        .filter("change > 0")
        .groupBy(group_keys)
        .agg(
            expr("sum(events) AS events_in_an_hour"),
            expr("count_if(counts_day) AS sessions"),
            expr("max(nth_day) AS days_in_a_session"),
            expr("max(open) AS sessions_at_once"),
        )
    )
