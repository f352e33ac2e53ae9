"""Monthly and daily active users. Timestamps are used as stored, without time zone conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    datediff,
    expr,
    hll_sketch_estimate,
    lead,
    least,
    lit,
    trunc,
    try_divide,
)

from tallymill.functions.dates import format_month_index, month_index
from tallymill.operators.sketches import estimate_distinct_count, build_hll_sketch


def join_session_months(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return each row of ``channels`` once per ``month`` index in which its session was active.

    Each side has its own shuffle before the join, so adaptive query execution can also split the
    skewed partition of a session with very many users.
    """
    session_months = timestamps.select(
        "sessionid", month_index("ts").alias("month")
    ).distinct()
    return channels.join(session_months, "sessionid")


def get_known_user_months(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Apply :func:`join_session_months`, excluding null user ids and null timestamps."""
    return join_session_months(
        channels.filter("userid IS NOT NULL"), timestamps.filter("ts IS NOT NULL")
    )


def get_known_user_days(
    channels: DataFrame, timestamps: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``(sessionid, userid, *extra_columns, day, last_ts)`` per non-null user, session and active day."""
    session_days = (
        timestamps.filter("ts IS NOT NULL")
        .groupBy("sessionid", expr("date(ts) AS day"))
        .agg(expr("max(ts) AS last_ts"))
    )
    session_users = (
        channels.filter("userid IS NOT NULL")
        .select("sessionid", "userid", *extra_columns)
        .distinct()
    )
    return session_users.join(session_days, "sessionid")


def monthly_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count exact monthly active users, oldest month first. Null timestamps are grouped under a null month."""
    counts = (
        join_session_months(channels, timestamps)
        .groupBy("month")
        .agg(count_distinct("userid").alias("mau"))
    )
    return counts.withColumn("month", format_month_index("month")).orderBy("month")


def estimate_monthly_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Estimate monthly active users with one HLL sketch per month, which avoids shuffling all user ids."""
    mau_estimate = hll_sketch_estimate(build_hll_sketch("userid")).alias("mau_estimate")
    monthly_estimates = (
        get_known_user_months(channels, timestamps).groupBy("month").agg(mau_estimate)
    )
    return monthly_estimates.withColumn("month", format_month_index("month"))


def build_daily_channel_sketches(
    channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Build ``(channel, day, users)`` rows for storage, where ``users`` is an HLL sketch of at most 16 KB."""
    user_days = get_known_user_days(channels, timestamps, "channel")
    return user_days.groupBy("channel", "day").agg(
        build_hll_sketch("userid").alias("users")
    )


def estimate_quarterly_reach(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into active days and estimated distinct users per channel and quarter."""
    return sketches.groupBy(
        "channel", trunc("day", "quarter").alias("quarter_start")
    ).agg(
        count("*").alias("active_days"),
        estimate_distinct_count("users").alias("users_estimate"),
    )


def daily_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count exact daily, trailing 7-day and trailing 30-day active users, including days with no activity.

    Each active day counts a user in a trailing window until the window expires or the user's next
    active day. Encoding that interval as +1 on its start date and -1 on its end date lets running
    sums produce the counts without exploding each active day into 30 rows.
    """
    days_until_next = datediff(
        lead("day").over(Window.partitionBy("userid").orderBy("day")), "day"
    )
    interval_counts = (
        get_known_user_days(channels, timestamps)
        .select("userid", "day")
        .distinct()
        .select("day", least(days_until_next, lit(30)).alias("days"))
        .groupBy("day", "days")
        .count()
    )
    daily_deltas = (
        interval_counts.selectExpr(
            """stack(3, day, count, count, count,
                        date_add(day, least(days, 7)), 0L, -count, 0L,
                        date_add(day, days), 0L, 0L, -count) AS (day, dau, week_change, month_change)"""
        )
        .groupBy("day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("dau", "week_change", "month_change")
            ]
        )
    )
    # Unpartitioned windows are safe from here on: there is at most one row per calendar day.
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = daily_deltas.withColumns(
        {
            "users_7d": F.sum("week_change").over(day_window),
            "users_30d": F.sum("month_change").over(day_window),
            "next_change": lead("day").over(day_window),
            "last_day": F.max(expr("if(dau > 0, day, NULL)")).over(unbounded_window),
        }
    )
    return (
        running_totals.filter("day <= last_day")
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(least(next_change - 1, last_day), day))) AS offset",
        )
        .selectExpr(
            "date_add(day, offset) AS activity_date",
            "if(offset = 0, dau, 0) AS dau",
            "users_7d",
            "users_30d",
        )
        .withColumn("stickiness", try_divide("dau", "users_30d"))
    )
