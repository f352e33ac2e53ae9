"""Session analytics queries that read from a data directory or, where supported, a database."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sessions import (
    accounts,
    activity,
    automation,
    channels,
    cohorts,
    concurrency,
    follow_ups,
    funnels,
    inputs,
    log,
    returning,
    views,
)
from tallymill.sources.database import Database
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import new_scratch_path, write_and_reload


def monthly_active_users(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Count distinct users per calendar month, oldest month first."""
    return activity.monthly_users(*inputs.load(spark, data_dir, database))


def monthly_active_users_sql(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Count distinct users per calendar month using Spark SQL, newest month first."""
    return views.ask(
        *inputs.load(spark, data_dir, database), views.MONTHLY_USERS_NEWEST_FIRST
    )


def unique_users_per_channel(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Count distinct users per channel using Spark SQL, including only sessions with a timestamp row."""
    return views.ask(*inputs.load(spark, data_dir, database), views.USERS_PER_CHANNEL)


def sessions_per_channel(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Count joined session rows per channel, highest count first."""
    return channels.log_rows_per_channel(*inputs.load(spark, data_dir, database))


def session_join_inner(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Build the session log by inner joining each session's user and channel to its timestamps."""
    return log.join_sessions(*inputs.load_snapshot(spark, data_dir, database)).select(
        log.LOG_COLUMNS
    )


def session_join_left(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Build the session log with a left join, keeping sessions that have no timestamp row."""
    return log.join_sessions(
        *inputs.load_snapshot(spark, data_dir, database), "left"
    ).drop("has_channel_row")


def session_join_right(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Build the session log with a right join, keeping timestamps that have no matching session."""
    return log.join_sessions(
        *inputs.load_snapshot(spark, data_dir, database), "right"
    ).drop("has_timestamp_row")


def session_join_full(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Build the session log with a full outer join, keeping unmatched rows from both tables."""
    return log.reconcile(*inputs.load_snapshot(spark, data_dir, database))


def session_join_semi(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Return sessions that have a timestamp row, without join fan-out (semi join)."""
    return log.seen_sessions(*inputs.load(spark, data_dir, database))


def session_join_anti(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """Return sessions that have no timestamp row (anti join)."""
    return log.unseen_sessions(*inputs.load(spark, data_dir, database))


def session_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate session IDs that would drop or multiply rows in the join."""
    return log.audit_join_keys(*inputs.load(spark, data_dir))


def session_log_export(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Number the session log chronologically, write it to ``session_log`` as CSV and return it."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    return log.export_log(
        *inputs.load_snapshot(spark, data_dir, database), f"{output_dir}/session_log"
    )


def database_session_log(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Write the session log once with a month column, then build three reports from the stored copy."""
    return log.publish_log(
        *inputs.load_snapshot(spark, data_dir, database),
        output_dir or new_scratch_path(spark, "log"),
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of open sessions and the peak concurrency for each day."""
    return concurrency.compute_daily_peaks(
        read_table(spark, data_dir, inputs.TIMESTAMP_TABLE)
    )


def parallel_user_sessions(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> DataFrame:
    """For each session, count the same user's other sessions that overlap it."""
    return concurrency.count_concurrent_sessions(
        *inputs.load(spark, data_dir, database)
    )


def id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential IDs from 0, one per row of the largest input, as a cluster smoke test."""
    return spark.range(inputs.load(spark, data_dir).timestamps.count())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, trailing 7-day and trailing 30-day active users for every calendar day."""
    return activity.daily_users(*inputs.load(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per month."""
    return activity.estimate_monthly_users(*inputs.load(spark, data_dir))


def approx_channel_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per channel and quarter from daily sketches written to ``daily_users``."""
    output_dir = output_dir or new_scratch_path(spark, "reach")
    sketches = activity.build_daily_channel_sketches(*inputs.load(spark, data_dir))
    return activity.estimate_quarterly_reach(
        write_and_reload(sketches, f"{output_dir}/daily_users")
    )


def monthly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new users in every later month."""
    return cohorts.compute_retention(*inputs.load(spark, data_dir))


def monthly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per month."""
    return cohorts.compute_growth_accounting(*inputs.load(spark, data_dir))


def monthly_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and sessions by month and channel, with deduplicated subtotals and a grand total."""
    return channels.monthly_totals(*inputs.load(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-touch and last-touch channel."""
    return channels.attribution(*inputs.load(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize channel transitions between each user's consecutive sessions."""
    return channels.transitions(*inputs.load(spark, data_dir))


def channel_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: str = ",".join(funnels.STAGES),
    hours: float = funnels.CONVERSION_WINDOW_HOURS,
) -> DataFrame:
    """Return each user's furthest stage in a channel funnel, and write user counts per stage to ``funnel_stages``."""
    output_dir = output_dir or new_scratch_path(spark, "funnel")
    stage_names = stages.split(",")
    furthest_stages = funnels.find_furthest_stages(
        *inputs.load(spark, data_dir), stage_names, timedelta(hours=hours)
    )
    furthest_stages = write_and_reload(furthest_stages, f"{output_dir}/funnel_users")
    write_and_reload(
        funnels.count_users_per_stage(furthest_stages, stage_names),
        f"{output_dir}/funnel_stages",
    )
    return furthest_stages


def ad_follow_up_sessions(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    database: Database | None = None,
    *,
    how: str = "outer",
    hours: int = follow_ups.ATTRIBUTION_WINDOW_HOURS,
    condition: str | None = None,
) -> DataFrame:
    """Join unpaid sessions to the user's latest ad session in the past week, or on a custom SQL condition."""
    output_dir = output_dir or new_scratch_path(spark, "follow-ups")
    tables = inputs.load(spark, data_dir, database)
    return follow_ups.attribute_follow_ups(
        *tables,
        output_dir,
        condition or follow_ups.build_attribution_condition(hours),
        how,
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of channels."""
    return channels.compute_audience_overlap(*inputs.load(spark, data_dir))


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration statistics and the number of single-event sessions per channel."""
    return channels.compute_duration_stats(*inputs.load(spark, data_dir))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users that are linked by shared sessions, directly or transitively."""
    return accounts.find_linked_accounts(inputs.load(spark, data_dir).channels)


def monthly_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active households per month, treating accounts linked by shared sessions as one household."""
    tables = inputs.load(spark, data_dir)
    monthly_counts = activity.monthly_users(
        accounts.map_users_to_households(tables.channels), tables.timestamps
    )
    return monthly_counts.withColumnRenamed("mau", "households")


def user_panel_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = accounts.PANEL_SHARE,
) -> DataFrame:
    """Sample a deterministic user panel (10% by default) and write all of its rows to ``panel_sessions``."""
    output_dir = output_dir or new_scratch_path(spark, "panel")
    sessions = inputs.load(spark, data_dir).channels
    in_panel = accounts.is_in_panel(share)
    write_and_reload(sessions.filter(in_panel), f"{output_dir}/panel_sessions")
    return accounts.build_panel_roster(sessions, in_panel)


def automated_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user and session for bot-like or shared-account behaviour."""
    return automation.score_behaviour(*inputs.load(spark, data_dir))


def human_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per month, excluding automated users and sessions."""
    tables = inputs.load(spark, data_dir)
    human_sessions = automation.exclude_automated(
        tables.channels, automation.score_behaviour(*tables)
    )
    return activity.monthly_users(human_sessions, tables.timestamps)


def user_return_prediction(
    spark: SparkSession, data_dir: str, *, month: date = returning.FORECAST_MONTH
) -> DataFrame:
    """Predict each known user's probability of being active in ``month`` from earlier activity."""
    return returning.predict_returns(*inputs.load(spark, data_dir), month)
