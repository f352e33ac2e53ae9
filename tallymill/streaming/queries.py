"""Entry points that run each streaming job over all available input in ``data_dir``.

Rerunning a job with the same ``output_dir`` processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.freight.sentences import read_output
from tallymill.sources.tables import read_table, stream_table
from tallymill.storage.scratch import new_scratch_path
from tallymill.streaming.freight_files import append_records
from tallymill.streaming.job import await_all
from tallymill.streaming.sessions import HourlySessions, MonthlyUsers, UserVisits
from tallymill.streaming.totals import (
    CustomerSpend,
    LanguageRankings,
    RateCard,
    StationMinimums,
)


def stream_station_min_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each station's minimum TMIN from weather files."""
    job = StationMinimums(
        spark, output_dir or new_scratch_path(spark, "station-minimums")
    )
    return job.catch_up(stream_table(spark, data_dir, "weather_csv"))


def stream_customer_spend_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each customer's total, maximum and mean spend."""
    job = CustomerSpend(spark, output_dir or new_scratch_path(spark, "customer-spend"))
    return job.catch_up(stream_table(spark, data_dir, "customer_orders"))


def stream_parse_transfer_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append parsed freight records to the CSV and JSON Lines sinks and return the JSON output."""
    output_dir = output_dir or new_scratch_path(spark, "freight")
    await_all(
        append_records(stream_table(spark, data_dir, "transfer_cost_text"), output_dir)
    )
    return read_output(spark, output_dir, "json")


def stream_latest_lane_quote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a rate card with each vendor's latest price per lane."""
    job = RateCard(spark, output_dir or new_scratch_path(spark, "rate-card"))
    return job.catch_up(stream_table(spark, data_dir, "transfer_cost_text"))


def stream_top_languages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally rank the top 50 languages for each of the two survey questions."""
    job = LanguageRankings(
        spark, output_dir or new_scratch_path(spark, "language-rankings")
    )
    return job.catch_up(stream_table(spark, data_dir, "survey_responses"))


def stream_monthly_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count monthly active users, streaming both session tables."""
    job = MonthlyUsers(spark, output_dir or new_scratch_path(spark, "monthly-users"))
    return job.catch_up(
        stream_table(spark, data_dir, "user_session_channel"),
        stream_table(spark, data_dir, "session_timestamp"),
    )


def stream_channel_hourly_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count sessions and users per channel and hour from streamed timestamps."""
    job = HourlySessions(
        spark, output_dir or new_scratch_path(spark, "hourly-sessions")
    )
    return job.catch_up(
        read_table(spark, data_dir, "user_session_channel"),
        stream_table(spark, data_dir, "session_timestamp"),
    )


def stream_user_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's activity into visits using a 30-minute inactivity gap."""
    job = UserVisits(spark, output_dir or new_scratch_path(spark, "visits"))
    return job.catch_up(
        read_table(spark, data_dir, "user_session_channel"),
        stream_table(spark, data_dir, "session_timestamp"),
    )
