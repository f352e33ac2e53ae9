"""The session log: a row-level join of the channel and timestamp tables, without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from tallymill.functions.dates import format_month_index, month_index
from tallymill.operators.joins import join_lookup, skew_join
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.files import EXACT_CSV, write_files
from tallymill.storage.scratch import write_and_reload

LOG_COLUMNS = ["userid", "sessionid", "channel", "ts"]


def join_sessions(
    channels: DataFrame, timestamps: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left``, ``right`` or ``full`` join, handling skew from hot and null session IDs.

    ``has_channel_row`` and ``has_timestamp_row`` distinguish unmatched rows from nulls in the source data.
    """
    joined = skew_join(
        channels.selectExpr("userid", "sessionid", "channel", "true AS in_channels"),
        timestamps.selectExpr("sessionid", "ts", "true AS in_timestamps"),
        "sessionid",
        how,
    )
    return joined.selectExpr(
        *LOG_COLUMNS,
        "in_channels IS NOT NULL AS has_channel_row",
        "in_timestamps IS NOT NULL AS has_timestamp_row",
    )


def reconcile(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the full outer join, with ``found_in`` set to ``both``, ``channel_only`` or ``timestamp_only``."""
    found_in = """CASE WHEN NOT has_timestamp_row THEN 'channel_only'
                       WHEN NOT has_channel_row THEN 'timestamp_only' ELSE 'both' END AS found_in"""
    return join_sessions(channels, timestamps, "full").selectExpr(
        *LOG_COLUMNS, found_in
    )


def seen_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the rows of ``channels`` that have a matching timestamp row, even if its ``ts`` is null."""
    return _filter_by_presence(channels, timestamps, "left_semi")


def unseen_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the rows of ``channels`` with no matching timestamp row, including those with a null session ID."""
    return _filter_by_presence(channels, timestamps, "left_anti")


def _filter_by_presence(
    channels: DataFrame, timestamps: DataFrame, how: str
) -> DataFrame:
    session_ids = timestamps.select("sessionid").distinct()
    return join_lookup(channels, session_ids, "sessionid", how).select(channels.columns)


def audit_join_keys(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Summarize session IDs by their cardinality in each table: ``none``, ``one`` or ``many`` rows.

    Shows how many rows the join would drop or fan out, without running it.
    """

    def build_cardinality_expr(count_col: str) -> str:
        return f"""CASE WHEN sessionid IS NULL THEN 'null_id'
                        WHEN {count_col} = 0 THEN 'none' WHEN {count_col} = 1 THEN 'one' ELSE 'many' END"""

    key_counts = (
        channels.selectExpr("sessionid", "1 AS m", "0 AS n")
        .unionByName(timestamps.selectExpr("sessionid", "0 AS m", "1 AS n"))
        .groupBy("sessionid")
        .agg(expr("sum(m) AS m"), expr("sum(n) AS n"))
    )
    return key_counts.groupBy(
        expr(f"{build_cardinality_expr('m')} AS channel_side"),
        expr(f"{build_cardinality_expr('n')} AS timestamp_side"),
    ).agg(
        expr("count(sessionid) AS session_ids"),
        expr("sum(m) AS channel_rows"),
        expr("sum(n) AS timestamp_rows"),
        expr("sum(if(sessionid IS NULL, 0, m * n)) AS joined_rows"),
    )


def export_log(channels: DataFrame, timestamps: DataFrame, path: str) -> DataFrame:
    """Add row numbers in timestamp order and overwrite ``path`` with CSV files whose names sort in that order."""
    log = join_sessions(channels, timestamps).select(LOG_COLUMNS)
    numbered_log = add_global_row_number(
        log, ["ts", "sessionid", "userid", "channel"], "row_no"
    ).select("row_no", *LOG_COLUMNS)
    write_files(numbered_log, path, "csv", **EXACT_CSV)
    return numbered_log


def publish_log(
    channels: DataFrame, timestamps: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite and return ``session_log``, and write three reports derived solely from it to ``output_dir``.

    The reports are ``channel_rows``, ``channel_users`` and ``monthly_users``. A null channel or month forms its own group.
    """
    joined = join_sessions(channels, timestamps).select(
        *LOG_COLUMNS, month_index("ts").alias("month")
    )
    log = write_and_reload(
        joined.withColumn("month", format_month_index("month")),
        f"{output_dir}/session_log",
    )
    write_and_reload(log.groupBy("channel").count(), f"{output_dir}/channel_rows")
    write_and_reload(
        log.groupBy("channel").agg(count_distinct("userid").alias("unique_users")),
        f"{output_dir}/channel_users",
    )
    write_and_reload(
        log.groupBy("month").agg(count_distinct("userid").alias("mau")),
        f"{output_dir}/monthly_users",
    )
    return log
