"""Schemas and readers for the raw input tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 256 * 2**30

NUMBERED_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "weather_csv": NUMBERED_LINES_SCHEMA,
    "weather_readings": "stationid string, obs_date int, measure_type string, temperature float",
    "customer_orders_csv": NUMBERED_LINES_SCHEMA,
    "customer_orders": "cust_id string, item_id string, amount_spent float",
    "transfer_cost_text": "text string",
    "survey_csv": NUMBERED_LINES_SCHEMA,
    "survey_responses": (
        "responseid string, country string, devtype string, yearscode string, "
        "languagehaveworkedwith string, languagewanttoworkwith string, remarks string"
    ),
    "user_session_channel": "userid bigint, sessionid bigint, channel string",
    "session_timestamp": "sessionid bigint, ts timestamp_ntz",
}


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of table ``name``, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # File streams accept only directories and glob patterns. Using a glob also matches single-file tables.
    return stream_parquet(spark, f"{data_dir}/{name}.{{parquet}}", name)
