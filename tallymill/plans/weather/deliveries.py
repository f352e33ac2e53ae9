"""Parse incoming weather CSV files and compute each station's minimum temperature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallymill.functions.numbers import format_two_decimals
from tallymill.sources.delimited import Field, parse_records
from tallymill.sources.tables import SCHEMAS

READING_SCHEMA = SCHEMAS["weather_readings"]
TMIN_MEASURE_TYPE = "TMIN"
TMIN_CONDITION = f"measure_type = '{TMIN_MEASURE_TYPE}'"

SOURCE_FIELDS = (
    Field(0, "stationid"),
    Field(1, "obs_date", "int"),
    Field(6, "source_flag"),
    Field(7, "obs_time"),
)


def parse_readings(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse headerless CSV lines into typed readings. Malformed fields become null and the row is kept."""
    return parse_records(lines_df, READING_SCHEMA, keep)


def parse_measure(
    lines_df: DataFrame, measure_type: str = TMIN_MEASURE_TYPE
) -> DataFrame:
    """Return ``(stationid, temperature)`` for one measure type, including duplicates and nulls."""
    # Pre-filter by substring so that only candidate lines go through the expensive CSV parsing.
    readings_df = parse_readings(lines_df.filter(col("line").contains(measure_type)))
    return readings_df.filter(col("measure_type") == measure_type).select(
        "stationid", "temperature"
    )


def compute_station_minimums(readings_df: DataFrame) -> DataFrame:
    """Compute ``min_temp`` per station. Values are not validated, and NaN sorts above every number."""
    return readings_df.groupBy("stationid").agg(F.min("temperature").alias("min_temp"))


def compute_station_minimums_sql(
    readings_df: DataFrame,
    condition: str = TMIN_CONDITION,
    view: str = "weather_readings",
) -> DataFrame:
    """Register the readings as a temp view and compute ``min_temp`` per station, filtered by ``condition``.

    ``condition`` is interpolated into the SQL unescaped, so it must come from a trusted source.
    """
    readings_df.createOrReplaceTempView(view)
    return readings_df.sparkSession.sql(f"""
        SELECT stationid, min(temperature) AS min_temp
        FROM {view}
        WHERE {condition}
        GROUP BY stationid
        """)


def with_report_line(minimums_df: DataFrame) -> DataFrame:
    """Add ``report_line``, formatted as ``<station><tab>-7.50F``; null without a station or a finite value."""
    report_line = concat(
        "stationid", lit("\t"), format_two_decimals("min_temp"), lit("F")
    )
    return minimums_df.withColumn("report_line", report_line)
