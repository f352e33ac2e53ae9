"""Weather query entry points, each reading from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.weather import climate, deliveries, gap_filling, precipitation
from tallymill.plans.weather.archive import WeatherArchive
from tallymill.sources.delimited import select_fields
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import new_scratch_path


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather CSV lines into typed columns, keeping malformed rows."""
    return deliveries.parse_readings(read_table(spark, data_dir, "weather_csv"))


def weather_csv_pick_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station, date, source flag and observation time from each CSV line."""
    return select_fields(
        read_table(spark, data_dir, "weather_csv"), deliveries.SOURCE_FIELDS
    )


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station and temperature of every TMIN reading in the CSV input."""
    return deliveries.parse_measure(read_table(spark, data_dir, "weather_csv"))


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's minimum TMIN reading from the CSV input."""
    return deliveries.compute_station_minimums(station_readings(spark, data_dir))


def station_min_temperature_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's minimum TMIN reading from the CSV input using Spark SQL."""
    return deliveries.compute_station_minimums_sql(
        weather_csv_load(spark, data_dir), view="weather_deliveries"
    )


def station_min_report(
    spark: SparkSession, data_dir: str, *, where: str = deliveries.TMIN_CONDITION
) -> DataFrame:
    """Compute each station's minimum archived TMIN using Spark SQL and format it as a report line."""
    readings_df = read_table(spark, data_dir, "weather_readings")
    return deliveries.with_report_line(
        deliveries.compute_station_minimums_sql(readings_df, where)
    )


def weather_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all incoming CSV files into the archive and return it, with one row per reading."""
    archive = WeatherArchive(
        spark, output_dir or new_scratch_path(spark, "weather-archive")
    )
    if not archive.exists():
        archive.create(read_table(spark, data_dir, "weather_readings"))
    archive.merge(read_table(spark, data_dir, "weather_csv"))
    return archive.read()


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's temperature readings that the climate reports can use, and the rest by rejection reason."""
    return climate.summarize_data_quality(
        read_table(spark, data_dir, "weather_readings")
    )


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly extremes, coldest day and mean daily low."""
    return climate.compute_monthly_summary(
        read_table(spark, data_dir, "weather_readings")
    )


def station_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly precipitation, wet days, wettest day and snow days."""
    return precipitation.compute_monthly_precipitation(
        read_table(spark, data_dir, "weather_readings")
    )


def station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature range (high minus low) per station and day."""
    return climate.compute_daily_range(read_table(spark, data_dir, "weather_readings"))


def coldest_stations_per_month(
    spark: SparkSession, data_dir: str, *, top: int = climate.COLDEST_STATIONS_TOP_K
) -> DataFrame:
    """Rank the ``top`` coldest stations of each month (ten by default)."""
    return climate.rank_coldest_stations(
        read_table(spark, data_dir, "weather_readings"), top
    )


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a station reported no readings."""
    return climate.find_reporting_gaps(read_table(spark, data_dir, "weather_readings"))


def station_frost_spells(
    spark: SparkSession, data_dir: str, *, min_days: int = climate.MIN_FROST_SPELL_DAYS
) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive frost days (three by default)."""
    return climate.find_frost_spells(
        read_table(spark, data_dir, "weather_readings"), min_days
    )


def station_temperature_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    degrees: float = climate.SPIKE_THRESHOLD_DEGREES
) -> DataFrame:
    """Return daily lows, flagging outliers relative to the station's neighbouring days."""
    return climate.flag_temperature_spikes(
        read_table(spark, data_dir, "weather_readings"), degrees=degrees
    )


def station_filled_lows(
    spark: SparkSession, data_dir: str, *, longest_gap: int = gap_filling.MAX_GAP_DAYS
) -> DataFrame:
    """Return each station's daily lows, imputing gaps of up to ``longest_gap`` days (eight by default)."""
    return gap_filling.fill_gaps(
        read_table(spark, data_dir, "weather_readings"), longest_gap
    )


def tmin_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated and actual lows for the held-out 7th, 17th and 27th of each month."""
    return gap_filling.estimate_held_out_lows(
        read_table(spark, data_dir, "weather_readings")
    )
