"""Climate reports on daily minimum and maximum temperatures per station.

Reports first aggregate the readings to one row per station and day. Partial aggregation in each
task limits skew from stations that report frequently, and per-station window partitions hold at
most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    concat,
    expr,
    size,
    sort_array,
    struct,
    when,
)

from tallymill.functions.dates import (
    parse_yyyymmdd,
    epoch_day,
    format_month_index,
    month_index,
)
from tallymill.functions.numbers import median_of_sorted
from tallymill.functions.structs import expand_struct
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.sequences import find_gaps, label_consecutive_days

# Readings whose absolute value exceeds this, in degrees Fahrenheit, are sentinel values or sensor faults.
MAX_PLAUSIBLE_DEGREES = 150
FREEZING_POINT = 32
COLDEST_STATIONS_TOP_K = 10
MIN_FROST_SPELL_DAYS = 3
SPIKE_THRESHOLD_DEGREES = 25


def aggregate_by_station_day(readings: DataFrame, *aggregates: str) -> DataFrame:
    """Compute SQL ``aggregates`` per ``stationid`` and ``obs_day``, dropping invalid dates."""
    # Aggregate first, so each date is parsed once per station instead of once per reading.
    return _parse_valid_dates(
        readings.groupBy("stationid", "obs_date").agg(*map(expr, aggregates))
    )


def compute_daily_lows(readings: DataFrame) -> DataFrame:
    """Return the lowest plausible TMIN per station and day as ``(stationid, obs_day, min_temp)``."""
    lows = _filter_plausible_readings(readings).filter("measure_type = 'TMIN'")
    return aggregate_by_station_day(lows, "min(temperature) AS min_temp")


def compute_daily_extremes(readings: DataFrame) -> DataFrame:
    """Like :func:`compute_daily_lows`, plus the highest TMAX as ``max_temp``. Either value may be null."""
    return aggregate_by_station_day(
        _filter_plausible_readings(readings).filter("measure_type IN ('TMIN', 'TMAX')"),
        "min(if(measure_type = 'TMIN', temperature, NULL)) AS min_temp",
        "max(if(measure_type = 'TMAX', temperature, NULL)) AS max_temp",
    )


def compute_daily_range(readings: DataFrame) -> DataFrame:
    """Compute high minus low for station days with both. A negative range indicates inconsistent readings."""
    return (
        compute_daily_extremes(readings)
        .filter("min_temp IS NOT NULL AND max_temp IS NOT NULL")
        .withColumn("temp_range", expr("double(max_temp) - double(min_temp)"))
    )


def compute_monthly_summary(readings: DataFrame) -> DataFrame:
    """Compute day counts, extremes, earliest date of the minimum and mean low per station and month."""
    return (
        compute_daily_extremes(readings)
        .groupBy("stationid", month_index("obs_day").alias("month"))
        .agg(
            expr("count(min_temp) AS low_days"),
            expr("count(max_temp) AS high_days"),
            expr("min(min_temp) AS min_temp"),
            expr(
                "min_by(obs_day, if(min_temp IS NULL, NULL, struct(min_temp, obs_day))) AS min_date"
            ),
            expr("avg(min_temp) AS avg_low"),
            expr("max(max_temp) AS max_temp"),
        )
        .withColumn("month", format_month_index("month"))
    )


def rank_coldest_stations(
    readings: DataFrame, k: int = COLDEST_STATIONS_TOP_K
) -> DataFrame:
    """Return the ``k`` stations with the lowest TMIN in each month, breaking ties by station ID."""
    monthly_lows = (
        _parse_valid_dates(
            _filter_plausible_readings(readings).filter("measure_type = 'TMIN'")
        )
        .groupBy(month_index("obs_day").alias("month"), "stationid")
        .agg(expr("min(temperature) AS min_temp"))
    )
    coldest = top_k_per_group(monthly_lows, ["month"], ["min_temp", "stationid"], k)
    return coldest.select(
        format_month_index("month").alias("month"), "place", "stationid", "min_temp"
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps between each station's reporting days. Rows without a temperature still count as reports."""
    reported_dates = readings.select("stationid", "obs_date").dropna().distinct()
    return find_gaps(_parse_valid_dates(reported_dates), ["stationid"], "obs_day")


def find_frost_spells(
    readings: DataFrame, min_days: int = MIN_FROST_SPELL_DAYS
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with a low at or below freezing."""
    frost_days = compute_daily_lows(readings.filter(f"temperature <= {FREEZING_POINT}"))
    return (
        label_consecutive_days(frost_days, ["stationid"], "obs_day")
        .groupBy("stationid", "run")
        .agg(
            expr("min(obs_day) AS spell_start"),
            expr("max(obs_day) AS spell_end"),
            expr("int(count(*)) AS frost_days"),
            expr("min(min_temp) AS min_temp"),
        )
        .filter(f"frost_days >= {min_days}")
        .drop("run")
    )


def flag_temperature_spikes(
    readings: DataFrame,
    radius_days: int = 3,
    min_neighbours: int = 3,
    degrees: float = SPIKE_THRESHOLD_DEGREES,
) -> DataFrame:
    """Flag lows more than ``degrees`` from the median of the station's lows on nearby days."""
    station_window = Window.partitionBy("stationid").orderBy("day")
    neighbours = concat(
        collect_list("min_temp").over(station_window.rangeBetween(-radius_days, -1)),
        collect_list("min_temp").over(station_window.rangeBetween(1, radius_days)),
    )
    median = when(size("neighbours") >= min_neighbours, median_of_sorted("neighbours"))
    return (
        compute_daily_lows(readings)
        .withColumn("day", epoch_day("obs_day"))
        .withColumn("neighbours", sort_array(neighbours))
        .select("stationid", "obs_day", "min_temp", median.alias("neighbour_median"))
        .withColumn(
            "is_spike", expr(f"(abs(min_temp - neighbour_median) > {degrees}) IS TRUE")
        )
    )


def summarize_data_quality(readings: DataFrame) -> DataFrame:
    """Count each station's TMIN and TMAX rows by the first quality check they fail, or as ``usable``.

    A row is ``miscoded`` if its measure type matches TMIN or TMAX only after trimming and uppercasing.
    """
    status_sql = f"""CASE WHEN stationid IS NULL THEN 'unassigned'
                       WHEN measure_type NOT IN ('TMIN', 'TMAX') THEN 'miscoded'
                       WHEN obs_day IS NULL THEN 'undated'
                       WHEN temperature IS NULL OR isnan(temperature) THEN 'missing'
                       WHEN abs(temperature) > {MAX_PLAUSIBLE_DEGREES} THEN 'implausible'
                       ELSE 'usable' END"""
    statuses = ("unassigned", "miscoded", "undated", "missing", "implausible", "usable")
    return (
        readings.filter("upper(trim(measure_type)) IN ('TMIN', 'TMAX')")
        .withColumn("obs_day", parse_yyyymmdd("obs_date"))
        .groupBy("stationid", expr(f"{status_sql} AS verdict"))
        .count()
        .groupBy("stationid")
        .agg(
            expr("sum(count) AS readings"),
            *[
                expr(f"sum(if(verdict = '{status}', count, 0)) AS {status}")
                for status in statuses
            ],
        )
        .withColumn("usable_share", expr("usable / readings"))
    )


def _filter_plausible_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        f"stationid IS NOT NULL AND temperature BETWEEN -{MAX_PLAUSIBLE_DEGREES} AND {MAX_PLAUSIBLE_DEGREES}"
    )


def _parse_valid_dates(df: DataFrame) -> DataFrame:
    """Replace ``obs_date`` with the parsed ``obs_day``, and drop rows with invalid dates."""
    obs_day = expand_struct(struct(parse_yyyymmdd("obs_date").alias("obs_day")))
    return df.select(
        [obs_day if name == "obs_date" else name for name in df.columns]
    ).filter("obs_day IS NOT NULL")
