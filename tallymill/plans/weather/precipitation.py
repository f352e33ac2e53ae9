"""Monthly rain and snow aggregates per station, in the units the stations report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.dates import format_month_index, month_index
from tallymill.functions.numbers import is_finite
from tallymill.plans.weather.climate import aggregate_by_station_day


def compute_monthly_precipitation(readings_df: DataFrame) -> DataFrame:
    """Compute the PRCP total, wet days, wettest day and SNOW days per station and month.

    The daily amount is the day's maximum reading, so duplicates are not double-counted.
    Negative readings are sentinels for missing values. ``measured_days`` is the number of days
    the total covers; if it is zero, the total and the wettest day are null.
    """
    precipitation_df = readings_df.filter(
        "stationid IS NOT NULL AND measure_type IN ('PRCP', 'SNOW') AND temperature >= 0"
    )
    daily_df = aggregate_by_station_day(
        precipitation_df.filter(is_finite("temperature")),
        "max(if(measure_type = 'PRCP', temperature, NULL)) AS amount",
        "bool_or(measure_type = 'SNOW' AND temperature > 0) AS has_snow",
    )
    return (
        daily_df.groupBy("stationid", month_index("obs_day").alias("month"))
        .agg(
            expr("count(amount) AS measured_days"),
            expr("count_if(amount > 0) AS wet_days"),
            expr("sum(amount) AS total_amount"),
            expr("max(amount) AS largest_amount"),
            expr(
                "min_by(obs_day, if(amount > 0, struct(-amount, obs_day), NULL)) AS wettest_day"
            ),
            expr("count_if(has_snow) AS snow_days"),
        )
        .withColumn("month", format_month_index("month"))
    )
