"""Impute missing daily lows for each station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    dayofmonth,
    sort_array,
    when,
)

from tallymill.functions.dates import epoch_day
from tallymill.functions.numbers import median_of_sorted
from tallymill.operators.regression import fit_with_prior
from tallymill.operators.sequences import find_gaps
from tallymill.plans.weather.climate import compute_daily_extremes
from tallymill.storage.scratch import materialize

HELD_OUT_DAYS = (7, 17, 27)
NEIGHBOUR_WINDOW_DAYS = 4
# In a longer gap, the middle days have no observed low within the neighbour window.
MAX_GAP_DAYS = 2 * NEIGHBOUR_WINDOW_DAYS
# A reading this far from its neighbours is treated as a sensor fault and ignored by the regression.
OUTLIER_THRESHOLD_DEGREES = 20
# Regularization towards the baseline, in squared degrees: worth about three days of training examples.
PRIOR_WEIGHT = 50

FEATURE_COLUMNS = ["day_before", "day_after", "from_high"]


def fill_gaps(readings_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return daily lows as ``(stationid, obs_day, min_temp, is_estimate)``, with short gaps imputed.

    A gap is a run of missing days between two observed lows of a station. Gaps longer than
    ``max_gap_days`` are not filled.
    """
    daily_df = materialize(compute_daily_extremes(readings_df), "station-days")
    missing_days_df = (
        find_gaps(daily_df.filter("min_temp IS NOT NULL"), ["stationid"], "obs_day")
        .filter(f"missing_days <= {max_gap_days}")
        .selectExpr(
            "stationid", "gap_start", "explode(sequence(0, missing_days - 1)) AS offset"
        )
        .selectExpr(
            "stationid", "date_add(gap_start, offset) AS obs_day", "true AS in_gap"
        )
    )
    return (
        estimate_lows(daily_df.join(missing_days_df, ["stationid", "obs_day"], "full"))
        .filter("min_temp IS NOT NULL OR in_gap")
        .selectExpr(
            "stationid",
            "obs_day",
            "coalesce(min_temp, estimated_low) AS min_temp",
            "min_temp IS NULL AS is_estimate",
        )
    )


def estimate_held_out_lows(
    readings_df: DataFrame, held_out_days: tuple[int, ...] = HELD_OUT_DAYS
) -> DataFrame:
    """Hold out the lows on the given days of the month and return their actual and estimated values."""
    is_held_out = dayofmonth("obs_day").isin(*held_out_days)
    daily_df = compute_daily_extremes(readings_df).withColumns(
        {
            "actual_low": when(is_held_out, col("min_temp")),
            "min_temp": when(~is_held_out, col("min_temp")),
        }
    )
    return (
        estimate_lows(daily_df)
        .filter("actual_low IS NOT NULL AND estimated_low IS NOT NULL")
        .select("stationid", "obs_day", "actual_low", "estimated_low")
    )


def estimate_lows(daily_df: DataFrame) -> DataFrame:
    """Add ``estimated_low`` to the output of :func:`compute_daily_extremes`.

    A row's own low is never used in its features. The baseline (``first_guess``) is the median of
    the neighbouring lows. A linear regression, fitted on days with an observed low, predicts the
    residual from the adjacent days' lows and the same day's high. The estimate is null only if the
    station has no other low.
    """
    features_df = materialize(_with_features(daily_df), "examples")
    training_df = features_df.withColumn(
        "error", F.expr("min_temp - first_guess")
    ).filter(f"abs(error) < {OUTLIER_THRESHOLD_DEGREES}")
    correction = fit_with_prior(
        training_df,
        {name: col(name) for name in FEATURE_COLUMNS},
        col("error"),
        PRIOR_WEIGHT,
    )
    return features_df.select(
        *daily_df.columns, (col("first_guess") + correction).alias("estimated_low")
    )


def _with_features(daily_df: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("stationid").orderBy("day")

    def collect_neighbours(expr: str) -> Column:
        preceding = collect_list(F.expr(expr)).over(
            station_window.rangeBetween(-NEIGHBOUR_WINDOW_DAYS, -1)
        )
        following = collect_list(F.expr(expr)).over(
            station_window.rangeBetween(1, NEIGHBOUR_WINDOW_DAYS)
        )
        return sort_array(concat(preceding, following))

    def low_at_offset(offset: int) -> Column:
        return F.min("min_temp").over(station_window.rangeBetween(offset, offset))

    def deviation_from_baseline(column: str) -> Column:
        return F.expr(
            f"if(abs({column} - first_guess) < {OUTLIER_THRESHOLD_DEGREES}, {column} - first_guess, 0)"
        )

    neighbours_df = daily_df.withColumn("day", epoch_day("obs_day")).withColumns(
        {
            "lows": collect_neighbours("min_temp"),
            "ranges": collect_neighbours("max_temp - min_temp"),
            "low_before": low_at_offset(-1),
            "low_after": low_at_offset(1),
        }
    )
    fallback_low = F.expr(
        """coalesce(
               lag(min_temp) IGNORE NULLS OVER (PARTITION BY stationid ORDER BY day),
               lead(min_temp) IGNORE NULLS OVER (PARTITION BY stationid ORDER BY day))"""
    )
    baseline_df = neighbours_df.withColumns(
        {
            "first_guess": coalesce(median_of_sorted("lows"), fallback_low),
            "low_from_high": col("max_temp") - median_of_sorted("ranges"),
        }
    )
    return baseline_df.select(
        *daily_df.columns,
        "first_guess",
        deviation_from_baseline("low_before").alias("day_before"),
        deviation_from_baseline("low_after").alias("day_after"),
        deviation_from_baseline("low_from_high").alias("from_high"),
    )
