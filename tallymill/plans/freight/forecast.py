"""Price forecasting model for freight quotes.

Log cost is modeled as the sum of a lane level, a vendor markup, and a trend and yearly seasonality
shared by all lanes. Levels and markups are group means fitted sequentially, so the model consists
of two tables that can grow as large as the network.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, expr

from tallymill.operators.joins import join_lookup, join_nullable_keys
from tallymill.operators.quantiles import describe_groups
from tallymill.operators.regression import fit_with_prior
from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.storage.scratch import materialize

DEFAULT_CUTOFF_DATE = date(2024, 4, 1)
# Quotes at least this factor above or below the lane median are outliers and are excluded from training.
OUTLIER_FACTOR = 4
# Pseudo-count of zero-markup quotes per vendor, which shrinks the markups of rare vendors toward zero.
PRIOR_QUOTES = 3
# The trend is linear within this many years of the cutoff and constant outside that range.
TREND_YEARS = 3
# Pseudo-count that shrinks each trend and seasonality coefficient toward zero.
PRIOR_CURVE_QUOTES = 5


def forecast_quotes(quotes: DataFrame, cutoff: date = DEFAULT_CUTOFF_DATE) -> DataFrame:
    """Train on quotes before ``cutoff`` and predict the cost of each date, lane and vendor quoted on or after it."""
    dated_quotes = materialize(
        quotes.filter("quote_date IS NOT NULL")
        .selectExpr(
            "quote_date",
            *LANE_KEYS,
            "coalesce(vendor, '') AS vendor",
            "ln(cost_per_ton) AS log_cost",
        )
        .distinct(),
        "quotes",
    )
    is_training = col("quote_date") < cutoff
    return PriceModel(dated_quotes.filter(is_training), cutoff).predict(
        dated_quotes.filter(~is_training).drop("log_cost").distinct()
    )


class PriceModel:
    """Price model fitted on distinct rows of ``quote_date``, lane, ``vendor`` and ``log_cost``, excluding outliers."""

    def __init__(self, quotes: DataFrame, cutoff: date):
        medians = describe_groups(quotes, LANE_KEYS, "log_cost").selectExpr(
            *LANE_KEYS, "lower_median AS median"
        )
        training_data = materialize(
            join_nullable_keys(quotes, medians, LANE_KEYS).filter(
                f"abs(log_cost - median) < {math.log(OUTLIER_FACTOR)}"
            ),
            "examples",
        )
        self._markups = materialize(
            training_data.groupBy("vendor").agg(
                expr(f"sum(log_cost - median) / (count(*) + {PRIOR_QUOTES}) AS markup")
            ),
            "markups",
        )
        net_costs = training_data.join(self._markups, "vendor").withColumn(
            "net", expr("log_cost - markup")
        )
        self._curve = _fit_seasonal_trend(net_costs, cutoff)
        self._levels = materialize(
            net_costs.groupBy(LANE_KEYS).agg(
                avg(col("net") - self._curve).alias("level")
            ),
            "levels",
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cost``, which is null only if there was no training data.

        An unseen lane falls back to the level of the reverse lane, then to the mean level of lanes
        with the same departure, then to the global mean. An unseen vendor gets zero markup.
        """
        departure, arrival = LANE_KEYS
        reverse_levels = self._levels.toDF(arrival, departure, "return_level")
        departure_levels = self._levels.groupBy(departure).agg(
            expr("avg(level) AS departure_level")
        )
        lane_levels = self._levels.join(reverse_levels, LANE_KEYS, "full")
        enriched = join_lookup(df, departure_levels, departure, "left").join(
            self._markups, "vendor", "left"
        )
        enriched = join_lookup(enriched, lane_levels, LANE_KEYS, "left")
        global_level = self._levels.agg(avg("level")).scalar()
        level = coalesce("level", "return_level", "departure_level", global_level)
        cost = exp(level + expr("coalesce(markup, 0)") + self._curve)
        return enriched.select(*df.columns, cost.alias("predicted_cost"))


def _fit_seasonal_trend(net_costs: DataFrame, cutoff: date) -> Column:
    """Regress the daily mean residual from the lane medians on a trend and yearly Fourier terms."""
    years = f"datediff(quote_date, DATE'{cutoff}') / 365.25D"
    terms = {
        "trend": expr(f"greatest(-{TREND_YEARS}, least({years}, {TREND_YEARS}))"),
        "sine": expr(f"sin(2 * pi() * {years})"),
        "cosine": expr(f"cos(2 * pi() * {years})"),
    }
    daily_residuals = net_costs.groupBy("quote_date").agg(
        expr("avg(net - median) AS distance"), expr("count(*) AS quotes")
    )
    return fit_with_prior(
        daily_residuals,
        terms,
        col("distance"),
        PRIOR_CURVE_QUOTES,
        weight=col("quotes"),
    )
