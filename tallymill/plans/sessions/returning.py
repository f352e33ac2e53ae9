"""Predict the probability that a user returns next month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, explode, expr, lit

from tallymill.operators.regression import fit_with_prior
from tallymill.plans.sessions.activity import get_known_user_days
from tallymill.storage.scratch import materialize

FORECAST_MONTH = date(2024, 6, 1)
# Neutral pseudo-observations that shrink each coefficient toward zero, limiting overfitting on small samples.
PRIOR_USERS = 8

FEATURES = {
    "absence": "ln(days_away)",
    "absence_squared": "pow(ln(days_away), 2)",
    "tenure": "ln(days_known)",
    "recent_days": "ln(1 + days_in_30)",
    "quarter_days": "ln(1 + days_in_90)",
    "all_days": "ln(active_days)",
}


def predict_returns(
    channels: DataFrame, timestamps: DataFrame, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return ``(userid, last_seen, return_probability)`` for ``month``, based on earlier activity.

    Recency and frequency features are computed as of two dates. The previous month's snapshot has
    known labels and trains a logistic regression, which then scores the snapshot as of ``month``.
    """
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    user_days = (
        get_known_user_days(channels, timestamps.filter(f"ts < TIMESTAMP_NTZ'{month}'"))
        .groupBy("userid", "day")
        .agg(expr("max(last_ts) AS last_ts"))
    )
    is_training = f"as_of = DATE'{previous_month}'"
    profiles = materialize(
        _build_user_features(user_days, [previous_month, month]), "profiles"
    )
    features = {name: expr(formula) for name, formula in FEATURES.items()}
    log_odds = fit_with_prior(
        profiles.filter(is_training), features, col("returned"), PRIOR_USERS, "binomial"
    )
    probability = 1 / (1 + exp(-log_odds))
    return profiles.filter(f"NOT {is_training}").select(
        "userid", "last_seen", probability.alias("return_probability")
    )


def _build_user_features(user_days: DataFrame, as_of_dates: list[date]) -> DataFrame:
    return (
        user_days.withColumn("as_of", explode(lit(as_of_dates)))
        .withColumn("age", expr("if(day < as_of, datediff(as_of, day), NULL)"))
        .groupBy("userid", "as_of")
        .agg(
            expr("max(last_ts) AS last_seen"),
            expr("min(age) AS days_away"),
            expr("max(age) AS days_known"),
            expr("count_if(age <= 30) AS days_in_30"),
            expr("count_if(age <= 90) AS days_in_90"),
            expr("count(age) AS active_days"),
            expr("max(int(age IS NULL)) AS returned"),
        )
        .filter("active_days > 0")
    )
