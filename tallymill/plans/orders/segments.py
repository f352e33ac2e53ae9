"""Customer segmentation by order frequency and average order value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit

from tallymill.functions.numbers import is_finite
from tallymill.storage.scratch import materialize

NUM_SEGMENTS = 5
FEATURES = {"frequency": "ln(order_rows)", "ticket": "ln(avg_spent)"}
# A standard deviation below this is floating-point noise in a constant column.
_MIN_STDDEV = 1e-12


def segment_customers(
    orders: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Cluster paying customers with k-means on standardized log order count and log mean amount.

    The log transform keeps outliers, such as a shared account with many orders, from dominating the scale.
    """
    observation = Observation()
    stat_exprs = [
        expr(f"{agg_func}({feature_expr}) AS {name}_{agg_func}")
        for name, feature_expr in FEATURES.items()
        for agg_func in ("avg", "stddev_pop")
    ]
    customers = materialize(
        orders.filter("cust_id IS NOT NULL AND amount_spent > 0")
        .filter(is_finite("amount_spent"))
        .groupBy("cust_id")
        .agg(expr("count(*) AS order_rows"), expr("avg(amount_spent) AS avg_spent"))
        .observe(observation, expr("count(*) AS customers"), *stat_exprs),
        "customers",
    )
    if observation.get["customers"] == 0:
        return customers.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean = observation.get[f"{name}_avg"]
        stddev = observation.get[f"{name}_stddev_pop"]
        return (
            (expr(FEATURES[name]) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        )

    features = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(customers.withColumns({name: standardize(name) for name in FEATURES}))
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select(*customers.columns, "segment")
