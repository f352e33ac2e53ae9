"""Spend aggregations by customer and by item.

Ids are compared as exact strings, and null ids form their own group. Amounts are 32-bit floats,
which Spark sums in double precision.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, when

from tallymill.functions.numbers import is_finite, round_to_cents
from tallymill.operators.ordering import add_global_row_number

MAX_RANKED_AMOUNT = 1_000_000
# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the group's rows.
PERCENTILE_ACCURACY = 1000


def compute_total_spend(orders: DataFrame) -> DataFrame:
    """Compute each customer's total spend: null if all amounts are null, NaN if any amount is NaN."""
    return orders.groupBy("cust_id").agg(F.sum("amount_spent").alias("total_spent"))


def compute_spend_stats(orders: DataFrame) -> DataFrame:
    """Compute each customer's total, maximum and mean amount."""
    return orders.groupBy("cust_id").agg(
        F.sum("amount_spent").alias("total_spent"),
        F.max("amount_spent").alias("max_spent"),
        avg("amount_spent").alias("avg_spent"),
    )


def compute_spend_stats_sql(
    orders: DataFrame, view_name: str = "customer_orders"
) -> DataFrame:
    """Register the orders as a temp view and run the SQL equivalent of :func:`compute_spend_stats`."""
    orders.createOrReplaceTempView(view_name)
    return orders.sparkSession.sql(
        """
        SELECT cust_id,
               sum(amount_spent) AS total_spent,
               max(amount_spent) AS max_spent,
               avg(amount_spent) AS avg_spent
        FROM IDENTIFIER(:view)
        GROUP BY cust_id
        """,
        args={"view": view_name},
    )


def rank_customers_by_spend(orders: DataFrame) -> DataFrame:
    """Rank customers with a non-null id by exact total spend, adding the decile and running total."""
    totals = (
        orders.filter("cust_id IS NOT NULL")
        .filter(f"amount_spent BETWEEN -{MAX_RANKED_AMOUNT} AND {MAX_RANKED_AMOUNT}")
        .groupBy("cust_id")
        .agg(F.sum(round_to_cents("amount_spent")).alias("total_spent"))
    )
    ranked = add_global_row_number(
        totals,
        [desc("total_spent"), "cust_id"],
        "place",
        total="customers",
        running_sums={"running_total": "total_spent"},
    )
    return ranked.selectExpr(
        "cust_id",
        "total_spent",
        "place",
        "CAST(running_total AS decimal(28, 2)) AS running_total",
        "int(10 * (place - 1) div customers) + 1 AS decile",
    )


def compute_item_stats(orders: DataFrame) -> DataFrame:
    """Compute each item's order, buyer, repeat buyer and refund counts, and its revenue from finite amounts."""
    buyer_totals = (
        orders.withColumn(
            "amount", when(is_finite("amount_spent"), col("amount_spent"))
        )
        .groupBy("item_id", "cust_id")
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(amount_spent < 0) AS refunds"),
            expr("count(amount) AS amounts"),
            expr("sum(amount) AS spent"),
        )
    )
    return buyer_totals.groupBy("item_id").agg(
        expr("sum(orders) AS order_rows"),
        expr("count(cust_id) AS buyers"),
        expr("count_if(cust_id IS NOT NULL AND orders > 1) AS repeat_buyers"),
        expr("sum(refunds) AS refund_rows"),
        expr("sum(spent) AS total_spent"),
        expr("try_divide(sum(spent), sum(amounts)) AS avg_spent"),
    )


def estimate_item_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate each item's median, 90th and 99th percentile. Estimates are observed amounts, not interpolated."""
    percentiles_expr = f"percentile_approx(amount_spent, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) AS p"
    return (
        orders.filter(is_finite("amount_spent"))
        .groupBy("item_id")
        .agg(expr("count(*) AS amounts"), expr(percentiles_expr))
        .selectExpr("item_id", "amounts", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
