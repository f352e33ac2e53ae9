"""Detection of customers whose orders are split across formatting variants of the same id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallymill.functions.numbers import is_finite
from tallymill.operators.joins import join_lookup
from tallymill.storage.scratch import materialize


def find_id_variants(orders: DataFrame) -> DataFrame:
    """Return the ids that differ from a canonical id only by leading zeros or surrounding spaces.

    The spend reports compare ids as exact strings, so each variant counts as a separate customer.
    The canonical ``main_cust_id`` is the variant with the most orders, with ties broken by sort
    order. Each row has the order count and sum of finite amounts that a correction would move to it.
    """
    totals_by_id = materialize(
        orders.filter("trim(cust_id) != ''")
        .groupBy("cust_id")
        .agg(
            count("*").alias("order_rows"),
            F.sum(when(is_finite("amount_spent"), col("amount_spent"))).alias(
                "total_spent"
            ),
        )
        .withColumn("bare_id", expr("trim(LEADING '0' FROM trim(cust_id))")),
        "customers",
    )
    canonical_ids = (
        totals_by_id.groupBy("bare_id")
        .agg(
            expr("min_by(cust_id, struct(-order_rows, cust_id)) AS main_cust_id"),
            expr("count(*) AS spellings"),
        )
        .filter("spellings > 1")
    )
    return (
        join_lookup(totals_by_id, canonical_ids, "bare_id")
        .filter("cust_id != main_cust_id")
        .select("cust_id", "main_cust_id", "order_rows", "total_spent")
    )
