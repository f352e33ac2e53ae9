"""Clustering of users by the items they own, with cost linear in the number of purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from tallymill.operators.joins import join_lookup
from tallymill.operators.sizing import ROWS_PER_TASK, repartition_by_size
from tallymill.storage.scratch import ScratchTable

NUM_CLUSTERS = 24
NUM_ITERATIONS = 5
# Users with more items than this are downweighted to cap their influence on a cluster.
FULL_WEIGHT_ITEMS = 50
# Fraction of an item's owner count spread evenly over the clusters, so that no item has zero likelihood in any.
SMOOTHING = 0.4


def cluster_users(
    user_items: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return ``(user, taste)`` cluster assignments from a materialized table of distinct ``(user, item)`` rows.

    Clusters are initialized by hashing the user. Each iteration counts each item's owners per cluster and
    reassigns every user to the cluster that maximizes the likelihood of their items. A user's own purchases are
    excluded from those counts; otherwise rare items would keep every user in their initial cluster.
    """
    assignments_table, item_counts_table = (
        ScratchTable(user_items.sparkSession, label)
        for label in ("tastes", "liked-items")
    )
    assignments = assignments_table.save(
        user_items.groupBy("user")
        .agg(expr(f"least(1, {FULL_WEIGHT_ITEMS} / count(*)) AS say"))
        .withColumn("taste", pmod(F.hash("user"), lit(num_clusters)))
    )
    weight_exprs = [
        f"if(taste = {cluster_id}, say, 0)" for cluster_id in range(num_clusters)
    ]
    purchase_count = user_items.count()
    # Salt users with more than ROWS_PER_TASK items to spread them across several tasks.
    salt = expr(f"pmod(hash(item), ceil({FULL_WEIGHT_ITEMS} / say / {ROWS_PER_TASK}))")
    for _ in range(num_iterations):
        purchases = join_lookup(user_items, assignments, "user")
        item_counts = item_counts_table.save(
            purchases.groupBy("item").agg(
                expr("sum(say) AS owners"),
                *(
                    expr(f"sum({weight}) AS in_{n}")
                    for n, weight in enumerate(weight_exprs)
                ),
            )
        )
        total_size, *cluster_sizes = (
            size or 0.0
            for size in item_counts.selectExpr(
                "sum(owners + 1)", *(f"sum(in_{n})" for n in range(num_clusters))
            ).first()
        )
        pseudocount = f"{SMOOTHING / num_clusters}D * (owners - say + 1)"
        log_likelihoods = ", ".join(
            f"round(sum(ln((in_{n} - {weight} + {pseudocount}) / {size + SMOOTHING / num_clusters * total_size}D)), 6)"
            for n, (weight, size) in enumerate(zip(weight_exprs, cluster_sizes))
        )
        # A sort-merge join keeps an item's repeated counts adjacent, so they compress well in the shuffle.
        with_counts = purchases.join(item_counts.hint("merge"), "item")
        assignments = assignments_table.save(
            repartition_by_size(with_counts, purchase_count, "user", salt)
            .groupBy("user", "say")
            .agg(expr(f"array({log_likelihoods}) AS fits"))
            .selectExpr(
                "user", "say", "int(array_position(fits, array_max(fits))) - 1 AS taste"
            )
        )
    return assignments.drop("say")
