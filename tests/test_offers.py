"""Tests that the recommender scales with order volume by adding tasks while keeping task size bounded."""

from tallymill.operators import sizing
from tallymill.plans.orders.baskets import ItemRecommender
from tests.support import collect_rows
from tests.workload import run_and_trace, get_shuffle_nodes


def test_recommendation_candidates_are_shuffled_into_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2_000)
    orders_df = spark.range(12_000).selectExpr(
        "string(id div 60) AS cust_id", "string(id % 70) AS item_id"
    )
    recommender = ItemRecommender(orders_df, tastes=2)
    for job in (recommender.offers, recommender.best_seller_offers):
        recommendations_df, plan_nodes = run_and_trace(spark, job)
        assert collect_rows(
            recommendations_df.groupBy("cust_id").count().groupBy("count").count()
        ) == [(10, 200)]
        assert recommendations_df.join(orders_df, ["cust_id", "item_id"]).isEmpty()
        largest_shuffle = max(get_shuffle_nodes(plan_nodes), key=lambda node: node.rows)
        assert (
            largest_shuffle.rows >= 12_000
            and largest_shuffle.rows / largest_shuffle.partitions <= 2_000
        )
