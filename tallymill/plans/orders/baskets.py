"""Market basket analysis: co-purchases, best sellers, similar customers and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.lookalikes import find_similar_sets
from tallymill.operators.pairs import count_cooccurrences
from tallymill.operators.recommending import (
    rank_by_popularity,
    recommend,
    recommend_by_cluster,
)
from tallymill.operators.sketches import find_frequent_values
from tallymill.operators.tastes import NUM_CLUSTERS, cluster_users
from tallymill.storage.scratch import materialize

MIN_SHARED_BUYERS = 3
BEST_SELLER_SHARE = 0.005
MIN_SIMILARITY = 0.3
NUM_RECOMMENDATIONS = 10


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct ``(cust_id, item_id)`` pairs where neither id is null."""
    return orders.select("cust_id", "item_id").dropna().distinct()


def find_copurchased_items(
    orders: DataFrame, min_buyers: int = MIN_SHARED_BUYERS
) -> DataFrame:
    """Return item pairs with at least ``min_buyers`` buyers in common. A lift of 1 indicates independence."""
    purchases = materialize(get_distinct_purchases(orders), "purchases")
    return count_cooccurrences(purchases, "cust_id", "item_id", min_buyers).selectExpr(
        "first AS item_a",
        "second AS item_b",
        "shared AS shared_buyers",
        "double(shared) * all_groups / (double(first_groups) * second_groups) AS lift",
    )


def best_sellers(orders: DataFrame, min_share: float = BEST_SELLER_SHARE) -> DataFrame:
    """Return all items with at least ``min_share`` of the orders, and none below 80% of that threshold."""
    return find_frequent_values(orders, "item_id", 0.9 * min_share)


def find_similar_customers(
    orders: DataFrame, min_similarity: float = MIN_SIMILARITY, min_items: int = 5
) -> DataFrame:
    """For each customer with at least ``min_items`` items, return one customer with a similar basket, or null."""
    purchases = materialize(
        get_distinct_purchases(orders).toDF("owner", "item"), "purchases"
    )
    matches = find_similar_sets(purchases, min_similarity, min_items)
    return matches.toDF("cust_id", "basket_size", "similar_cust_id", "similarity")


class ItemRecommender:
    """Clusters customers by purchase history and recommends the most popular items in each customer's cluster."""

    def __init__(self, orders: DataFrame, tastes: int = NUM_CLUSTERS):
        self._owned = materialize(
            get_distinct_purchases(orders).toDF("user", "item"), "purchases"
        )
        self._popularity = rank_by_popularity(
            self._owned.groupBy("item").agg(expr("count(*) AS votes"))
        )
        self._tastes = cluster_users(self._owned, tastes)

    def offers(self, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the top ``k`` items each customer has not bought, ranked as ``(cust_id, place, item_id)``."""
        return recommend_by_cluster(
            self._owned, self._popularity, self._tastes, k
        ).toDF("cust_id", "place", "item_id")

    def best_seller_offers(self, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the popularity baseline: the top ``k`` items by buyer count that each customer has not bought."""
        return recommend(self._owned, self._popularity, None, k).toDF(
            "cust_id", "place", "item_id"
        )


def count_hits(
    model: DataFrame, baseline: DataFrame, holdout_orders: DataFrame
) -> DataFrame:
    """Return one row counting the model and baseline recommendations that customers later ordered."""
    recommendations = model.selectExpr("*", "true AS learned").unionByName(
        baseline.selectExpr("*", "false AS learned")
    )
    return recommendations.join(
        get_distinct_purchases(holdout_orders), ["cust_id", "item_id"], "left_semi"
    ).selectExpr(
        "count_if(learned) AS model_hits", "count_if(NOT learned) AS baseline_hits"
    )
