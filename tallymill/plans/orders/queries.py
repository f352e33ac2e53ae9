"""Entry points for the order queries, which read from a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.orders import baskets, deliveries, identities, segments, spend
from tallymill.plans.orders.ledger import SpendLedger
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import new_scratch_path, write_and_reload

log = logging.getLogger(__name__)


def _read_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_orders(read_table(spark, data_dir, "customer_orders_csv"))


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total spend from the order CSV files."""
    return spend.compute_total_spend(_read_csv_orders(spark, data_dir))


def customer_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total, maximum and mean amount from the order CSV files."""
    return spend.compute_spend_stats(_read_csv_orders(spark, data_dir))


def customer_spend_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total, maximum and mean amount from the archive using Spark SQL."""
    return spend.compute_spend_stats_sql(read_table(spark, data_dir, "customer_orders"))


def orders_csv_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of every order CSV line, writing valid rows and quarantining invalid lines."""
    lines = read_table(spark, data_dir, "customer_orders_csv")
    return deliveries.write_validated_orders(
        lines, output_dir or new_scratch_path(spark, "checked-orders")
    )


def customer_spend_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the persisted customer statistics from unprocessed files and return them."""
    ledger = SpendLedger(spark, output_dir or new_scratch_path(spark, "spend-ledger"))
    if not ledger.exists():
        ledger.create(read_table(spark, data_dir, "customer_orders"))
    new_file_count = ledger.merge(read_table(spark, data_dir, "customer_orders_csv"))
    log.info("Added %d order files", new_file_count)
    return ledger.read()


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with deciles and a running total."""
    return spend.rank_customers_by_spend(read_table(spark, data_dir, "customer_orders"))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer ids that differ only by leading zeros or surrounding spaces to their canonical id."""
    return identities.find_id_variants(read_table(spark, data_dir, "customer_orders"))


def item_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's order, buyer and refund counts and its revenue."""
    return spend.compute_item_stats(read_table(spark, data_dir, "customer_orders"))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the amounts spent on each item."""
    return spend.estimate_item_percentiles(
        read_table(spark, data_dir, "customer_orders")
    )


def approx_frequent_items(
    spark: SparkSession, data_dir: str, *, min_share: float = baskets.BEST_SELLER_SHARE
) -> DataFrame:
    """Find the items with at least ``min_share`` of all orders (default 0.5%), using bounded memory."""
    return baskets.best_sellers(
        read_table(spark, data_dir, "customer_orders"), min_share
    )


def items_bought_together(
    spark: SparkSession, data_dir: str, *, min_buyers: int = baskets.MIN_SHARED_BUYERS
) -> DataFrame:
    """Find item pairs with at least ``min_buyers`` buyers in common (default 3), and their lift."""
    return baskets.find_copurchased_items(
        read_table(spark, data_dir, "customer_orders"), min_buyers
    )


def similar_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = baskets.MIN_SIMILARITY,
) -> DataFrame:
    """Find a similar customer for each customer, based on the items they bought."""
    return baskets.find_similar_customers(
        read_table(spark, data_dir, "customer_orders"), min_similarity
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers into ``count`` segments (default 5) by order frequency and mean amount."""
    return segments.segment_customers(
        read_table(spark, data_dir, "customer_orders"), count
    )


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top: int = baskets.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Write ``top`` new-item recommendations per customer (default 10) and their hit counts on later orders."""
    output_dir = output_dir or new_scratch_path(spark, "recommendations")
    recommender = baskets.ItemRecommender(
        read_table(spark, data_dir, "customer_orders")
    )
    recommendations = write_and_reload(recommender.offers(top), f"{output_dir}/offers")
    hits = baskets.count_hits(
        recommendations,
        recommender.best_seller_offers(top),
        _read_csv_orders(spark, data_dir),
    )
    log.info(
        "Hits: model %d, best-seller baseline %d",
        *write_and_reload(hits, f"{output_dir}/hits").first(),
    )
    return recommendations
