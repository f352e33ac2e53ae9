"""Price aggregations by lane, week and vendor. Every function takes the output of :func:`quotes.parse_priced_quotes`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag, lead

from tallymill.functions.dates import week_start
from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.quantiles import describe_groups
from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.storage.scratch import materialize

LANE_WEEK_KEYS = [*LANE_KEYS, "week_start"]
OUTLIER_FACTOR = 5


def compute_lane_stats(quotes: DataFrame) -> DataFrame:
    """Compute the quote count, vendor count and cost statistics for each lane, including outliers."""
    price_counts = materialize(
        quotes.groupBy(*LANE_KEYS, "vendor", "cost_per_ton").agg(
            expr("count(*) AS copies")
        ),
        "prices",
    )
    vendor_counts = price_counts.groupBy(LANE_KEYS).agg(
        count_distinct("vendor").alias("vendors")
    )
    cost_stats = describe_groups(
        price_counts, LANE_KEYS, "cost_per_ton", copies="copies"
    )
    return join_nullable_keys(cost_stats, vendor_counts, LANE_KEYS).selectExpr(
        *LANE_KEYS,
        "count AS quotes",
        "vendors",
        "minimum AS min_cost",
        "maximum AS max_cost",
        "mean AS avg_cost",
        "median AS median_cost",
    )


def find_outlier_quotes(
    quotes: DataFrame, factor: float = OUTLIER_FACTOR, min_quotes: int = 5
) -> DataFrame:
    """Find quotes more than ``factor`` times above or below the median, for lanes with at least ``min_quotes`` quotes.

    Most are data entry errors, such as cents entered as dollars, that would skew a mean or rank as cheapest.
    Duplicate quotes are collapsed into one row and counted in ``copies``.
    """
    distinct_quotes = materialize(
        quotes.groupBy(quotes.columns).agg(expr("count(*) AS copies")), "quotes"
    )
    medians = describe_groups(
        distinct_quotes, LANE_KEYS, "cost_per_ton", copies="copies"
    ).filter(f"count >= {min_quotes}")
    return (
        join_nullable_keys(
            distinct_quotes,
            medians.selectExpr(*LANE_KEYS, "median AS median_cost"),
            LANE_KEYS,
        )
        .withColumn("cost_ratio", expr("double(cost_per_ton) / median_cost"))
        .filter(f"cost_ratio > {factor} OR cost_ratio < 1 / {factor}")
    )


def compute_weekly_offers(quotes: DataFrame) -> DataFrame:
    """Compute each non-null vendor's lowest cost (``offer``) per lane and Monday-to-Sunday week."""
    return (
        quotes.filter("quote_date IS NOT NULL AND vendor IS NOT NULL")
        .groupBy(*LANE_KEYS, week_start("quote_date").alias("week_start"), "vendor")
        .agg(F.min("cost_per_ton").alias("offer"))
    )


def find_cheapest_vendors(quotes: DataFrame) -> DataFrame:
    """Find the cheapest vendor for each lane and week, along with the lowest offer from any other vendor."""
    sort_keys = ["offer", "vendor"]
    next_offer = lead("offer").over(
        Window.partitionBy(LANE_WEEK_KEYS).orderBy(sort_keys)
    )
    return (
        top_k_per_group(compute_weekly_offers(quotes), LANE_WEEK_KEYS, sort_keys, 2)
        .withColumn("rival_cost", next_offer)
        .filter("place = 1")
        .selectExpr(*LANE_WEEK_KEYS, "vendor", "offer AS best_cost", "rival_cost")
    )


def compute_weekly_change(quotes: DataFrame) -> DataFrame:
    """Compute each lane's lowest weekly cost and its ratio to that of the previous quoted week."""
    lane_window = Window.partitionBy(LANE_KEYS).orderBy("week_start")
    best_cost = col("best_cost").cast("double")
    return (
        quotes.filter("quote_date IS NOT NULL")
        .groupBy(*LANE_KEYS, week_start("quote_date").alias("week_start"))
        .agg(F.min("cost_per_ton").alias("best_cost"))
        .withColumns(
            {
                "previous_week": lag("week_start").over(lane_window),
                "cost_ratio": best_cost / lag(best_cost).over(lane_window),
            }
        )
    )


def compute_price_index(quotes: DataFrame) -> DataFrame:
    """Compute each vendor's win count and price index over the lane-weeks with multiple vendors.

    ``price_index`` is the median ratio of the vendor's offer to the lowest offer, so 1 means usually cheapest.
    """
    offers = materialize(compute_weekly_offers(quotes), "offers")
    multi_vendor_weeks = (
        offers.groupBy(LANE_WEEK_KEYS)
        .agg(expr("min(offer) AS lowest"), expr("count(*) AS vendors"))
        .filter("vendors > 1")
    )
    ratios = join_nullable_keys(offers, multi_vendor_weeks, LANE_WEEK_KEYS).selectExpr(
        "vendor", "double(offer) / double(lowest) AS ratio"
    )
    return describe_groups(
        ratios, ["vendor"], "ratio", tallies={"wins": "ratio = 1"}
    ).selectExpr("vendor", "count AS contests", "wins", "median AS price_index")
