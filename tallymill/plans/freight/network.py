"""Graph analyses of the freight network, with zip codes as nodes and quoted lanes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from tallymill.operators.graphs import shortest_paths, page_rank
from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.plans.freight.sentences import parse_sentences
from tallymill.storage.scratch import materialize


def find_cheapest_routes(
    quotes: DataFrame, source_zipcode: str | None = None
) -> DataFrame:
    """Find the cheapest route from a source zip code to every reachable zip code.

    Each lane is weighted by its lowest quote. The source defaults to the departure with the most quotes.
    """
    lanes = materialize(
        quotes.groupBy(LANE_KEYS)
        .agg(F.min("cost_per_ton"), count("*"))
        .toDF("source", "target", "cost", "quotes"),
        "lanes",
    )
    if source_zipcode is None:
        departure_counts = lanes.groupBy("source").agg(expr("sum(quotes) AS quotes"))
        top_departure = departure_counts.orderBy(desc("quotes"), "source").first()
        source_zipcode = top_departure.source if top_departure else None
    source = lit(source_zipcode).cast("string")
    source_node = (
        quotes.sparkSession.range(1, numPartitions=1)
        .select(source.alias("node"))
        .dropna()
    )
    return (
        shortest_paths(lanes, source_node)
        .select("node", source, "cost", "legs")
        .toDF("zipcode", "source_zipcode", "total_cost", "legs")
    )


def compute_hub_pagerank(lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each zip code, with one edge per parsed sentence regardless of week and cost."""
    edges = parse_sentences(lines).select(LANE_KEYS).dropna().toDF("source", "target")
    return page_rank(edges, iterations).toDF("zipcode", "score")
