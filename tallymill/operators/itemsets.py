"""Level-wise frequent itemset mining."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, expr, monotonically_increasing_id

from tallymill.storage.scratch import ScratchTable, materialize, materialize_and_count


def frequent_itemsets(df: DataFrame, items_col: str, min_support: float) -> DataFrame:
    """Return ``(itemset, count)`` for itemsets in at least a ``min_support`` fraction of non-empty transactions.

    ``items_col`` must hold sorted arrays without duplicates. Candidates are generated only by extending
    a frequent itemset with a later item, so cost scales with the number of frequent itemsets rather than
    the subsets of a long transaction. Infrequent items are pruned first, and each level builds on the
    materialized rows of the previous one. Unlike FP-growth, no task has to hold a tree of all
    transactions that share a popular item.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    observation = Observation()
    transactions = materialize(
        df.groupBy(col(items_col).alias("rest"))
        .count()
        .withColumn("list", monotonically_increasing_id())
        .observe(
            observation, expr("coalesce(sum(if(size(rest) > 0, count, 0)), 0) AS lists")
        ),
        "lists",
    )
    min_count = math.ceil(Fraction(str(min_support)) * observation.get["lists"])

    def count_frequent(candidates: DataFrame) -> tuple[DataFrame, int]:
        counts = candidates.groupBy("itemset").agg(expr("sum(count) AS count"))
        return materialize_and_count(counts.filter(f"count >= {min_count}"), "itemsets")

    exploded_items = transactions.selectExpr(
        "list", "explode(rest) AS item", "count"
    ).withColumn("itemset", array("item"))
    level_itemsets, level_count = count_frequent(exploded_items)
    partial_sets = (
        exploded_items.join(level_itemsets, "itemset", "left_semi")
        .groupBy("list", "count")
        .agg(expr("sort_array(collect_list(item)) AS rest"))
        .withColumn("itemset", expr("slice(rest, 1, 0)"))
    )
    all_itemsets = level_itemsets
    itemset_size = 1
    checkpoint = ScratchTable(df.sparkSession, "partial-sets")
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while level_count > itemset_size:
        itemset_size += 1
        extended = (
            _extend_itemsets(partial_sets)
            .filter("size(rest) > 0")
            .join(level_itemsets, "itemset", "left_semi")
        )
        partial_sets = checkpoint.save(
            extended.groupBy("itemset", "rest").agg(expr("sum(count) AS count"))
        )
        level_itemsets, level_count = count_frequent(_extend_itemsets(partial_sets))
        all_itemsets = all_itemsets.unionByName(level_itemsets)
    return all_itemsets


def _extend_itemsets(partial_sets: DataFrame) -> DataFrame:
    return partial_sets.selectExpr(
        "*", "posexplode(rest) AS (position, item)"
    ).selectExpr(
        "concat(itemset, array(item)) AS itemset",
        "slice(rest, position + 2, size(rest)) AS rest",
        "count",
    )
