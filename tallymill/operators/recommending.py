"""Top-k recommendations from item-to-item co-occurrence rates or from user clusters."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from tallymill.operators.ordering import add_global_row_number, top_k_per_group
from tallymill.operators.sizing import repartition_by_size
from tallymill.storage.scratch import materialize, materialize_and_count

# Rates are summed as scaled integers so that ties do not depend on floating-point summation order.
_RATE_SCALE = 1_000_000_000
_RANKS_PER_ROW = 1024
_VOTES_PER_RECOMMENDATION = 6
_DEPTH_GROWTH_FACTOR = 5


def rank_by_popularity(votes: DataFrame) -> DataFrame:
    """Return ``(item, rank)`` from ``(item, votes)``, by descending votes with ties in code point order."""
    return add_global_row_number(votes, [desc("votes"), "item"], "rank").select(
        "item", "rank"
    )


def recommend(
    user_items: DataFrame, popularity: DataFrame, model: DataFrame | None, k: int
) -> DataFrame:
    """Return ``(user, place, item)`` for each user's top ``k`` items in ``popularity`` that they do not own.

    ``user_items`` has distinct ``(user, item)`` rows; a null item represents a user who owns nothing.
    ``model`` has ``(item, suggestion, rate)`` rows with non-negative rates. A candidate's score is the sum of
    its rates from the user's items. Popularity breaks ties, backfills when the model yields too few
    candidates, and is the only criterion if there is no model.

    Until the final join, candidates are identified by rank, which is much cheaper to group by than an id.
    """
    candidates, row_count = _build_baseline_candidates(
        _compute_candidate_depths(user_items, k), user_items.join(popularity, "item")
    )
    if model is not None:
        votes = (
            model.join(popularity.toDF("suggestion", "rank"), "suggestion")
            .groupBy("item", "rank")
            .agg(expr(f"sum(bigint(rate * {_RATE_SCALE})) AS score"))
        )
        scored, scored_count = _score_top_k_candidates(
            user_items, popularity, materialize(votes, "votes"), k
        )
        candidates = candidates.unionByName(scored)
        row_count = row_count + scored_count
    return (
        _select_top_k_unowned(candidates, row_count, k)
        .join(popularity, "rank")
        .select("user", "place", "item")
    )


def recommend_by_cluster(
    user_items: DataFrame, popularity: DataFrame, user_clusters: DataFrame, k: int
) -> DataFrame:
    """Like :func:`recommend`, but rank items by owner count within each cluster, given as ``(user, taste)`` rows.

    Every cluster ranks all items. The top ``k`` for a user who owns ``n`` items are within the first
    ``n + k`` positions of that ranking, so only those positions are considered.
    """
    owner_counts = (
        user_items.join(user_clusters, "user")
        .groupBy("taste", "item")
        .agg(expr("count(*) AS owners"))
    )
    cluster_ids = [
        row.taste
        for row in user_clusters.select("taste").distinct().orderBy("taste").collect()
    ]
    cluster_items = popularity.withColumn(
        "taste", explode(lit(cluster_ids).cast("array<int>"))
    )
    item_count = popularity.count()
    depths = _compute_candidate_depths(user_items, k)
    row_count = item_count * len(cluster_ids)
    join_keys = ["taste", "item"]
    with_counts = repartition_by_size(cluster_items, row_count, *join_keys).join(
        repartition_by_size(owner_counts, row_count, *join_keys), join_keys, "left"
    )
    numbered = add_global_row_number(
        with_counts, ["taste", desc("owners"), "rank"], "row", row_count=row_count
    )
    rankings = numbered.select(
        *join_keys, ((col("row") - 1) % max(1, item_count) + 1).alias("rank")
    )
    max_depth = depths.selectExpr("coalesce(max(depth), 0)").first()[0]
    rankings = materialize(rankings.filter(f"rank <= {max_depth}"), "rankings")

    candidates, row_count = _build_baseline_candidates(
        depths, user_items.join(user_clusters, "user").join(rankings, join_keys)
    )
    top_k = _select_top_k_unowned(candidates, row_count, k)
    return (
        top_k.join(user_clusters, "user")
        .join(rankings, ["taste", "rank"])
        .select("user", "place", "item")
    )


def _score_top_k_candidates(
    user_items: DataFrame, popularity: DataFrame, votes: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return candidate rows with exact scores for each user's top ``k``, and their approximate row count.

    A popular item votes for nearly every other item, so joining all votes would yield users times items rows.
    As in Fagin's threshold algorithm, each item's highest votes are read first. They yield a shortlist, which
    is scored exactly, and an upper bound on any score outside it. Only users whose top ``k`` do not
    exceed that bound continue to the lower votes, reading all of them if necessary.
    """
    votes_per_item = materialize(votes.groupBy("item").count(), "vote-counts")
    resolved = []
    resolved_count = 0
    depth = _VOTES_PER_RECOMMENDATION * max(k, 1)
    while True:
        user_item_count, vote_count = (
            user_items.join(votes_per_item, "item")
            .selectExpr("count(*)", "coalesce(sum(count), 0)")
            .first()
        )
        if vote_count <= 2 * user_item_count * depth:
            remaining = _to_candidates(user_items.join(votes, "item"))
            return (
                reduce(DataFrame.unionByName, resolved, remaining),
                resolved_count + vote_count,
            )

        shortlist_size = depth // 2
        thresholds, margins = _prune_votes(votes, popularity, depth)
        shortlist = _select_top_k_unowned(
            user_items.join(margins, "item"), user_item_count * depth, shortlist_size
        )
        shortlist = materialize(
            shortlist.withColumnRenamed("score", "lead"), "shortlist"
        )
        shortlist_votes = (
            shortlist.select("user", "rank")
            .join(user_items, "user")
            .join(votes, ["item", "rank"])
        )
        top_k, top_k_count = materialize_and_count(
            _select_top_k_unowned(
                _to_candidates(shortlist_votes), user_item_count * shortlist_size, k
            ),
            "best",
        )

        # A score outside the shortlist is at most the sum of the thresholds plus the last shortlist entry's margin.
        unresolved_users = (
            user_items.join(thresholds, "item")
            .selectExpr("user", "floor AS excess", "true AS has_unread")
            .union(
                shortlist.filter(f"place = {shortlist_size}").selectExpr(
                    "user", "lead", "false"
                )
            )
            .union(top_k.filter(f"place = {k}").selectExpr("user", "-score", "false"))
            .groupBy("user")
            .agg(expr("max(has_unread) AND sum(excess) >= 0 AS is_open"))
        )
        unresolved_users = materialize(
            unresolved_users.filter("is_open").select("user"), "undecided"
        )
        resolved.append(
            _to_candidates(top_k.join(unresolved_users, "user", "left_anti"))
        )
        user_items = materialize(
            user_items.join(unresolved_users, "user", "left_semi"), "undecided-items"
        )
        resolved_count = resolved_count + top_k_count
        depth = depth * _DEPTH_GROWTH_FACTOR


def _prune_votes(
    votes: DataFrame, popularity: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's threshold (``floor``, its highest vote beyond ``depth``) and its top votes' margins over it."""
    top_votes = materialize(
        top_k_per_group(votes, ["item"], [desc("score"), "rank"], depth + 1),
        "strongest-votes",
    )
    thresholds = top_votes.filter(f"place > {depth}").selectExpr(
        "item", "score AS floor"
    )
    margins = (
        top_votes.filter(f"place <= {depth}")
        .join(thresholds, "item", "left")
        .selectExpr(
            "item", "rank", "score - coalesce(floor, 0) AS score", "false AS owns"
        )
    )
    return thresholds, materialize(
        margins.union(popularity.selectExpr("item", "rank", "0L", "true")), "leads"
    )


def _to_candidates(
    df: DataFrame, score_expr: str = "score", owns: bool = False
) -> DataFrame:
    return df.selectExpr("user", "rank", f"{score_expr} AS score", f"{owns} AS owns")


def _select_top_k_unowned(candidates: DataFrame, row_count: int, k: int) -> DataFrame:
    """Return ``(user, rank, score, place)`` for each user's top ``k`` unowned candidates by total score."""
    bucketed = candidates.selectExpr(
        "user", "rank", "score", "owns", f"rank div {_RANKS_PER_ROW} AS stretch"
    )
    unowned = (
        repartition_by_size(bucketed, row_count, "user", "stretch")
        .groupBy("user", "stretch", "rank")
        .agg(expr("sum(score) AS score"), expr("max(owns) AS owns"))
        .filter("NOT owns")
    )
    return top_k_per_group(
        unowned.select("user", "rank", "score"), ["user"], [desc("score"), "rank"], k
    )


def _compute_candidate_depths(user_items: DataFrame, k: int) -> DataFrame:
    """Return ``(user, depth)``, the number of top ranks needed to leave ``k`` after excluding all owned items."""
    return materialize(
        user_items.groupBy("user").agg(expr(f"count(item) + {k} AS depth")), "depths"
    )


def _build_baseline_candidates(
    depths: DataFrame, owned_ranks: DataFrame
) -> tuple[DataFrame, int]:
    """Return zero-score candidates for the top ranks, exclusion rows for ``owned_ranks``, and an estimated row count."""
    candidates = _to_candidates(_explode_top_ranks(depths), "0L").union(
        _to_candidates(owned_ranks, "0L", owns=True)
    )
    return candidates, depths.selectExpr("2 * coalesce(sum(depth), 0)").first()[0]


def _explode_top_ranks(depths: DataFrame) -> DataFrame:
    chunk_starts = f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS start"
    chunks = depths.selectExpr("user", "depth", chunk_starts).repartition(
        "user", "start"
    )
    return chunks.selectExpr(
        "user",
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS rank",
    )
