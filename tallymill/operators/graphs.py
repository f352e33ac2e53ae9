"""Graph algorithms implemented as joins and aggregations over an edge table.

Each step propagates values along the edges with :func:`join_lookup`, which splits a high-degree node's
edges across tasks, and pre-aggregates them per node before the shuffle. State is checkpointed to shared
storage every few steps to truncate lineage and limit recomputation after an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.joins import join_lookup, join_nullable_keys
from tallymill.storage.scratch import ScratchTable, materialize, materialize_and_count

CHECKPOINT_INTERVAL = 5


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of PageRank iterations over ``(source, target)`` links.

    Duplicate links increase the edge weight. A dangling node distributes its score across all nodes.

    Uniformly distributed mass is held by a virtual teleport node with a null ID, whose outgoing
    transitions are the mean of all nodes' transitions. Each iteration is then a single join and sum,
    with no global aggregate to wait for. A node's score is its own mass plus its share of the teleport mass.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1.")
    edges = materialize(links.groupBy("source", "target").count(), "links")
    nodes, node_count = materialize_and_count(
        edges.selectExpr("stack(2, source, count, target, 0L) AS (node, links)")
        .groupBy("node")
        .agg(expr("sum(links) AS links")),
        "nodes",
    )
    if node_count == 0:
        return nodes.selectExpr("node", "0D AS score")

    link_transitions = edges.join(nodes, expr("source = node")).selectExpr(
        "node", "target", f"{damping}D * count / links AS share"
    )
    to_teleport = nodes.selectExpr(
        "node", "NULL AS target", f"if(links > 0, 1 - {damping}D, 1) AS share"
    )
    node_transitions = link_transitions.unionByName(to_teleport)
    from_teleport = node_transitions.groupBy("target").agg(
        expr(f"sum(share) / {node_count} AS share")
    )
    transitions = materialize(
        node_transitions.unionByName(from_teleport, allowMissingColumns=True), "moves"
    )

    # All mass starts at the teleport node, so its transitions are the state after the first iteration.
    checkpoint = ScratchTable(links.sparkSession, "scores")
    node_mass = transitions.filter("node IS NULL").selectExpr(
        "target AS node", "share AS mass"
    )
    for iteration in range(2, iterations + 1):
        node_mass = (
            join_nullable_keys(transitions, node_mass, ["node"])
            .groupBy(expr("target AS node"))
            .agg(expr("sum(mass * share) AS mass"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            node_mass = checkpoint.save(node_mass)

    teleport_share = node_mass.filter("node IS NULL").first().mass / node_count
    return nodes.join(node_mass, "node", "left").select(
        "node", (expr("coalesce(mass, 0)") + teleport_share).alias("score")
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, cost, legs)`` for every node reachable from ``origins``.

    ``edges`` contains ``(source, target, cost)`` with non-negative decimal costs. Ties on cost are
    broken by the fewest legs (hops).

    Each step extends only the frontier: the paths improved in the previous step. The frontier is
    materialized, so Spark broadcasts it while it is small and avoids shuffling the edges. Each step
    writes only its improved paths, which are merged every few steps.
    """
    adjacency = materialize(
        edges.selectExpr("source AS node", "target", "cost AS leg_cost"), "moves"
    )
    initial_paths = origins.selectExpr(
        "node", "CAST(0 AS decimal(28, 2)) AS cost", "0 AS legs"
    ).distinct()
    frontier, frontier_size = materialize_and_count(initial_paths, "frontier")
    checkpoint = ScratchTable(edges.sparkSession, "paths")
    paths = frontier
    step = 0
    while frontier_size:
        step += 1
        candidates = _best_paths(
            adjacency.join(frontier, "node").selectExpr(
                "target AS node",
                "CAST(cost + leg_cost AS decimal(28, 2)) AS cost",
                "legs + 1 AS legs",
            )
        )
        # Known paths have fewer legs, so a candidate must be strictly cheaper to replace one.
        known_costs = paths.selectExpr("node AS known_node", "cost AS known_cost")
        improved_paths = candidates.join(
            known_costs, expr("node = known_node AND known_cost <= cost"), "left_anti"
        )
        frontier, frontier_size = materialize_and_count(improved_paths, "frontier")
        paths = paths.union(frontier)
        if step % CHECKPOINT_INTERVAL == 0:
            paths = checkpoint.save(_best_paths(paths))
    return _best_paths(paths)


def _best_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(expr("min(struct(cost, legs)) AS path"))
        .select("node", "path.*")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the ``(source, target)`` edges.

    The root is the smallest node in a component. The algorithm alternates large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so the number of
    iterations is logarithmic in the length of the longest chain.
    """
    checkpoint = ScratchTable(edges.sparkSession, "components")
    links = checkpoint.save(
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS parent"
        )
        .distinct()
    )
    while not _is_forest_of_stars(links):
        links = checkpoint.save(_small_star(_large_star(links)))
    return links.selectExpr("node", "parent AS root")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(expr("min(parent) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return join_lookup(links, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to its smallest parent."""
    return (
        join_lookup(links, _min_parents(links), "node")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        links.selectExpr(
            "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
        )
        .groupBy("node")
        .agg(expr("sum(parents) + max(has_child) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )
