"""Hamming-distance self-join of 64-bit values, by traversing node pairs of a binary trie.

A node pair whose prefixes already exceed the maximum distance is pruned along with its subtrees.
Spark expands the top of the trie until each node pair fits in one task, which traverses the rest.
By the pigeonhole principle, two values within distance ``k`` match exactly in one of ``k + 1`` bit
blocks. The trie is therefore traversed once per block, with that block rotated into the high bits,
where only exact matches need to be followed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from tallymill.llm.workers import prepare_workers
from tallymill.operators.joins import join_lookup
from tallymill.storage.scratch import materialize, materialize_and_count

NODE_PAIR_ROWS = 250_000
BITS_PER_LEVEL = 4
_NODE_PAIR_COLUMNS = ["turn", "depth", "difference", "prefix"]
_PAIRS_PER_STEP = 2**18


def find_hamming_edges(
    values: DataFrame, max_distance: int, node_pair_rows: int = NODE_PAIR_ROWS
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as all ``bits`` pairs within ``max_distance``.

    The values must be distinct. Each task reduces its matching pairs to a spanning forest, so a
    dense cluster produces roughly one edge per value. A task holds at most ``node_pair_rows``
    values for any one node pair.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31.")
    depth = 64 // (max_distance + 1)
    rotation_exprs = ", ".join(
        f"{rotation}, {_rotate_left_expr('bits', rotation)}"
        for rotation in range(0, depth * (max_distance + 1), depth)
    )
    members = values.selectExpr(
        f"stack({max_distance + 1}, {rotation_exprs}) AS (turn, bits)",
        "0L AS difference",
    )

    ready_dfs = []
    while True:
        members = members.withColumns(
            {"depth": lit(depth), "prefix": _pair_prefix(depth)}
        )
        pair_stats = members.groupBy(*_NODE_PAIR_COLUMNS).agg(
            count("*").alias("size"),
            F.min("bits").alias("low"),
            F.max("bits").alias("high"),
        )
        # Two distinct nodes form a pair only if both are non-empty.
        both_nonempty = (col("difference") == 0) | (
            shiftrightunsigned(expr("low ^ high"), 64 - depth) != 0
        )
        large_pairs = pair_stats.filter(
            both_nonempty & (col("size") > max(2, node_pair_rows))
        ).select(*_NODE_PAIR_COLUMNS)
        large_pairs, large_count = materialize_and_count(
            large_pairs, "large-node-pairs"
        )
        if not ready_dfs and not large_count:
            ready_dfs.append(members)
            break
        small_pairs = pair_stats.filter(
            both_nonempty & col("size").between(2, max(2, node_pair_rows))
        ).select(*_NODE_PAIR_COLUMNS)
        ready_dfs.append(
            materialize(
                join_lookup(members, small_pairs, _NODE_PAIR_COLUMNS, "left_semi"),
                "small-node-pairs",
            )
        )
        if not large_count:
            break
        step = min(BITS_PER_LEVEL, 64 - depth)
        child_difference = shiftleft("difference", step).bitwiseOR(col("flip"))
        members = (
            materialize(
                members.join(large_pairs, _NODE_PAIR_COLUMNS, "left_semi"), "node-pairs"
            )
            .withColumn("flip", explode(lit(list(range(2**step)))))
            .select("turn", "bits", child_difference.alias("difference"))
            .filter(bit_count("difference") <= max_distance)
        )
        depth += step

    prepare_workers(values.sparkSession)
    partitioned = (
        reduce(DataFrame.unionByName, ready_dfs)
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS)
    )
    return partitioned.mapInArrow(
        partial(_traverse_partition, max_distance=max_distance),
        "source bigint, target bigint",
    )


def _rotate_left_expr(column: str, rotation: int) -> str:
    return (
        f"shiftleft({column}, {rotation}) | shiftrightunsigned({column}, {64 - rotation})"
        if rotation
        else column
    )


def _pair_prefix(depth: int) -> Column:
    """Return the smaller of a node pair's two prefixes, which together with their XOR identifies the pair."""
    prefix = shiftrightunsigned("bits", 64 - depth)
    return least(prefix, prefix.bitwiseXOR(col("difference")))


def _traverse_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Traverse the complete node pairs in each batch, buffering the last since it may continue in the next batch."""
    pending = np.zeros((len(_NODE_PAIR_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                np.stack(
                    [batch[name].to_numpy() for name in [*_NODE_PAIR_COLUMNS, "bits"]]
                ),
            ]
        )
        last_start = np.flatnonzero(_is_pair_start(rows))[-1]
        pending = rows[:, last_start:]
        if last_start:
            yield _traverse_node_pairs(rows[:, :last_start], max_distance)
    if pending.size:
        yield _traverse_node_pairs(pending, max_distance)


def _is_pair_start(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))


def _traverse_node_pairs(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    is_start = _is_pair_start(rows)
    rotation, _, difference, _, bits = rows.view(np.uint64)
    bits = bits[np.lexsort((bits, np.cumsum(is_start)))]
    trie = Trie(bits, np.flatnonzero(is_start))
    # For a node paired with itself, compare the two children of every internal node in its subtree.
    # Two distinct nodes are the children of their common root, so only that root is expanded.
    is_root = np.arange(len(trie.left)) < is_start.sum()
    internal_nodes = np.flatnonzero(
        (trie.left >= 0) & ((difference[trie.first] == 0) | is_root)
    )
    parents = np.arange(len(bits))
    for indices_a, indices_b in trie.close_pairs(
        trie.left[internal_nodes], trie.left[internal_nodes] + 1, max_distance
    ):
        _union(parents, indices_a, indices_b)
    parents = _find(parents, np.arange(len(bits)))
    unrotated = (bits >> rotation | bits << (64 - rotation) % 64).view(np.int64)
    non_roots = np.flatnonzero(parents != np.arange(len(bits)))
    return pa.record_batch(
        [unrotated[non_roots], unrotated[parents[non_roots]]], ["source", "target"]
    )


class Trie:
    """Path-compressed binary tries over sorted runs of distinct unsigned values.

    Node ``i`` is the root of run ``i``. A node covers the values starting at index ``first``, which
    agree on the bit mask ``shared``. Its children are ``left`` and ``left + 1``; ``left`` is -1 for a leaf.
    """

    def __init__(self, values: np.ndarray, run_starts: np.ndarray):
        levels, node_count = [], 0
        low = run_starts
        high = np.append(run_starts[1:], len(values))
        while len(low):
            suffix_mask = values[low] ^ values[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            node_count += len(low)
            levels.append(
                (
                    low,
                    ~suffix_mask,
                    np.where(
                        is_internal, node_count + 2 * (np.cumsum(is_internal) - 1), -1
                    ),
                )
            )
            low = low[is_internal]
            high = high[is_internal]
            suffix_mask = suffix_mask[is_internal]
            middle = _first_with_bit(
                values, low, high - 1, suffix_mask ^ suffix_mask >> 1
            )
            low = np.stack([low, middle], axis=1).ravel()
            high = np.stack([middle, high], axis=1).ravel()
        self.first, self.shared, self.left = (
            np.concatenate(column) for column in zip(*levels)
        )
        self._prefix = values[self.first]

    def close_pairs(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of the values under these node pairs that differ in at most ``max_distance`` bits."""
        stack = [(nodes_a, nodes_b)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                continue
            mask_a = self.shared[nodes_a]
            mask_b = self.shared[nodes_b]
            in_range = (
                np.bitwise_count(
                    (self._prefix[nodes_a] ^ self._prefix[nodes_b]) & mask_a & mask_b
                )
                <= max_distance
            )
            nodes_a = nodes_a[in_range]
            nodes_b = nodes_b[in_range]
            expand_a = (mask_a <= mask_b)[in_range]
            # Expand the node with the shorter prefix. If that node is a leaf, both are.
            child = self.left[np.where(expand_a, nodes_a, nodes_b)]
            other = np.where(expand_a, nodes_b, nodes_a)
            is_leaf = child < 0
            if is_leaf.any():
                yield self.first[nodes_a[is_leaf]], self.first[nodes_b[is_leaf]]
            if not is_leaf.all():
                child, other = child[~is_leaf], other[~is_leaf]
                stack.append((np.append(child, child + 1), np.append(other, other)))


def _first_with_bit(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first value with ``bit`` set. It must be unset at ``low`` and set at ``high``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_bit = values[middle] & bit != 0
        low = np.where(has_bit, low, middle)
        high = np.where(has_bit, middle, high)
    return high


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        parents[roots] = parents[parents[roots]]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _union(parents: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray) -> None:
    while len(nodes_a):
        nodes_a = _find(parents, nodes_a)
        nodes_b = _find(parents, nodes_b)
        is_disjoint = nodes_a != nodes_b
        nodes_a = nodes_a[is_disjoint]
        nodes_b = nodes_b[is_disjoint]
        np.minimum.at(
            parents, np.maximum(nodes_a, nodes_b), np.minimum(nodes_a, nodes_b)
        )
