"""Merkle manifests: a single root hash for a dataset and a short inclusion proof for each row.

Each group of rows forms a binary tree, and the groups' subroots are the leaves of a top-level tree.
Trees are partitioned into superblocks (fixed-height subtrees), whose roots are partitioned in turn.
The bottom-up pass reduces each superblock to its root. The top-down pass cogroups a superblock's
nodes with the few outer nodes their proofs need, so a single task can rebuild the superblock,
concatenate the inner and outer proofs, and recompute the root from them.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from tallymill.llm.workers import prepare_workers
from tallymill.operators.joins import join_lookup, join_nullable_keys
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.scratch import materialize

# Position of the sibling at each level of a proof: left, right, or no sibling.
LEFT, RIGHT, ALONE = "L", "R", "-"

_NODE_SCHEMA = "tree bigint, position bigint, size bigint, digest string"
_PROOF_SCHEMA = "subroot string, root string, sides string, siblings array<string>"
_TOP_TREE_ID = -1


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree layout. Each leaf hashes ``fields``; rows are grouped by ``group`` and ordered by ``key``.

    ``group`` and ``key`` must be numeric, string or date columns. A superblock has
    ``2 ** superblock_height`` nodes; its size does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    superblock_height: int = 11


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<value>``, or as ``-`` if null."""
    values = (col(f"`{name}`").cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def build_manifest(
    df: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Return ``(key, group, position, leaf, subroot, root, sides, siblings)`` for every row.

    Digests are hex strings, and a parent is the SHA-256 of its children's concatenated digests. An
    unpaired last node is hashed on its own, until one node remains. Groups are ordered by value, nulls
    first. ``siblings`` is the row's proof from leaf to root, with an empty string at levels that have
    no sibling, and ``sides`` gives the side of each sibling.

    Rows are ordered by key, nulls first, and then by leaf. Duplicate rows are separate leaves, null is
    distinct from an empty string, and other columns are ignored. Texts are hashed in full in the task
    that reads them. Empty input has no root and returns no rows.
    """
    leaves = _build_leaves(df, config).withColumn("presented", lit(None).cast("string"))
    return _build_proofs(leaves, config).drop("folded_root")


def verify_copy(
    original_df: DataFrame,
    copy_df: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return the manifest of ``original_df``, with ``folded_root`` recomputed from each matching row of ``copy_df``.

    ``verified`` is true if ``folded_root`` equals the root, meaning the copy contains the row unchanged.
    If several changed rows share a key, the smallest leaf is used. ``folded_root`` is null if the key is
    missing from the copy. Rows that exist only in the copy affect the root of the copy's own manifest.
    """
    leaves = _build_leaves(original_df, config)
    copy_leaves = materialize(
        _build_leaves(copy_df, config).select("key", "leaf"), "copied-leaves"
    )
    unchanged_lookup = (
        copy_leaves.select("leaf").distinct().withColumn("unchanged", lit(True))
    )
    min_leaf_by_key = copy_leaves.groupBy("key").agg(
        F.min("leaf").alias("changed_leaf")
    )
    joined_df = join_nullable_keys(
        join_lookup(leaves, unchanged_lookup, "leaf", "left"),
        min_leaf_by_key,
        ["key"],
        "left",
    )
    leaves_to_verify = joined_df.selectExpr(
        *leaves.columns, "if(unchanged, leaf, changed_leaf) AS presented"
    )
    return _build_proofs(leaves_to_verify, config).withColumn(
        "verified", expr("folded_root <=> root")
    )


def compare_with_manifest(
    copy_df: DataFrame,
    manifest: DataFrame,
    root: str | None,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return ``(key, listed, found, status)`` for every key in a stored manifest or in ``copy_df``.

    The original rows are not needed, and only ``root`` has to be trusted: raises ``ValueError`` unless the
    manifest is the complete tree for that root. ``listed`` and ``found`` count the key's rows in the manifest
    and in the copy. ``status`` is ``missing`` if the copy lacks a listed row, ``added`` if it has an extra
    row, ``changed`` if both apply, and ``intact`` otherwise.

    Null is treated as a regular key, duplicate rows are counted separately, and other columns are ignored.
    The root of an empty table is null.
    """
    if not is_complete_tree(manifest, root):
        raise ValueError(
            f"The manifest was altered, is incomplete, or belongs to another root than {root}."
        )
    manifest_leaves = manifest.selectExpr(
        f"`{config.key}` AS key", "leaf", "true AS is_listed"
    )
    copy_leaves = _build_leaves(copy_df, config).selectExpr(
        "key", "leaf", "false AS is_listed"
    )
    status_expr = """CASE WHEN any(found < listed) THEN if(any(found > listed), 'changed', 'missing')
                     WHEN any(found > listed) THEN 'added' ELSE 'intact' END AS status"""
    return (
        manifest_leaves.union(copy_leaves)
        .groupBy("key", "leaf")
        .agg(
            expr("count_if(is_listed) AS listed"),
            expr("count_if(NOT is_listed) AS found"),
        )
        .groupBy("key")
        .agg(
            F.sum("listed").alias("listed"),
            F.sum("found").alias("found"),
            expr(status_expr),
        )
        .withColumnRenamed("key", config.key)
    )


def is_complete_tree(manifest: DataFrame, root: str | None) -> bool:
    """Check that every proof in a stored manifest resolves to ``root`` and that no leaf is missing or duplicated.

    Each sibling on the path from the root halves a node's fraction of the tree, so a set of distinct paths
    is complete if and only if their fractions sum to one. Only one row per path length is collected.
    """
    path_bits = expr(
        f"""array_join(transform(siblings, (sibling, level) ->
        CASE WHEN sibling = '' THEN '' WHEN substr(sides, level + 1, 1) = '{LEFT}' THEN '1' ELSE '0' END), '')"""
    )
    is_valid_proof = compute_root_from_proof(col("leaf")) == lit(root).cast("string")
    counts_by_depth = (
        manifest.select(when(is_valid_proof, path_bits).alias("path"))
        .groupBy(length("path"))
        .agg(count("*"), count_distinct("path"))
        .collect()
    )
    if any(num_rows != num_paths for _, num_rows, num_paths in counts_by_depth):
        return False
    return sum(
        Fraction(num_paths, 2**depth) for depth, _, num_paths in counts_by_depth
    ) == (0 if root is None else 1)


def compute_root_from_proof(
    leaf: Column, sides: str = "sides", siblings: str = "siblings"
) -> Column:
    """Compute the root from ``leaf`` and its stored proof, to verify a row without the rest of the dataset."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        sibling_first = concat(step["sibling"], node)
        node_first = concat(node, step["sibling"])
        return sha2(
            when(step["side"] == LEFT, sibling_first).otherwise(node_first), 256
        )

    def build_step(sibling: Column, level: Column) -> Column:
        return struct(
            sibling.alias("sibling"), substring(sides, level + 1, 1).alias("side")
        )

    return aggregate(transform(siblings, build_step), leaf, hash_with_sibling)


def _build_leaves(df: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    columns = {
        "key": col(f"`{config.key}`"),
        "label": col(f"`{config.group}`"),
        "leaf": leaf_digest(config.fields),
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _build_proofs(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Build the proof for each ``(key, label, leaf, presented)`` row and recompute the root from ``presented``."""
    height = config.superblock_height
    if height < 1:
        raise ValueError("A superblock must be at least one level high.")
    prepare_workers(leaves.sparkSession)
    nodes, num_trees, max_tree_size = _assign_leaf_positions(
        materialize(leaves, "leaves")
    )

    *group_tiers, subroots = _build_tiers(nodes, max_tree_size, height)
    top_leaves = subroots.selectExpr(
        f"{_TOP_TREE_ID}L AS tree",
        "tree AS position",
        f"{num_trees}L AS size",
        "digest",
    )
    *top_tiers, root = _build_tiers(top_leaves, num_trees, height)

    empty_proof_exprs = "'' AS sides", "CAST(array() AS array<string>) AS siblings"
    proofs = root.selectExpr(
        "*", "digest AS subroot", "digest AS root", *empty_proof_exprs
    )
    for tier in reversed(top_tiers):
        proofs = _propagate_proofs(tier, proofs, height)
    proofs = proofs.withColumns(
        {"tree": col("position"), "position": expr("0L"), "subroot": col("digest")}
    )
    for tier in reversed(group_tiers):
        proofs = _propagate_proofs(tier, proofs, height)

    key, label = (
        col(name).cast("string").cast(leaves.schema[name].dataType)
        for name in ("key", "label")
    )
    return proofs.select(
        *(
            key.alias(config.key),
            label.alias(config.group),
            "position",
            col("digest").alias("leaf"),
        ),
        *("subroot", "root", "sides", "siblings", "folded_root"),
    )


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with their tree IDs and positions, the number of trees, and the largest tree size."""
    tree_sizes = materialize(
        leaves.groupBy("label").agg(count("*").alias("size")), "tree-sizes"
    )
    trees = materialize(
        add_global_row_number(
            tree_sizes, ["label"], "tree", running_sums={"so_far": "size"}
        ),
        "trees",
    )
    numbered_leaves = add_global_row_number(leaves, ["label", "key", "leaf"], "number")
    nodes = join_nullable_keys(numbered_leaves, trees, ["label"]).selectExpr(
        *(
            "tree - 1 AS tree",
            "number - 1 - (so_far - size) AS position",
            "size",
            "leaf AS digest",
            "presented",
        ),
        # Binary round-trips through pandas unchanged, whereas a numeric column with nulls would lose precision.
        *(f"binary(string({name})) AS {name}" for name in ("key", "label")),
    )
    return nodes, *trees.selectExpr("count(*)", "coalesce(max(size), 0)").first()


def _group_by_superblock(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("superblock", shiftright("position", height)).groupBy(
        "tree", "superblock"
    )


def _build_tiers(nodes: DataFrame, max_tree_size: int, height: int) -> list[DataFrame]:
    """Return ``nodes`` followed by successive tiers of superblock roots, ending with one node per tree."""

    def reduce_superblock(group_key: tuple, nodes_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_size = int(nodes_pdf["size"].iat[0])
        (root_digest,) = _levels(
            nodes_pdf.sort_values("position")["digest"].tolist(), tree_size, height
        )[-1]
        return pd.DataFrame(
            [(*group_key, -(-tree_size >> height), root_digest)],
            columns=["tree", "position", "size", "digest"],
        )

    tiers = [nodes]
    while len(tiers) == 1 or max_tree_size > 1:
        superblocks = _group_by_superblock(
            tiers[-1].select("tree", "position", "size", "digest"), height
        )
        tiers.append(
            materialize(
                superblocks.applyInPandas(reduce_superblock, _NODE_SCHEMA),
                "superblock-tops",
            )
        )
        max_tree_size = -(-max_tree_size >> height)
    return tiers


def _propagate_proofs(
    nodes: DataFrame, parent_proofs: DataFrame, height: int
) -> DataFrame:
    """Add proofs to ``nodes`` by extending those of their superblock roots, and compute ``folded_root`` from ``presented``."""

    def build_superblock_proofs(
        nodes_pdf: pd.DataFrame, parent_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        nodes_pdf = nodes_pdf.drop(columns="superblock").sort_values("position")
        parent = parent_pdf.iloc[0].to_dict()
        levels = _levels(
            nodes_pdf["digest"].tolist(), int(nodes_pdf["size"].iat[0]), height
        )
        proofs = [(parent["sides"], list(parent["siblings"]))]
        for level in reversed(levels[:-1]):
            proofs = [
                _extend_proof(proofs[index // 2], level, index)
                for index in range(len(level))
            ]
        leaves_to_verify = nodes_pdf.get("presented", [None] * len(nodes_pdf))
        return nodes_pdf.assign(
            subroot=parent["subroot"],
            root=parent["root"],
            sides=[sides for sides, _ in proofs],
            siblings=[siblings for _, siblings in proofs],
            folded_root=[
                None if pd.isna(leaf) else _compute_root(leaf, *proof)
                for leaf, proof in zip(leaves_to_verify, proofs)
            ],
        )

    parents = parent_proofs.selectExpr(
        "tree AS top_tree", "position AS top", "subroot", "root", "sides", "siblings"
    )
    cogrouped = _group_by_superblock(nodes, height).cogroup(
        parents.groupBy("top_tree", "top")
    )
    return cogrouped.applyInPandas(
        build_superblock_proofs,
        f"{nodes.schema.toNullable().toDDL()}, {_PROOF_SCHEMA}, folded_root string",
    )


def _levels(digests: list[str], tree_size: int, height: int) -> list[list[str]]:
    """Return a superblock's digests by level, bottom up. A single node is still rehashed while its tree has other nodes."""
    levels = [digests]
    for _ in range(min(height, (tree_size - 1).bit_length())):
        levels.append(
            [
                _sha256_hex("".join(levels[-1][index : index + 2]))
                for index in range(0, len(levels[-1]), 2)
            ]
        )
    return levels


def _extend_proof(
    parent_proof: tuple[str, list[str]], level: list[str], index: int
) -> tuple[str, list[str]]:
    sides, siblings = parent_proof
    if index ^ 1 == len(level):
        return ALONE + sides, ["", *siblings]
    return (LEFT if index % 2 else RIGHT) + sides, [level[index ^ 1], *siblings]


def _compute_root(node: str, sides: str, siblings: list[str]) -> str:
    for side, sibling in zip(sides, siblings):
        node = _sha256_hex(sibling + node if side == LEFT else node + sibling)
    return node


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
