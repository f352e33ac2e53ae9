"""Approximate maximum inner product search over a sharded collision-counting index.

Vectors are sharded by norm and direction, and each shard is indexed once. A query first probes its
most promising shard. The ``k``-th best score there becomes its lower bound (``floor``): the query then
probes only the shards that could contain a better score, within the radius implied by that bound.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallymill.llm.collision_index import (
    NUM_PROJECTIONS,
    CollisionIndex,
    SortedProjections,
    collision_threshold,
    sort_projections,
)
from tallymill.llm.vector_regions import (
    REGION_ASSIGNMENT_TYPE,
    SHARD_RANGES_TYPE,
    Cells,
    ShardDirectory,
    group_by_dimension,
)
from tallymill.llm.workers import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    prepare_workers,
    concat_ranges,
    iter_slices,
)
from tallymill.operators.ordering import top_k_per_group
from tallymill.storage.scratch import ScratchTable, materialize

SHARD_ROWS = 8_192
BLOCK_ROWS = 8_192
SAMPLE_ROWS = 16_384
MISS_PROBABILITY = 0.05

_REGION_COLUMNS = ["length", "band", "cell"]
_SHARD_ASSIGNMENT_EXPR = "first_shard + pmod(xxhash64(id), shards) AS shard"
_PAIRS_PER_STEP = 2**19


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    miss_probability: float = MISS_PROBABILITY,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, key, score)`` for each query's approximate top ``k`` vectors by inner product.

    Both inputs must have the ``key`` and ``vector`` columns; other columns are ignored. A query never
    matches its own key or a vector of a different dimension. Scores are exact in double precision, ties
    go to the smaller key, and a query with fewer than ``k`` candidates returns all of them. A true
    neighbour is missed with probability at most ``miss_probability``.

    Rows are skipped if the key is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. Duplicate keys are returned once, with their best score. The result is empty if
    either input is empty.
    """
    probe_results = VectorIndex(vectors, key, vector, shard_rows).search(
        queries, k, miss_probability, block_rows
    )
    grouped_matches = probe_results.selectExpr(
        "id AS query_id", "inline(found)"
    ).groupBy("query_id", "neighbour")
    scored_df = grouped_matches.agg(F.max("score").alias("score"))
    top_k_df = top_k_per_group(
        scored_df, ["query_id"], [desc("score"), "neighbour"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", col("neighbour").alias(key), "score")


class VectorIndex:
    """A reusable index of all valid vectors, stored in shards of about ``shard_rows`` rows.

    Only the direction cells are fitted on a sample, of at most ``sample_rows`` vectors. The broadcast
    directory has one entry per cell and norm band, regardless of the number of vectors. Large regions
    are hash-partitioned by key, and duplicate vectors within a shard share one entry.
    """

    def __init__(
        self,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_rows: int = SHARD_ROWS,
        sample_rows: int = SAMPLE_ROWS,
    ):
        spark = vectors.sparkSession
        self._columns = (key, vector)
        prepare_workers(spark)
        valid_df = _filter_valid_vectors(vectors, key, vector)
        scratch_table = ScratchTable(spark, "vector-index")
        self._id_type = valid_df.schema["id"].dataType.simpleString()
        sample_hash = pmod(xxhash64("id", "vector"), lit(2**53))
        sample_df = (
            valid_df.filter(sample_hash < sample_rows / max(1, vectors.count()) * 2**53)
            .orderBy(sample_hash)
            .limit(sample_rows)
        )
        cells = spark.sparkContext.broadcast(
            Cells.fitted(sample_df.toArrow()["vector"].combine_chunks())
        )

        assign_region = arrow_udf(
            lambda batch: cells.value.place(batch), REGION_ASSIGNMENT_TYPE
        )
        assigned_df = scratch_table.save(
            valid_df.withColumn("place", assign_region("vector")).select(
                *valid_df.columns, "place.*"
            )
        )
        bound_exprs = [
            "min(norm) AS least_norm",
            "max(norm) AS most_norm",
            "min(cosine) AS least_cosine",
        ]
        region_stats = assigned_df.groupBy(_REGION_COLUMNS).agg(
            *map(expr, ["count(*) AS rows", *bound_exprs])
        )
        directory = ShardDirectory(cells.value, region_stats.toArrow(), shard_rows)
        self._directory = spark.sparkContext.broadcast(directory)

        shard_ranges = broadcast(spark.createDataFrame(directory.table()))
        shards = (
            assigned_df.join(shard_ranges, _REGION_COLUMNS)
            .selectExpr(_SHARD_ASSIGNMENT_EXPR, "id", "vector")
            .groupBy("shard")
        )
        entry_schema = f"ids array<{self._id_type}>, vector {valid_df.schema['vector'].dataType.simpleString()}"
        self._entries = scratch_table.save(
            shards.applyInArrow(
                _build_shard_index,
                f"shard bigint, {entry_schema}, pages binary, fences binary",
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        miss_probability: float = MISS_PROBABILITY,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return ``(id, shard, verified, found)`` for each shard that each query probes.

        ``found`` holds up to ``k`` ``(neighbour, score)`` pairs out of the ``verified`` candidates. Each task handles
        one shard and about ``block_rows`` queries, so a shard is replicated only if more queries than that probe it.
        """
        directory = self._directory
        threshold = collision_threshold(miss_probability)
        find_initial_shards = arrow_udf(
            lambda batch: directory.value.most_promising(batch, k), SHARD_RANGES_TYPE
        )
        find_candidate_shards = arrow_udf(
            lambda batch, lower_bounds: directory.value.within_reach(
                batch, lower_bounds
            ),
            SHARD_RANGES_TYPE,
        )
        probe_shards = partial(
            self._visit, k=k, threshold=threshold, block_rows=block_rows
        )

        initial_probes = _filter_valid_vectors(queries, *self._columns).select(
            "id", "vector", inline(find_initial_shards("vector"))
        )
        initial_probes = materialize(
            initial_probes.selectExpr(
                "id", "vector", _SHARD_ASSIGNMENT_EXPR, "double('-inf') AS floor"
            ),
            "queries",
        )
        initial_results = materialize(
            probe_shards(initial_probes, passthrough_cols=["id", "shard", "vector"]),
            "first-visits",
        )
        bounded_queries = initial_results.selectExpr(
            "id", "vector", "floor", "shard AS home"
        )
        remaining_probes = (
            materialize(
                bounded_queries.withColumn(
                    "runs", find_candidate_shards("vector", "floor")
                ),
                "routes",
            )
            .selectExpr("id", "vector", "floor", "home", "inline(runs)")
            .withColumn(
                "shard",
                expr("explode(sequence(first_shard, first_shard + shards - 1))"),
            )
            .filter("shard != home")
        )
        return (
            initial_results.drop("vector")
            .unionByName(
                probe_shards(remaining_probes, passthrough_cols=["id", "shard"])
            )
            .drop("floor")
        )

    def _visit(
        self,
        probes: DataFrame,
        passthrough_cols: list[str],
        k: int,
        threshold: int,
        block_rows: int,
    ) -> DataFrame:
        block_counts = materialize(
            probes.groupBy("shard").agg(ceil(count("*") / block_rows).alias("blocks")),
            "blocks",
        )

        def group_by_block(df: DataFrame, block_id: Column):
            return (
                df.join(block_counts, "shard")
                .withColumn("block", block_id)
                .drop("blocks")
                .groupBy("shard", "block")
            )

        grouped_entries = group_by_block(
            self._entries, expr("explode(sequence(0L, blocks - 1))")
        )
        grouped_queries = group_by_block(
            probes.select("shard", "id", "vector", "floor"),
            expr("pmod(xxhash64(id, shard), blocks)"),
        )
        result_schema = f"verified bigint, floor double, found array<struct<neighbour: {self._id_type}, score: double>>"

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("id")
            return pa.table(
                {
                    **dict(
                        zip(passthrough_cols, block.select(passthrough_cols).columns)
                    ),
                    **_search_shard(shard, block, k, threshold),
                }
            )

        schema = f"{probes.select(passthrough_cols).schema.toNullable().toDDL()}, {result_schema}"
        return grouped_entries.cogroup(grouped_queries).applyInArrow(
            search_block, schema
        )


def _build_shard_index(shard: pa.Table) -> pa.Table:
    """Build one entry per distinct vector, with its sorted ``ids``. The first entry also stores the projections' fences."""
    ((_, matrix),) = group_by_dimension(shard["vector"].combine_chunks())
    # Adding 0.0 normalizes -0.0 to 0.0, so equal vectors have identical bytes.
    row_bytes = (matrix + 0.0).view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()
    _, first_rows, entry_indices = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    members = (
        pa.table({"entry": entry_indices, "id": shard["id"]})
        .group_by(["entry", "id"], use_threads=False)
        .aggregate([])
    )
    members = members.sort_by([("entry", "ascending"), ("id", "ascending")])
    offsets = lengths_to_offsets(np.bincount(members["entry"].to_numpy())).astype(
        np.int32
    )
    pages, fences = sort_projections(matrix[first_rows])
    return pa.table(
        {
            "shard": shard["shard"].take(first_rows),
            "ids": pa.ListArray.from_arrays(offsets, members["id"].combine_chunks()),
            "vector": shard["vector"].take(first_rows),
            "pages": unflatten_bytes(
                pages.ravel(), np.arange(0, pages.size + 1, NUM_PROJECTIONS)
            ).cast(pa.binary()),
            "fences": pa.array(
                [fences.tobytes(), *[None] * (len(first_rows) - 1)], pa.binary()
            ),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, threshold: int
) -> dict[str, pa.Array]:
    """Search one shard with a block of queries.

    For each query, return the number of ``verified`` candidates, the top ``k`` matches at or above its
    lower bound (``found``), and the updated bound (``floor``).
    """
    lower_bounds = block["floor"].to_numpy().copy()
    verified_counts = np.zeros(len(block), np.int64)
    member_ids = pc.list_flatten(shard["ids"]).combine_chunks()
    matches = [(np.zeros(0, np.int64), np.zeros(0))] * len(block)
    if len(shard) and len(block):
        ((_, vectors),), ((_, queries),) = (
            group_by_dimension(table["vector"].combine_chunks())
            for table in (shard, block)
        )
        pages = flatten_bytes(shard["pages"].combine_chunks())[0].reshape(
            -1, NUM_PROJECTIONS
        )
        fences = np.frombuffer(shard["fences"].drop_null()[0].as_py()).reshape(
            2, NUM_PROJECTIONS, -1
        )
        index = CollisionIndex(vectors, SortedProjections(pages, fences))
        query_ids = block["id"].to_numpy()
        ids = member_ids.to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(pc.list_value_length(shard["ids"]).to_numpy())
        # Over-fetch, because the query's own key and duplicate keys may occupy slots in the top k.
        fetch_k = k + 1 + len(ids) - len(pc.unique(member_ids))
        for chunk in iter_slices(np.full(len(block), len(shard)), _PAIRS_PER_STEP):
            for query_index, scores in enumerate(
                index.search(queries[chunk], fetch_k, threshold, lower_bounds[chunk]),
                chunk.start,
            ):
                candidates = np.flatnonzero(scores > -np.inf)
                verified_counts[query_index], candidates = (
                    len(candidates),
                    candidates[scores[candidates] >= lower_bounds[query_index]],
                )
                if len(candidates) > fetch_k:
                    candidates = candidates[
                        scores[candidates]
                        >= np.partition(scores[candidates], -fetch_k)[-fetch_k]
                    ]
                id_counts = np.minimum(
                    offsets[candidates + 1] - offsets[candidates], k + 1
                )
                rows = concat_ranges(offsets[candidates], id_counts)
                row_scores = np.repeat(scores[candidates], id_counts)
                ranked = np.lexsort((ids[rows], -row_scores))
                ranked = ranked[
                    np.sort(np.unique(ids[rows[ranked]], return_index=True)[1])
                ]
                ranked = ranked[ids[rows[ranked]] != query_ids[query_index]][:k]
                matches[query_index] = rows[ranked], row_scores[ranked]
                lower_bounds[query_index] = (
                    row_scores[ranked[-1]]
                    if len(ranked) == k
                    else lower_bounds[query_index]
                )
    rows, scores = (
        np.concatenate(column)
        for column in zip((np.zeros(0, np.int64), np.zeros(0)), *matches)
    )
    pairs = pa.StructArray.from_arrays(
        [member_ids.take(rows), scores], ["neighbour", "score"]
    )
    match_lists = pa.ListArray.from_arrays(
        lengths_to_offsets([len(match_rows) for match_rows, _ in matches]).astype(
            np.int32
        ),
        pairs,
    )
    return {
        "verified": pa.array(verified_counts),
        "floor": pa.array(lower_bounds),
        "found": match_lists,
    }


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    renamed_df = df.select(col(key).alias("id"), col(vector).alias("vector"))
    return renamed_df.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    ).withColumn("length", size("vector"))
