import math

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.collision_index import CollisionIndex, collision_threshold
from tallymill.llm.neighbours import VectorIndex, nearest_neighbours
from tests.llm.corpus import read, with_extra_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    result_df, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Return recall@k against exact search, asserting that every returned score and rank is correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows, hits = result_df.collect(), 0
    for query_id in query_ids:
        scores = np.where(ids == query_id, -np.inf, matrix @ vectors[query_id])
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [np.dot(vectors[query_id], vectors[row.vec_id]) for row in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(ids[np.argsort(-scores)[:k]].tolist())
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, typical_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read(typical_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, typical_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_holds_across_shards_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))).tolist()
        )
    )
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        k=10,
        shard_rows=400,
        block_rows=16,
    )
    assert compute_recall(result_df, vectors, list(range(0, 1500, 50)), 10) >= 0.9


def test_only_candidates_meeting_collision_threshold_are_verified():
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.normal(size=(100, 32)), 30, axis=0)
        + rng.normal(size=(3000, 32)) / 10
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    is_verified = np.isfinite(
        CollisionIndex(vectors).search(vectors[::300], 20, collision_threshold(0.05))
    )
    assert is_verified.mean() < 0.02 and is_verified[0, :30].all()


def test_search_prunes_most_shards_of_clustered_vectors_despite_large_norm_outlier(
    spark,
):
    rng = np.random.default_rng(3)
    matrix = (
        np.tile(rng.normal(size=(40, 32)), (150, 1)) + rng.normal(size=(6_000, 32)) / 5
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1] *= 100
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 61 = 0")
    shard_probes = (
        VectorIndex(vectors_df, shard_rows=300).search(queries_df, k=10).collect()
    )
    assert len({row.shard for row in shard_probes}) > 20 and len(shard_probes) < 3 * 99
    assert sum(row.verified for row in shard_probes) < 0.03 * 99 * 6_000
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, queries_df, k=10, shard_rows=300),
            vectors,
            list(range(0, 6_000, 61)),
            10,
        )
        >= 0.9
    )


def test_duplicate_key_across_shards_is_returned_once_with_best_score(spark):
    rows = [
        ("a", [9.0, 0.0]),
        ("a", [1.0, 0.0]),
        ("a", [1.1, 0.0]),
        ("b", [0.5, 0.9]),
        ("c", [0.0, 1.0]),
    ]
    vectors_df, queries_df = (
        spark.createDataFrame(table_rows, "name string, v array<double>")
        for table_rows in (rows, [("q", [1.0, 0.0])])
    )
    result_df = nearest_neighbours(vectors_df, queries_df, k=2, key="name", vector="v")
    assert sorted(map(tuple, result_df.collect())) == [
        ("q", 1, "a", 9.0),
        ("q", 2, "b", 0.5),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "vector", "score", "rank", "shard"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_returns_smallest_ids_among_many_duplicate_vectors(spark):
    vectors_df = spark.range(900).selectExpr(
        "id AS vec_id", "array(1.0D, if(id % 3 = 0, 2.0D, -id)) AS embedding"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), k=4, shard_rows=200
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 3, 9, 12]
