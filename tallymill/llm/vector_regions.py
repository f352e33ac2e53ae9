"""A coarse partitioning of the vector space that gives an upper bound on each shard's inner products.

A region is an angular cell within a norm band, so large-norm vectors do not loosen the bounds for others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.collision_index import norms
from tallymill.llm.workers import iter_slices

REGION_ASSIGNMENT_TYPE = "band int, cell int, norm double, cosine double"
SHARD_RANGES_TYPE = "array<struct<first_shard: bigint, shards: bigint>>"

SAMPLE_ROWS_PER_CELL = 16
BANDS_PER_DOUBLING = 2
# Norms more than this many bands from the typical norm are clipped to the outermost bands.
MAX_BAND = 16
_CLUSTERING_ITERATIONS = 5
_PAIRS_PER_STEP = 2**20
_ROUNDING_TOLERANCE = 1e-6
_SHARD_RANGE_ARROW_TYPE = pa.struct({"first_shard": pa.int64(), "shards": pa.int64()})


@dataclass(frozen=True)
class Cells:
    """Angular clusters. Vectors whose dimension differs from ``centres`` share one cell covering all directions."""

    centres: np.ndarray
    typical_norm: float

    @classmethod
    def fitted(cls, sample: pa.Array) -> "Cells":
        """Fit centroids with spherical k-means, ordered so that nearby cells get adjacent IDs."""
        vectors = max(
            (matrix for _, matrix in group_by_dimension(sample)),
            key=len,
            default=np.ones((1, 1)),
        )
        directions = vectors / norms(vectors)[:, None]
        centroids = np.unique(directions[::SAMPLE_ROWS_PER_CELL], axis=0)
        for _ in range(_CLUSTERING_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _nearest_centroids(directions, centroids), directions)
            nonempty = sums.any(axis=1)
            centroids[nonempty] = sums[nonempty] / norms(sums[nonempty])[:, None]
        similarity, order = centroids @ centroids.T, [0]
        while len(order) < len(centroids):
            similarity[:, order[-1]] = -np.inf
            order.append(similarity[order[-1]].argmax())
        return cls(centroids[order], float(np.median(norms(vectors))))

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's band, cell, norm and cosine similarity to the cell's centroid."""
        cell = np.zeros(len(vectors), np.int32)
        norm = np.ones(len(vectors))
        cosine = np.full(len(vectors), -1.0)
        for rows, matrix in group_by_dimension(vectors):
            norm[rows] = norms(matrix)
            if matrix.shape[1] == self.centres.shape[1]:
                directions = matrix / norm[rows, None]
                cell[rows] = _nearest_centroids(directions, self.centres)
                cosine[rows] = np.einsum(
                    "ij,ij->i", directions, self.centres[cell[rows]]
                )
        band = np.rint(
            BANDS_PER_DOUBLING * (np.log2(norm) - math.log2(self.typical_norm))
        )
        band = band.clip(-MAX_BAND, MAX_BAND).astype(np.int32)
        return pa.StructArray.from_arrays(
            [band, cell, norm, cosine], ["band", "cell", "norm", "cosine"]
        )


class ShardDirectory:
    """Maps regions to shards. Small regions in a band share a shard, and a large region spans a range of shards.

    ``regions`` has the columns ``length``, ``band``, ``cell``, ``rows``, ``least_norm``, ``most_norm`` and ``least_cosine``.
    """

    def __init__(self, cells: Cells, regions: pa.Table, shard_rows: int):
        regions = regions.sort_by(
            [(name, "ascending") for name in ("length", "band", "cell")]
        )
        self._cells = cells
        self._regions = {
            name: regions[name].to_numpy() for name in regions.column_names
        }
        range_row_counts = []
        region_range_ids = []
        previous_key = None
        for *band_key, row_count in zip(
            *(self._regions[name].tolist() for name in ("length", "band", "rows"))
        ):
            if (
                band_key != previous_key
                or range_row_counts[-1] + row_count > shard_rows
            ):
                range_row_counts.append(0)
            range_row_counts[-1], previous_key = (
                range_row_counts[-1] + row_count,
                band_key,
            )
            region_range_ids.append(len(range_row_counts) - 1)
        self._run_rows = np.array(range_row_counts, np.int64)
        self._run = np.array(region_range_ids, np.int64)
        self._shards = -(-self._run_rows // shard_rows)
        self._first_shards = np.cumsum(self._shards) - self._shards

    def table(self) -> pa.Table:
        key_columns = {name: self._regions[name] for name in ("length", "band", "cell")}
        return pa.table(
            {
                **key_columns,
                "first_shard": self._first_shards[self._run],
                "shards": self._shards[self._run],
            }
        )

    def most_promising(self, queries: pa.Array, k: int) -> pa.Array:
        """Return, per query, the shard range with the best estimated ``k``-th score, if any matches its dimension."""
        selected_ranges = [[] for _ in range(len(queries))]
        for rows, regions, cosines, _ in self._angles(queries):
            has_enough_rows = self._run_rows[self._run[regions]] > k
            estimated_scores = np.where(
                has_enough_rows, cosines * self._regions["least_norm"][regions], -np.inf
            )
            for row, range_id in zip(
                rows, self._run[regions[estimated_scores.argmax(axis=1)]]
            ):
                selected_ranges[row] = [range_id]
        return self._listed(selected_ranges)

    def within_reach(self, queries: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return, per query, the shard ranges with a region whose inner product upper bound meets the threshold."""
        selected_ranges = [[] for _ in range(len(queries))]
        thresholds = thresholds.to_numpy()
        for rows, regions, cosines, query_norms in self._angles(queries):
            min_cosine, min_norm, max_norm = (
                self._regions[name][regions]
                for name in ("least_cosine", "least_norm", "most_norm")
            )
            cosine_bound = (
                np.cos(
                    np.maximum(
                        0,
                        np.arccos(cosines.clip(-1, 1))
                        - np.arccos(min_cosine.clip(-1, 1)),
                    )
                )
                + _ROUNDING_TOLERANCE
            )
            is_candidate = (
                np.maximum(cosine_bound * max_norm, cosine_bound * min_norm)
                >= (thresholds[rows] / query_norms)[:, None]
            )
            for row, region_mask in zip(rows, is_candidate):
                selected_ranges[row] = np.unique(self._run[regions[region_mask]])
        return self._listed(selected_ranges)

    def _angles(self, queries: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query indices, regions of the same dimension, cosines to their centroids, query norms)."""
        centroids = self._cells.centres
        for rows, matrix in group_by_dimension(queries):
            regions = np.flatnonzero(self._regions["length"] == matrix.shape[1])
            for batch in iter_slices(
                np.full(len(rows) * bool(len(regions)), len(regions) + len(centroids)),
                _PAIRS_PER_STEP,
            ):
                query_norms = norms(matrix[batch])
                cosines = np.zeros((len(rows[batch]), 1))
                if matrix.shape[1] == centroids.shape[1]:
                    cosines = matrix[batch] / query_norms[:, None] @ centroids.T
                yield rows[batch], regions, cosines[
                    :, self._regions["cell"][regions]
                ], query_norms

    def _listed(self, range_ids: list) -> pa.Array:
        id_lists = pa.array(range_ids, pa.list_(pa.int64()))
        shard_ranges = pa.StructArray.from_arrays(
            [self._first_shards, self._shards], type=_SHARD_RANGE_ARROW_TYPE
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets, shard_ranges.take(id_lists.values)
        )


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of their vectors for each distinct dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, pc.list_flatten(vectors.take(rows)).to_numpy().astype(
            np.float64
        ).reshape(-1, dimension)


def _nearest_centroids(directions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = iter_slices(np.full(len(directions), len(centroids)), _PAIRS_PER_STEP)
    return np.concatenate(
        [
            (np.float32(directions[batch]) @ np.float32(centroids.T)).argmax(axis=1)
            for batch in batches
        ]
    )
