"""Maximum inner product search by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

A shard's vectors are sorted along each of many random projections. A vector collides with a query
when it falls in a window centred on the query's projection, and is scored exactly once it reaches
the collision threshold. Instead of rehashing with a larger radius, the search widens the windows
(virtual rehashing) until the radius contains the requested number of scored vectors.
"""

import math
from typing import NamedTuple

import numpy as np

from tallymill.llm.workers import iter_slices

NUM_PROJECTIONS = 128
# Window half-width as a multiple of the search radius.
WINDOW_FACTOR = 1.15
RADIUS_GROWTH_FACTOR = 1.3
INITIAL_RADIUS = 0.2
# Each sorted projection is split into at most this many pages.
NUM_PAGES = 256
_PAIRS_IN_CACHE = 2**16


class SortedProjections(NamedTuple):
    """Each vector's page number per projection (``pages``) and each page's min and max value (``fences``)."""

    pages: np.ndarray
    fences: np.ndarray


def sort_projections(vectors: np.ndarray) -> SortedProjections:
    """Project the vectors and split each sorted projection into pages.

    An extra coordinate maps all vectors onto the unit sphere, where the nearest neighbour has the
    largest inner product.
    """
    scaled = vectors / norms(vectors).max()
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
    )
    projected = _directions(vectors.shape[1]) @ augmented.T
    order = np.argsort(projected, axis=1)
    page_size = math.ceil(len(vectors) / NUM_PAGES)
    pages = np.empty(projected.shape, np.uint8)
    np.put_along_axis(pages, order, np.arange(len(vectors)) // page_size, axis=1)
    page_starts = np.arange(0, len(vectors), page_size)
    fence_ids = [
        order[:, ranks]
        for ranks in (
            page_starts,
            np.minimum(page_starts + page_size, len(vectors)) - 1,
        )
    ]
    return SortedProjections(
        pages.T,
        np.stack([np.take_along_axis(projected, ids, axis=1) for ids in fence_ids]),
    )


def collision_threshold(miss_probability: float) -> int:
    """Return the largest threshold that misses a vector within the radius with at most ``miss_probability``."""
    p_collision = math.erf(WINDOW_FACTOR / math.sqrt(2))
    cdf = 0.0
    for count in range(NUM_PROJECTIONS):
        cdf += (
            math.comb(NUM_PROJECTIONS, count)
            * p_collision**count
            * (1 - p_collision) ** (NUM_PROJECTIONS - count)
        )
        if cdf > miss_probability:
            return count
    return NUM_PROJECTIONS


def norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class CollisionIndex:
    """LSH index that stores, per projection and page, a bitset of the vectors on all earlier pages.

    The vectors in a window are the difference of two of these prefix bitsets.
    """

    def __init__(
        self, vectors: np.ndarray, projections: SortedProjections | None = None
    ):
        pages, self._fences = projections or sort_projections(vectors)
        self._vectors = vectors
        self._radius = norms(vectors).max()
        self._directions = _directions(vectors.shape[1])
        self._first_radius = INITIAL_RADIUS

        page_bitsets = np.zeros(
            (NUM_PROJECTIONS, self._fences.shape[2] + 1, math.ceil(len(vectors) / 64)),
            np.uint64,
        )
        word_idx, bit_idx = np.divmod(np.arange(len(vectors)), 64)
        bit_masks = np.uint64(1) << bit_idx.astype(np.uint64)
        for bitsets, page_ids in zip(page_bitsets, pages.T):
            np.add.at(
                bitsets[1:].reshape(-1),
                page_ids.astype(np.int64) * bitsets.shape[1] + word_idx,
                bit_masks,
            )
        self._before_page = np.bitwise_or.accumulate(
            page_bitsets, axis=1, out=page_bitsets
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        threshold: int,
        min_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each query's inner products with its candidate vectors, and -inf for all other vectors.

        ``min_scores`` is the lowest inner product of interest for each query and caps its search radius.
        To save iterations, the search starts from the median final radius of the previous call.
        """
        query_norms = norms(queries)
        centres = self._directions[:, :-1] @ (queries / query_norms[:, None]).T
        scores = np.full((len(queries), len(self._vectors)), -np.inf)
        cutoffs = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores.copy()
        )

        def cutoff_distances() -> np.ndarray:
            return np.sqrt(np.maximum(0, 2 - 2 * cutoffs / query_norms / self._radius))

        active = np.arange(len(queries))
        radius = np.minimum(cutoff_distances(), self._first_radius)
        while len(active):
            # The epsilon keeps rounding errors from excluding an exact duplicate from the window.
            candidates = self._frequent(
                centres[:, active], WINDOW_FACTOR * radius + 1e-6, threshold
            )
            for query_idx, is_candidate in zip(active.tolist(), candidates):
                query_scores = scores[query_idx]
                unscored = np.flatnonzero(is_candidate & (query_scores == -np.inf))
                query_scores[unscored] = np.einsum(
                    "ij,j->i", self._vectors.take(unscored, axis=0), queries[query_idx]
                )
                above_cutoff = query_scores.compress(query_scores > cutoffs[query_idx])
                if len(above_cutoff) >= k:
                    cutoffs[query_idx] = np.partition(above_cutoff, -k)[-k]
            distance = cutoff_distances()[active]
            still_active = (distance > radius) & ~candidates.all(axis=1)
            active = active[still_active]
            radius = np.minimum(distance, RADIUS_GROWTH_FACTOR * radius)[still_active]
        self._first_radius = np.clip(np.median(cutoff_distances()), INITIAL_RADIUS, 2)
        return scores

    def _frequent(
        self, centres: np.ndarray, half_widths: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, vector) mask of the vectors that fall in at least ``threshold`` of a query's windows."""
        page_min, page_max = self._fences
        low = np.stack(
            [
                values.searchsorted(edge)
                for values, edge in zip(page_max, centres - half_widths)
            ]
        )
        high = np.stack(
            [
                values.searchsorted(edge, "right")
                for values, edge in zip(page_min, centres + half_widths)
            ]
        )
        offsets = np.arange(NUM_PROJECTIONS)[:, None] * self._before_page.shape[1]
        low, high = offsets + low, offsets + high
        bitsets = self._before_page.reshape(-1, self._before_page.shape[2])
        candidate_bits = [
            _bits_meeting_threshold(
                bitsets.take(high[:, batch], axis=0)
                ^ bitsets.take(low[:, batch], axis=0),
                threshold,
            )
            for batch in iter_slices(
                np.full(len(half_widths), len(self._vectors)), _PAIRS_IN_CACHE
            )
        ]
        packed = np.concatenate(candidate_bits).view(np.uint8)
        return np.unpackbits(
            packed, axis=1, count=len(self._vectors), bitorder="little"
        ).view(bool)


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).normal(size=(NUM_PROJECTIONS, dimensions + 1))


def _bits_meeting_threshold(bitsets: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of ``bitsets``.

    The number of bitsets must be a power of two. A bit-sliced adder repeatedly adds one half of them
    to the other, updating 64 counters at a time.
    """
    bit_planes = [bitsets]
    while half := len(bit_planes[0]) // 2:
        lowest, *higher = bit_planes
        bit_planes = [lowest[:half] ^ lowest[half:]]
        carry = lowest[:half] & lowest[half:]
        for plane in higher:
            partial_sum = plane[:half] ^ plane[half:]
            bit_planes.append(partial_sum ^ carry)
            carry = plane[:half] & plane[half:] | partial_sum & carry
        bit_planes.append(carry)
    mask = ~np.zeros_like(bit_planes[0][0])
    for bit_idx, plane in enumerate(bit_planes):
        mask = mask & plane[0] if threshold >> bit_idx & 1 else mask | plane[0]
    return mask
