"""Tests for set similarity search in large slices, where candidate pairs must share two items."""

import random

import pytest

from tallymill.operators import lookalikes
from tallymill.operators.lookalikes import find_similar_sets
from tests.support import assert_same_rows, make_df, collect_rows


def make_owner_items_df(spark, sets):
    return make_df(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner int, item int",
    )


@pytest.mark.parametrize(("similarity", "min_size"), [(0.3, 5), (0.5, 1)])
def test_single_pass_over_frequent_items_matches_per_slice_search(
    spark, monkeypatch, similarity, min_size
):
    monkeypatch.setattr(lookalikes, "_TILE_SETS", 4)
    monkeypatch.setattr(lookalikes, "_LIST_ITEMS", 30)
    rng = random.Random(6)
    sets = [
        set(rng.sample(range(80), size))
        for size in [*range(min_size, 14)] * 12 + [*range(24, 50, 2)]
    ]
    owner_items_df = make_owner_items_df(spark, sets)
    results = []
    for num_small_slices in (0, 9):
        monkeypatch.setattr(lookalikes, "_SMALL_SLICES", num_small_slices)
        results.append(
            collect_rows(
                find_similar_sets(
                    owner_items_df, similarity, min_size, first_slice_sets=3
                )
            )
        )
    assert_same_rows(*results)
    assert len(results[0]) == len(sets)
    for owner, _, partner, score in results[0]:
        jaccard_scores = {
            n: len(sets[owner] & items) / len(sets[owner] | items)
            for n, items in enumerate(sets)
            if n != owner
        }
        assert (
            max(jaccard_scores.values()) < similarity
            if partner is None
            else jaccard_scores[partner] == score >= similarity
        )


def test_sets_sharing_one_item_are_candidates_only_in_small_slices(spark, monkeypatch):
    candidate_counts = []
    original_similar_pairs = lookalikes._similar_pairs
    monkeypatch.setattr(
        lookalikes,
        "_similar_pairs",
        lambda candidates_df, *args: candidate_counts.append(candidates_df.count())
        or original_similar_pairs(candidates_df, *args),
    )
    # Each set is a line on a grid modulo 61: any two share at most one point, and every point lies on 61 lines.
    grid_lines = [
        {61 * x + (slope * x + y) % 61 for x in range(10)}
        for slope in range(61)
        for y in range(61)
    ]
    result_df = find_similar_sets(
        make_owner_items_df(spark, grid_lines), 0.3, 5, first_slice_sets=10
    )
    assert result_df.filter("partner IS NULL").count() == len(grid_lines)
    assert sum(candidate_counts) < 61 * len(grid_lines)
