"""Tests for the item set operators, checked against brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from tallymill.operators import lookalikes
from tallymill.operators.itemsets import frequent_itemsets
from tallymill.operators.lookalikes import find_similar_sets
from tallymill.operators.pairs import count_array_pairs, count_cooccurrences
from tallymill.operators.recommending import rank_by_popularity, recommend
from tests.support import assert_same_rows, get_executed_plan, make_df, collect_rows


def generate_random_sets(seed, sizes, items):
    rng = random.Random(seed)
    return {
        f"set {i}": {f"item {n}" for n in rng.sample(range(items), size)}
        for i, size in enumerate(sizes)
    }


def make_memberships_df(spark, sets):
    return make_df(
        spark,
        [(name, item) for name, items in sets.items() for item in items],
        "owner string, item string",
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_cooccurrence_counts_with_groups_larger_than_tile_size(spark, at_least):
    sets = generate_random_sets(1, [40, 35, 30, 22, 9, *[1, 2, 3, 4] * 15], items=45)
    item_counts = Counter(item for items in sets.values() for item in items)
    pair_counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        count_cooccurrences(
            make_memberships_df(spark, sets), "owner", "item", at_least, tile=8
        ),
        [
            (a, b, n, item_counts[a], item_counts[b], len(sets))
            for (a, b), n in pair_counts.items()
            if n >= at_least
        ],
    )


def test_skewed_group_is_not_exploded_into_pairs(spark):
    skewed_df = spark.range(200_000).selectExpr("-1L AS owner", "id AS item")
    small_groups_df = spark.range(400_000).selectExpr(
        "id % 2 * 100000 + id div 4 AS owner", "id div 2 AS item"
    )
    pairs_df = count_cooccurrences(
        skewed_df.union(small_groups_df), "owner", "item", at_least=3
    )
    assert collect_rows(
        pairs_df.selectExpr("count(*)", "min(shared)", "max(second - first)")
    ) == [(100_000, 3, 1)]


def test_multiple_large_groups_generate_only_shared_pairs(spark):
    rare_df = spark.range(1_000_000).selectExpr(
        "id div 100000 AS owner", "id div 200000 * 100000 + id % 100000 AS item"
    )
    common_df = spark.range(60).selectExpr(
        "id % 3 * 2 AS owner", "-1 - id div 3 AS item"
    )
    pairs_df = count_cooccurrences(
        rare_df.union(common_df), "owner", "item", at_least=3
    )
    assert collect_rows(
        pairs_df.selectExpr("count(*)", "min(shared)", "max(second)")
    ) == [(190, 3, -1)]


def test_large_group_is_partitioned_by_tile_when_broadcast_is_disabled(
    spark, as_if_large
):
    single_group_df = spark.range(40).selectExpr("id div 40 AS owner", "id AS item")
    plan = get_executed_plan(
        count_cooccurrences(single_group_df, "owner", "item", tile=8)
    )
    assert re.search(r"Exchange hashpartitioning\(grp#\w+, low#\w+, high#\w+,", plan)


def test_counts_array_pairs_across_tiles(spark):
    rows = [
        (list("abcdefg"), list("efghi")),
        (list("ab"), []),
        ([], list("a")),
        (list("ab"), list("a")),
    ] * 2
    counts_df = count_array_pairs(
        make_df(spark, rows, "a array<string>, b array<string>"), "a", "b", tile=3
    )
    expected = Counter(pair for a, b in rows for pair in product(a, b))
    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])


def test_includes_itemsets_exactly_at_min_support(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    baskets = (
        [list("abcd")] * 7
        + [list("abe")] * 6
        + [list("f")] * 86
        + [list("abcdeghijklmnopqrstuvwxyz")]
        + [[]] * 9
    )
    baskets[0] = list("abd")
    result_df = frequent_itemsets(
        make_df(spark, [(items,) for items in baskets], "items array<string>"),
        "items",
        0.07,
    )
    support_counts = {
        subset: sum(set(subset) <= set(items) for items in baskets)
        for size in range(1, 7)
        for subset in combinations("abcdef", size)
    }
    assert support_counts[tuple("abcd")] == 7
    assert_same_rows(
        result_df, [(list(subset), n) for subset, n in support_counts.items() if n >= 7]
    )


@pytest.mark.parametrize("options", [{}, {"first_slice_sets": 4}], ids=str)
def test_finds_a_similar_set_whenever_one_exists(spark, options):
    sets = generate_random_sets(2, [*range(3, 20)] * 9 + [30, 45, 60, 70], items=90)
    sets |= {f"near copy {i}": {"w", "x", "y", "z", f"own {i}"} for i in range(20)}
    sets |= {"exactly at the limit": set("abcdef"), "its partner": set("abcghij")}
    eligible = {name: items for name, items in sets.items() if len(items) >= 5}

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    actual = collect_rows(
        find_similar_sets(make_memberships_df(spark, sets), 0.3, 5, **options)
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(items)) for name, items in eligible.items()
    )
    for name, _, partner, similarity in actual:
        partners = {
            other for other in eligible if other != name and jaccard(name, other) >= 0.3
        }
        assert (
            (partner in partners and similarity == jaccard(name, partner))
            if partners
            else partner is None
        )
    assert any(partner is None for _, _, partner, _ in actual)


def test_similarity_recall_with_unmatched_and_very_large_sets(spark):
    rng, sets = random.Random(4), {}
    for i, size in enumerate([1300, 2600, 5200, *[13] * 200]):
        # Two sets that share 6 of every 13 items have a Jaccard similarity of exactly 0.3.
        shared = {f"shared {i} {item}" for item in range(6 * size // 13)}
        for name, common in (
            ("a", shared),
            ("b", shared),
            ("c", {f"popular {rng.randrange(3)}"}),
            ("d", set()),
        ):
            sets[f"{name}{i}"] = common | {
                f"{name}{i} {item}" for item in range(size - len(common))
            }
    actual = {
        row[0]: row[2:]
        for row in collect_rows(
            find_similar_sets(
                make_memberships_df(spark, sets), 0.3, 5, first_slice_sets=20
            )
        )
    }
    expected = {
        name: ({"a": "b", "b": "a"}[name[0]] + name[1:], 0.3)
        for name in sets
        if name[0] in "ab"
    }
    matches = {
        name: partner for name, partner in actual.items() if partner != (None, None)
    }
    assert actual.keys() == sets.keys() and matches == expected


@pytest.mark.parametrize(("best_sellers", "rare_items"), [(2, 6), (4, 10)])
def test_candidate_pairs_scale_linearly_when_sets_share_only_best_sellers(
    spark, monkeypatch, best_sellers, rare_items
):
    counts = []
    original_fn = lookalikes._similar_pairs
    monkeypatch.setattr(
        lookalikes,
        "_similar_pairs",
        lambda pairs_df, *args: counts.append(pairs_df.count())
        or original_fn(pairs_df, *args),
    )

    def count_candidate_pairs(num_owners: int) -> int:
        # Each rare item has two owners, and no two owners share more than one rare item.
        rare_exprs = [f"concat({bit}, ' ', id | {2**bit})" for bit in range(rare_items)]
        items_sql = ", ".join(
            [*rare_exprs, *(f"'best {i}'" for i in range(best_sellers))]
        )
        df = spark.range(num_owners).selectExpr(
            "string(id) AS owner", f"explode(array({items_sql})) AS item"
        )
        counts.clear()
        assert (
            find_similar_sets(df, 0.3, 5, first_slice_sets=num_owners)
            .filter("partner IS NULL")
            .count()
            == num_owners
        )
        return sum(counts)

    assert (
        count_candidate_pairs(20_000) <= 10.5 * count_candidate_pairs(2_000) < 1_000_000
    )


def test_matches_many_near_duplicates_without_comparing_all_pairs(spark):
    items_expr = "explode(array('w', 'x', 'y', 'z', string(id))) AS item"
    result_df = find_similar_sets(
        spark.range(50_000).selectExpr("string(id) AS owner", items_expr), 0.3, 5
    )
    summary_df = result_df.selectExpr(
        "count(*)", "count_if(partner != owner)", "min(similarity)"
    )
    assert collect_rows(summary_df) == [(50_000, 50_000, 4 / 6)]


def test_recommendations_exclude_owned_items_and_fall_back_to_popularity(spark):
    popularity_df = rank_by_popularity(
        make_df(
            spark, [("a", 9), ("c", 5), ("b", 5), ("d", 1)], "item string, votes int"
        )
    )
    owned = [
        ("new", None),
        ("fan", "a"),
        ("regular", "a"),
        ("regular", "b"),
        ("regular", "c"),
    ]
    owned += [("collector", item) for item in "abcd"]
    model_df = make_df(
        spark,
        [("a", "d", 0.2), ("b", "a", 0.9)],
        "item string, suggestion string, rate double",
    )
    assert_same_rows(
        recommend(
            make_df(spark, owned, "user string, item string"),
            popularity_df,
            model_df,
            k=2,
        ),
        [
            ("new", 1, "a"),
            ("new", 2, "b"),
            ("fan", 1, "d"),
            ("fan", 2, "b"),
            ("regular", 1, "d"),
        ],
    )
