"""Tests that rate-based recommendations match exhaustive scoring even though most candidates are pruned."""

import random
from collections import Counter

import pytest

from tallymill.operators.recommending import recommend
from tests.support import assert_same_rows, make_df, collect_rows
from tests.workload import run_and_trace


@pytest.mark.parametrize(
    "rates",
    [[0.5], [0.0, 0.25, 0.5], [2.0**-power for power in range(9)] + [0.0] * 30],
    ids=len,
)
def test_top_k_items_are_exact_with_ties_and_low_rates(spark, as_if_large, rates):
    rng, items = random.Random(5), range(120)
    model = [
        (item, suggestion, rng.choice(rates))
        for item in items
        for suggestion in rng.sample(items, rng.choice([1, 110]))
    ]
    baskets = {
        user: set(rng.sample(items, rng.choice([1, 2, 5, 30, 119])))
        for user in range(100)
    }
    expected = []
    for user, basket in baskets.items():
        scores = Counter()
        for item, suggestion, rate in model:
            scores[suggestion] += rate * (item in basket)
        ranked_items = sorted(
            (-scores[item], item) for item in items if item not in basket
        )
        expected += [
            (user, rank, item) for rank, (_, item) in enumerate(ranked_items[:2], 1)
        ]

    owned_df = make_df(
        spark,
        [(user, item) for user in baskets for item in baskets[user]],
        "user int, item int",
    )
    popularity_df = make_df(
        spark, [(item, item + 1) for item in items], "item int, rank bigint"
    )
    model = make_df(spark, model, "item int, suggestion int, rate double")
    assert_same_rows(recommend(owned_df, popularity_df, model, 2), expected)


def test_low_rate_suggestions_are_not_scored_for_every_user(spark):
    owned_df = spark.range(2_000).selectExpr("id AS user", "id % 2 AS item")
    popularity_df = spark.range(1_000).selectExpr("id AS item", "id + 1 AS rank")
    model_df = spark.range(2, 1_000).selectExpr(
        "explode(array(0L, 1L)) AS item", "id AS suggestion", "1 / id AS rate"
    )
    result_df, nodes = run_and_trace(
        spark, lambda: recommend(owned_df, popularity_df, model_df, 3)
    )
    assert sorted(collect_rows(result_df.groupBy("place", "item").count())) == [
        (1, 2, 2_000),
        (2, 3, 2_000),
        (3, 4, 2_000),
    ]
    assert max(node.rows for node in nodes) <= 25 * 2_000
