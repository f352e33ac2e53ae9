"""Tests for model outputs: structure on any input, accuracy on held-out data, and absence of data leakage."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallymill.operators.regression import fit_with_prior
from tallymill.plans.freight import forecast, quotes
from tallymill.plans.freight import queries as freight
from tallymill.plans.freight.duckdb_sql import QUOTES_CTE
from tallymill.plans.orders import queries as orders
from tallymill.plans.orders import segments
from tallymill.plans.sessions import inputs, returning
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.sessions.duckdb_sql import JOINED_CTE
from tallymill.plans.survey import queries as survey
from tallymill.plans.survey import wishes
from tallymill.plans.weather import gap_filling
from tallymill.plans.weather import queries as weather
from tallymill.plans.weather.duckdb_sql import TEMPERATURE_SPIKES
from tallymill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql,
    read_table_rows,
)


def group_items_by_id(rows):
    """Group ``(id, rank, item)`` rows into ``{id: [item, ...]}``, asserting that ranks are consecutive from 1."""
    items_by_id = defaultdict(list)
    for key, rank, item in sorted(rows):
        items_by_id[key].append(item)
        assert rank == len(items_by_id[key])
    return items_by_id


@pytest.mark.parametrize("count", [0, 1, 3, 2_000])
def test_regression_handles_any_sample_size_and_shrinks_less_with_more_data(
    spark, count
):
    train_df = spark.range(count).selectExpr("id % 2 * 2 - 1 AS x")
    test_df = spark.range(1).selectExpr("-1 AS x")
    features = {"x": col("x")}
    prediction_col = fit_with_prior(train_df, features, 5 * col("x"), prior=2)
    log_odds_col = fit_with_prior(
        train_df, features, col("x") > 0, prior=2, family="binomial"
    )
    expected = {0: 0, 1: -2.5, 3: -10 / 3, 2_000: -5}[count]
    ((prediction, log_odds),) = collect_rows(
        test_df.select(prediction_col, log_odds_col)
    )
    assert (
        prediction == pytest.approx(expected, abs=0.01)
        and -10 < log_odds <= 0
        and (log_odds < 0) == (count > 0)
    )


def test_low_outlier_does_not_displace_valid_quote_on_same_day(spark):
    rows = [
        (day, cost)
        for day in ("01-01", "01-02", "01-03")
        for cost in ("100", "100.01", "1")
    ] + [("04-01", "5")]
    lines_df = make_input_df(
        spark,
        "transfer_cost_text",
        [
            (f"On 2024-{day} the cost per ton from 1 to 2 is ${cost} at A",)
            for day, cost in rows
        ],
    )
    assert forecast.forecast_quotes(
        quotes.parse_priced_quotes(lines_df)
    ).first().predicted_cost == pytest.approx(100, abs=1)


def test_gap_filling(spark, data_dir, typical_dir):
    lows = {
        (station, day): low
        for station, day, low, *_ in collect_rows(run_sql(TEMPERATURE_SPIKES, data_dir))
    }
    train_lows = defaultdict(list)
    for (station, day), low in lows.items():
        if day.day % 10 != 7:
            train_lows[station].append(low)
    result = collect_rows(weather.tmin_gap_filling(spark, data_dir))
    expected = [
        (station, day, low)
        for (station, day), low in lows.items()
        if day.day % 10 == 7 and station in train_lows
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(math.isfinite(row[3]) for row in result)
    if data_dir == typical_dir:
        error = sum(abs(actual - estimate) for _, _, actual, estimate in result)
        assert error <= 0.6 * sum(
            abs(actual - statistics.fmean(train_lows[station]))
            for station, _, actual, _ in result
        )


def test_gap_filling_ignores_held_out_lows(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "weather_readings")
    negate_holdout_expr = (
        "if(measure_type = 'TMIN' AND obs_date % 10 = 7, -temperature, temperature)"
    )
    original_estimates_df, perturbed_estimates_df = (
        gap_filling.estimate_held_out_lows(df).drop("actual_low")
        for df in (
            readings_df,
            readings_df.withColumn("temperature", expr(negate_holdout_expr)),
        )
    )
    assert_same_rows(original_estimates_df, collect_rows(perturbed_estimates_df))


def test_filled_lows_preserve_observed_values_and_impute_short_gaps(spark, data_dir):
    lows = {
        (station, day): low
        for station, day, low, *_ in collect_rows(run_sql(TEMPERATURE_SPIKES, data_dir))
    }
    missing_keys = [
        (station, day + timedelta(days=offset))
        for (station, day), (next_station, next_day) in pairwise(sorted(lows))
        if station == next_station and (next_day - day).days - 1 <= 8
        for offset in range(1, (next_day - day).days)
    ]
    result = collect_rows(weather.station_filled_lows(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result if not row[3]],
        [(*key, low) for key, low in lows.items()],
    )
    assert_same_rows([row[:2] for row in result if row[3]], missing_keys)
    assert all(math.isfinite(row[2]) for row in result)


def test_filled_lows_outperform_forward_fill_on_held_out_days(spark, typical_dir):
    lows = {
        (station, day): low
        for station, day, low, *_ in collect_rows(
            run_sql(TEMPERATURE_SPIKES, typical_dir)
        )
    }
    readings_df = read_table(spark, typical_dir, "weather_readings")
    filled_df = gap_filling.fill_gaps(
        readings_df.filter("NOT (measure_type = 'TMIN' AND obs_date % 10 = 5)")
    )
    errors = [
        (
            abs(estimate - lows[station, day]),
            abs(lows[station, day - timedelta(days=1)] - lows[station, day]),
        )
        for station, day, estimate, _ in collect_rows(filled_df.filter("is_estimate"))
        if {(station, day), (station, day - timedelta(days=1))} <= lows.keys()
    ]
    model_mae, forward_fill_mae = map(statistics.fmean, zip(*errors))
    assert len(errors) > 300 and model_mae < 0.8 * forward_fill_mae


def test_cost_forecast(spark, data_dir, typical_dir):
    statement = f"""WITH {QUOTES_CTE} SELECT quote_date, departure_zipcode, arrival_zipcode, coalesce(vendor, ''),
                    cost_per_ton::double FROM quotes WHERE quote_date IS NOT NULL"""
    dated_quotes = collect_rows(run_sql(statement, data_dir))
    holdout_quotes = [row for row in dated_quotes if row[0] >= date(2024, 4, 1)]
    result = collect_rows(freight.freight_cost_forecast(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result], list({row[:4] for row in holdout_quotes})
    )
    predicted = {row[:4]: row[4] for row in result}
    assert all(0 < cost < math.inf for cost in predicted.values())
    if data_dir == typical_dir:
        baseline_cost = statistics.median(
            row[4] for row in dated_quotes if row[0] < date(2024, 4, 1)
        )
        error = statistics.median(
            abs(predicted[row[:4]] / row[4] - 1) for row in holdout_quotes
        )
        assert error <= 0.5 * statistics.median(
            abs(baseline_cost / row[4] - 1) for row in holdout_quotes
        )


def test_cost_forecast_for_unseen_lanes_ignores_held_out_costs(spark):
    def predict_costs(*rows):
        lines = [
            (f"On {day} the cost per ton from {lane} is ${cost} at {vendor}",)
            for day, lane, cost, vendor in rows
        ]
        return forecast.forecast_quotes(
            quotes.parse_priced_quotes(
                make_input_df(spark, "transfer_cost_text", lines)
            )
        )

    train = [("2024-01-01", "1 to 2", 10, "A"), ("2024-01-01", "3 to 4", 40, "A")]
    holdout = [
        ("2024-04-01", "2 to 1", 999, "A"),
        ("2024-04-01", "3 to 9", 1, ""),
        ("9999-01-01", "8 to 9", 1, "B"),
    ]
    assert_same_rows(
        predict_costs(*train, *holdout).select("predicted_cost"),
        [(10.0,), (40.0,), (20.0,)],
    )
    assert_same_rows(predict_costs(*holdout).select("predicted_cost"), [(None,)] * 3)


def test_return_prediction(spark, data_dir, typical_dir):
    statement = f"""WITH {JOINED_CTE} SELECT userid, max(ts) FILTER (ts < '2024-06-01') AS last_seen,
                    bool_or(strftime(ts, '%Y-%m') = '2024-06') FROM known GROUP BY ALL HAVING last_seen IS NOT NULL"""
    ground_truth = collect_rows(run_sql(statement, data_dir))
    result = collect_rows(sessions.user_return_prediction(spark, data_dir))
    assert_same_rows([row[:2] for row in result], [row[:2] for row in ground_truth])
    probabilities = {user: probability for user, _, probability in result}
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    if data_dir == typical_dir:
        base_rate = statistics.fmean(returned for _, _, returned in ground_truth)
        assert statistics.fmean(
            (probabilities[user] - returned) ** 2 for user, _, returned in ground_truth
        ) <= 0.75 * base_rate * (1 - base_rate)


def test_return_prediction_ignores_target_month(spark, typical_dir):
    channels_df, timestamps_df = inputs.from_folder(spark, typical_dir)
    before_june_df = timestamps_df.filter("ts < TIMESTAMP_NTZ'2024-06-01'")
    full_result_df, truncated_result_df = (
        returning.predict_returns(channels_df, df)
        for df in (timestamps_df, before_june_df)
    )
    assert_same_rows(full_result_df, collect_rows(truncated_result_df))
    assert max(
        last_seen for _, last_seen, _ in collect_rows(full_result_df)
    ) < datetime(2024, 6, 1)


def load_baskets(data_dir):
    baskets = defaultdict(set)
    for customer, item, _ in read_table_rows(data_dir, "customer_orders"):
        if customer is not None and item is not None:
            baskets[customer].add(item)
    return baskets


def get_top_unowned_items(owned_by_id, catalog, popularity, k):
    ranked_items = sorted(catalog, key=lambda item: (-popularity[item], item))
    return {
        key: [item for item in ranked_items if item not in owned][:k]
        for key, owned in owned_by_id.items()
    }


def assert_unowned_and_distinct(recommendations, owned_by_id, catalog, k):
    assert recommendations.keys() <= owned_by_id.keys()
    for key, owned in owned_by_id.items():
        assert (
            len(recommendations[key])
            == len(set(recommendations[key]) & (catalog - owned))
            == min(k, len(catalog - owned))
        )


def count_hits(recommendations, relevant_pairs):
    return sum(
        (key, item) in relevant_pairs
        for key, items in recommendations.items()
        for item in items
    )


def test_item_recommendations(spark, data_dir, typical_dir, tmp_path):
    baskets = load_baskets(data_dir)
    buyer_counts = Counter(item for basket in baskets.values() for item in basket)
    recommendations = group_items_by_id(
        collect_rows(orders.item_recommendations(spark, data_dir, str(tmp_path)))
    )
    assert_unowned_and_distinct(recommendations, baskets, set(buyer_counts), 10)

    if data_dir == typical_dir:
        holdout = {
            tuple(line.split(",")[:2])
            for _, _, line in read_table_rows(data_dir, "customer_orders_csv")
        }
        hits = count_hits(recommendations, holdout), count_hits(
            get_top_unowned_items(baskets, buyer_counts, buyer_counts, 10), holdout
        )
        assert collect_rows(spark.read.parquet(f"{tmp_path}/hits")) == [hits]
        assert hits[0] >= 1.3 * hits[1]


def languages(cell):
    return {token.strip(" ") for token in (cell or "").split(";")} - {"", "NA"}


def test_wanted_language_prediction(spark, data_dir, typical_dir):
    used_by_id = defaultdict(set)
    wanted_pairs = set()
    new_interest_counts = Counter()
    vocabulary = set()
    for response_id, _, _, _, have, want, _ in read_table_rows(
        data_dir, "survey_responses"
    ):
        if (response_id or "").endswith(("0", "5")):
            used_by_id[response_id] |= languages(have)
            wanted_pairs |= {(response_id, language) for language in languages(want)}
        else:
            vocabulary |= languages(have) | languages(want)
            new_interest_counts.update(languages(want) - languages(have))
    predicted = group_items_by_id(
        collect_rows(survey.wanted_language_prediction(spark, data_dir))
    )
    assert_unowned_and_distinct(predicted, used_by_id, vocabulary, 3)

    if data_dir == typical_dir:
        baseline = get_top_unowned_items(used_by_id, vocabulary, new_interest_counts, 3)
        assert count_hits(predicted, wanted_pairs) >= 1.3 * count_hits(
            baseline, wanted_pairs
        )


def test_wanted_language_prediction_ignores_held_out_labels(spark, odd_dir):
    responses_df = read_table(spark, odd_dir, "survey_responses")
    label_col = "languagewanttoworkwith"
    perturbed_df = responses_df.withColumn(
        label_col, expr(f"if({wishes.IS_HOLDOUT}, 'Leak', {label_col})")
    )
    assert_same_rows(
        wishes.predict_holdout_languages(responses_df),
        collect_rows(wishes.predict_holdout_languages(perturbed_df)),
    )


def test_customer_segments(spark, data_dir, typical_dir):
    statement = """SELECT cust_id, count(*), avg(amount_spent::double) FROM customer_orders
                   WHERE cust_id IS NOT NULL AND isfinite(amount_spent) AND amount_spent > 0 GROUP BY ALL"""
    result = collect_rows(orders.customer_segments(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], collect_rows(run_sql(statement, data_dir))
    )
    labels = np.array([row[3] for row in result])
    assert set(labels) <= set(range(5))
    if data_dir == typical_dir:
        points = np.log([row[1:3] for row in result])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert distances[range(len(labels)), labels].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[0.1], [0.1] * 8, [0.1, 0.1, 5.0, 90.0]])
def test_segmentation_with_fewer_distinct_points_than_clusters(spark, amounts):
    orders_df = make_input_df(
        spark,
        "customer_orders",
        [(str(i), "item", amount) for i, amount in enumerate(amounts)],
    )
    result = collect_rows(segments.segment_customers(orders_df))
    assert len(result) == len(amounts)
    assert (
        len({row[2:] for row in result})
        == len({row[3] for row in result})
        == len(set(amounts))
    )


def test_similar_customers(spark, data_dir):
    baskets = {
        customer: basket
        for customer, basket in load_baskets(data_dir).items()
        if len(basket) >= 5
    }
    result = collect_rows(orders.similar_customers(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(customer, len(basket)) for customer, basket in baskets.items()],
    )
    for customer, _, neighbor, similarity in result:
        items = baskets[customer]
        jaccard_scores = {
            other: len(items & basket) / len(items | basket)
            for other, basket in baskets.items()
        }
        del jaccard_scores[customer]
        if max(jaccard_scores.values(), default=0) >= 0.3:
            assert jaccard_scores[neighbor] == similarity >= 0.3
        else:
            assert neighbor is None and similarity is None
