"""Tests that salting, row numbering, totals and iterative queries are deterministic when partitions are recomputed."""

import threading
from contextlib import contextmanager

import pytest

from tallymill.operators.joins import skew_join
from tallymill.plans.freight import queries as freight
from tallymill.plans.orders import queries as orders
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.survey import queries as survey
from tallymill.streaming import queries as streams
from tests.support import assert_same_rows, collect_rows


@contextmanager
def losing_shuffle_files(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle map output."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        delay_seconds = 0.05
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor(spark._jsc.sc().env().executorId())
            delay_seconds *= 1.3

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        orders.customer_spend_ranking,
        orders.items_bought_together,
        orders.customer_spend_refresh,
        freight.freight_hub_rank,
        survey.frequent_language_stacks,
        sessions.session_log_export,
        sessions.linked_user_accounts,
        streams.stream_user_visits,
    ],
)
def test_query_result_is_unchanged_after_shuffle_file_loss(
    spark, odd_dir, as_if_large, query
):
    expected = collect_rows(query(spark, odd_dir))
    with losing_shuffle_files(spark):
        assert_same_rows(query(spark, odd_dir), expected)


def test_salted_rows_are_not_dropped_or_duplicated_after_shuffle_file_loss(
    spark, as_if_large
):
    left_df = spark.range(1000).selectExpr("id AS key", "id AS a")
    right_df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id, 7) AS key", "id % 1000 AS b"
    )
    expected = collect_rows(left_df.join(right_df, "key", "full"))
    with losing_shuffle_files(spark):
        assert_same_rows(
            skew_join(left_df, right_df, "key", "full", rows_per_task=5000), expected
        )
