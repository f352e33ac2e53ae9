"""Tests for undercut detection on lanes with many vendors, using synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from tallymill.plans.freight.undercuts import find_undercut_periods
from tests.support import assert_same_rows, make_df
from tests.workload import run_and_trace, get_shuffle_nodes

PERIODS_SCHEMA = (
    "departure_zipcode string, arrival_zipcode string, vendor string, valid_from date, valid_to date, "
    "cost_per_ton decimal(18,2)"
)


@pytest.mark.parametrize("vendors", [70, 500])
def test_counts_distinct_competitors_without_shuffling_vendor_pairs(spark, vendors):
    start_date = date(2024, 1, 1)
    split_date = date(2024, 1, 8)
    intervals = {
        0: [(start_date, None)],
        1: [(start_date, split_date), (split_date, None)],
    }
    periods = [
        ("1", "2", f"vendor {n}", *interval, Decimal(n + 1))
        for n in range(vendors)
        for interval in intervals[n % 2]
    ]
    result_df, nodes = run_and_trace(
        spark, lambda: find_undercut_periods(make_df(spark, periods, PERIODS_SCHEMA))
    )
    undercut_rows = [
        (*period, int(period[5]) - 1, period[3], "vendor 0", Decimal(1))
        for period in periods[1:]
    ]
    assert_same_rows(result_df, [(*periods[0], 0, None, None, None), *undercut_rows])
    assert (
        sum(node.rows for node in get_shuffle_nodes(nodes))
        < sum(period[6] for period in undercut_rows) / 3
    )
