"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from tallymill.operators import graphs
from tallymill.plans.freight import queries as freight
from tallymill.plans.orders import queries as orders
from tallymill.plans.sessions import activity, channels, log, views
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.survey import mentions
from tallymill.plans.weather import queries as weather
from tallymill.sources.tables import read_table
from tests.support import get_executed_plan, collect_rows


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written during a test."""
    written_dfs, df_class = [], type(spark.range(1))
    write_property = df_class.write
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or write_property.fget(df)),
    )
    return written_dfs


def get_scanned_columns(plan):
    return {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (weather.station_min_temperature, {("line",)}),
        (weather.station_min_report, {("stationid", "measure_type", "temperature")}),
        (orders.customer_spend_stats_sql, {("cust_id", "amount_spent")}),
        (sessions.monthly_active_users, {("userid", "sessionid"), ("sessionid", "ts")}),
        (sessions.sessions_per_channel, {("sessionid", "channel"), ("sessionid",)}),
        (
            sessions.unique_users_per_channel,
            {("userid", "sessionid", "channel"), ("sessionid",)},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, query, columns):
    assert get_scanned_columns(get_executed_plan(query(spark, odd_dir))) == columns


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (weather.station_readings, "StringContains(line,TMIN)"),
        (weather.station_min_report, "EqualTo(measure_type,TMIN)"),
        (weather.station_frost_spells, "LessThanOrEqual(temperature,32.0)"),
    ],
)
def test_filters_are_pushed_down(spark, odd_dir, query, condition):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(query(spark, odd_dir))
    )
    assert condition in pushed_filters


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (weather.station_min_temperature, "from_csv("),
        (freight.lane_weekly_cost_change, "regexp_extract("),
    ],
)
def test_each_line_is_parsed_once(spark, odd_dir, query, parser):
    assert get_executed_plan(query(spark, odd_dir)).count(parser) == 1


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (freight.parse_transfer_costs, "transfer_cost_text"),
        (freight.transfer_quotes_validate, "transfer_cost_text"),
        (orders.orders_csv_validate, "customer_orders_csv"),
    ],
)
def test_job_with_two_outputs_reads_input_once(spark, odd_dir, written, query, table):
    written.append(query(spark, odd_dir))
    assert sum(any(table in file for file in df.inputFiles()) for df in written) == 1


def test_shortest_paths_iteration_broadcasts_frontier_without_shuffling_edges(
    spark, settings, written
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    edges_df = spark.range(50_000).selectExpr(
        "id AS source", "if(id < 3, id + 1, xxhash64(id)) AS target", "1 AS cost"
    )
    assert graphs.shortest_paths(edges_df, spark.range(1).toDF("node")).count() == 5
    plan = get_executed_plan(written[3])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_n_ranking_avoids_global_sort(spark, odd_dir):
    ranking_df = mentions.get_top_languages(
        read_table(spark, odd_dir, "survey_responses"), "have"
    )
    assert "TakeOrderedAndProject" in get_executed_plan(ranking_df)


@pytest.mark.parametrize(
    "query", [sessions.session_duration_stats, freight.lane_cost_stats]
)
def test_median_reuses_exchange_without_extra_scan(spark, odd_dir, as_if_large, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert "ReusedExchange" in plan and plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "report",
    [
        activity.monthly_users,
        activity.daily_users,
        channels.monthly_totals,
        channels.attribution,
        channels.transitions,
        log.seen_sessions,
        log.unseen_sessions,
        lambda *tables: views.ask(*tables, views.USERS_PER_CHANNEL),
        lambda *tables: views.ask(*tables, views.MONTHLY_USERS_NEWEST_FIRST),
    ],
)
def test_hot_session_in_both_tables_uses_skew_join_without_row_explosion(
    spark, as_if_large, report
):
    ids_df = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 7) AS sessionid"
    )
    users_df = ids_df.selectExpr(
        "xxhash64(id div 2) AS userid",
        "sessionid",
        "string(xxhash64(id) % 9) AS channel",
    )
    timestamps_df = ids_df.selectExpr(
        "sessionid", "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, 0, id) AS ts"
    )
    plan = get_executed_plan(report(users_df, timestamps_df))
    assert "skew=true" in plan and "Python" not in plan


def get_shuffle_keys(plan):
    """Return a sorted list with the key columns of each hash shuffle in the plan."""
    matches = re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(tuple(re.findall(r"(\w+)#", keys)) for keys in matches)


@pytest.fixture
def only_tiny_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})


def test_attribution_shuffles_each_table_and_join_result_once(
    spark, typical_dir, only_tiny_broadcasts
):
    plan = get_executed_plan(sessions.channel_attribution(spark, typical_dir))
    assert get_shuffle_keys(plan) == [("sessionid",), ("sessionid",), ("userid",)]
    assert "Expand" not in plan


def get_shuffle_row_counts(df, column):
    """Execute ``df`` and return the number of rows written by each hash shuffle whose keys include ``column``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and re.search(
            rf"\b{column}#", node.outputPartitioning().toString()
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return counts


def test_single_row_sessions_are_counted_without_shuffling_ids(
    spark, only_tiny_broadcasts
):
    ids_df = spark.range(0, 10_000, numPartitions=4)
    users_df = ids_df.selectExpr(
        "id % 10 AS userid", "id AS sessionid", "'push' AS channel"
    )
    timestamps_df = ids_df.selectExpr(
        "id AS sessionid", "TIMESTAMP_NTZ'2024-01-01' AS ts"
    )
    totals_df = channels.monthly_totals(users_df, timestamps_df)
    assert 0 < max(get_shuffle_row_counts(totals_df, "is_user")) < 100
    assert {row[-2:] for row in collect_rows(totals_df)} == {(10, 10_000)}


def test_log_rows_are_counted_without_materializing_join(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "id div 1000000 AS sessionid", "'push' AS channel"
    )
    counts_df = channels.log_rows_per_channel(
        duplicates_df, duplicates_df.drop("channel")
    )
    assert collect_rows(counts_df) == [("push", 10**12)]
