"""Tests for versioned tables, the jobs that merge incoming files into them, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallymill.plans.orders import duckdb_sql as orders_sql
from tallymill.plans.orders import queries as orders
from tallymill.plans.orders.ledger import SpendLedger
from tallymill.plans.weather import duckdb_sql as weather_sql
from tallymill.plans.weather.archive import WeatherArchive
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import ScratchTable, get_checkpoint_dir
from tallymill.storage.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    write_tables,
)

SCHEMA = "key string, value int"


def test_lists_superseded_folders_from_previous_runs(spark, tmp_path):
    for version in range(4):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.replace(make_df(spark, [("a", version)], SCHEMA), version)
    assert [folder[-2:] for folder in table.superseded_folders()] == ["00", "01"]
    assert len(list(tmp_path.iterdir())) == 4


def test_upserts_replace_all_rows_for_a_key_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    assert collect_rows(table.read()) == []
    expected = {}
    for version, keys in enumerate(
        [["a", "b", None], [None], ["a", "c"], [], ["c", None], ["a"], ["d"]]
    ):
        previous_rows = [row for rows in expected.values() for row in rows]
        changes = {key: [(key, version)] * (1 + version % 2) for key in keys}
        table.write(
            make_df(spark, [row for rows in changes.values() for row in rows], SCHEMA),
            version,
        )
        expected |= changes
        assert_same_rows(
            table.read(), [row for rows in expected.values() for row in rows]
        )
        assert_same_rows(table.read(before=version), previous_rows)
        lookup_keys_df = make_df(spark, [("a",), (None,), ("unknown",)], "key string")
        assert_same_rows(
            table.read_matching(lookup_keys_df), [*expected["a"], *expected[None]]
        )
    # Three input folders from the latest compaction, its output folder, and the latest version.
    assert len(list(tmp_path.iterdir())) <= 5


@pytest.mark.parametrize("keys", [["key"], []], ids=["upserted", "appended"])
def test_large_table_is_rewritten_only_when_deltas_exceed_base_size(
    spark, tmp_path, keys
):
    def make_range_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "int(id) AS value"
        )

    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys, max_folders=3)
    table.write(make_range_df(0, 5000), 0)
    (base_folder,) = tmp_path.iterdir()
    for version in range(1, 10):
        table.write(make_range_df(4999 + version, 5000 + version), version)
    assert (
        base_folder.exists()
        and len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    )
    assert_same_rows(table.read(), collect_rows(make_range_df(0, 5009)))

    for version in range(10, 15):
        table.write(
            make_range_df(5009 + 3000 * (version - 10), 5009 + 3000 * (version - 9)),
            version,
        )
    assert not base_folder.exists()
    assert_same_rows(table.read(), collect_rows(make_range_df(0, 20_009)))


def test_does_not_delete_folders_written_by_other_runs(spark, tmp_path):
    for version in range(4):
        VersionedTable(spark, str(tmp_path), SCHEMA).replace(
            make_df(spark, [("a", version)], SCHEMA), version
        )
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_rows(VersionedTable(spark, str(tmp_path), SCHEMA).read()) == [
        ("a", 3)
    ]


def test_failed_write_is_not_visible_and_retries_are_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.write(make_df(spark, [("a", 0)], SCHEMA), 0)
    value_expr = "int(if(id = 7, raise_error('disk full'), id)) AS value"
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr("'b' AS key", value_expr)
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df, 1)
    assert collect_rows(table.read()) == [("a", 0)] and table.next_version() == 1
    for _ in range(2):
        table.write(make_df(spark, [("b", 1)], SCHEMA), 1)
    assert_same_rows(table.read(), [("a", 0), ("b", 1)])


def test_rejects_writes_to_an_older_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1):
        table.write(make_df(spark, [("a", version)], SCHEMA), version)
    for write in (table.write, table.replace):
        with pytest.raises(ValueError, match="has versions after 0"):
            write(make_df(spark, [("b", 0)], SCHEMA), 0)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_weather_file_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    WeatherArchive(spark, str(tmp_path)).create(
        read_table(spark, odd_dir, "weather_readings")
    )
    lines_df = read_table(spark, odd_dir, "weather_csv")
    for file_index in (2, 0, 1, 0):
        WeatherArchive(spark, str(tmp_path)).merge(
            lines_df.filter(col("file_name") == f"weather_{file_index}.csv")
        )
    assert_matches_sql(
        WeatherArchive(spark, str(tmp_path)).read(), weather_sql.MERGED_ARCHIVE, odd_dir
    )


def test_order_files_are_counted_exactly_once_after_interrupted_merge(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger = SpendLedger(spark, str(tmp_path))
    ledger.create(read_table(spark, odd_dir, "customer_orders"))
    lines_df = read_table(spark, odd_dir, "customer_orders_csv")
    assert ledger.merge(lines_df.filter("file_name = 'orders_1.csv'")) == 1
    rows_before = collect_rows(ledger.read())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(ledger._totals, "write", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        ledger.merge(lines_df.filter("file_name = 'orders_2.csv'"))

    resumed_ledger = SpendLedger(spark, str(tmp_path))
    assert_same_rows(resumed_ledger.read(), rows_before)
    assert [resumed_ledger.merge(lines_df), resumed_ledger.merge(lines_df)] == [2, 0]
    assert_matches_sql(resumed_ledger.read(), orders_sql.REFRESHED_SPEND_STATS, odd_dir)
    with pytest.raises(ValueError, match="exists"):
        resumed_ledger.create(read_table(spark, odd_dir, "customer_orders"))


def test_rerun_overwrites_validated_and_quarantined_orders(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    orders.orders_csv_validate(spark, odd_dir, str(output_dir))
    # Synthetic lines, two of which are deliberately malformed.
    lines = [
        ("a.csv", 1, '07,"x,y",1.5'),
        ("a.csv", 2, "7,x,1.5,"),
        ("a.csv", 3, "7,x,void"),
        ("a.csv", 4, " "),
    ]
    orders.orders_csv_validate(
        spark, write_tables(tmp_path / "in", customer_orders_csv=lines), str(output_dir)
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/orders")) == [
        ("a.csv", 1, "07", "x,y", 1.5)
    ]
    rejected = [(*lines[1], "field_count"), (*lines[2], "bad_amount")]
    assert_same_rows(spark.read.parquet(f"{output_dir}/quarantine"), rejected)


def test_scratch_table_keeps_only_latest_state_in_checkpoint_dir(spark):
    scratch_table = ScratchTable(spark, "loop")
    df = spark.range(3)
    for _ in range(3):
        df = scratch_table.save(df.selectExpr("id + 1 AS id"))
    assert_same_rows(df, [(3,), (4,), (5,)])
    assert len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("loop-*"))) == 1


def test_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
