"""Helpers for building small test tables and comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    rows = list(rows)
    columns = [column.split() for column in schema.split(", ")]
    arrays = [
        pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (_, dtype) in enumerate(columns)
    ]
    return pa.table(arrays, names=[name for name, _ in columns])


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema such as ``"id bigint, name string"``."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[table_name])


def write_tables(folder: Path, part: int = 0, **tables: list[tuple]) -> str:
    """Write one Parquet part file for each given input table under ``folder``."""
    for table_name, rows in tables.items():
        (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table_name]),
            folder / f"{table_name}.parquet" / f"part-{part}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    result: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, tolerating floating-point differences caused by summation order."""
    actual = result if isinstance(result, list) else collect_rows(result)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, ordered: bool = False
) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> list[str]:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        *exact_values,
        *(f"{value + 0:.6e}" for value in row if isinstance(value, float)),
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
