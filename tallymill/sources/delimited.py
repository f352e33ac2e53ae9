"""Read CSV from files, or parse it from batch and streaming DataFrames of raw lines.

The ``read`` functions take a path. The others take a DataFrame with a ``line`` column, so they work
on both streams and stored raw files. Blank lines are skipped, and whitespace is not trimmed.
"""

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_csv,
    isnull,
    lit,
    lower,
    when,
)

from tallymill.functions.structs import expand_struct

# Quotes are escaped by doubling, backslashes are literal, and lines may have very many columns.
CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}


class Field(NamedTuple):
    """A CSV field to select: its zero-based position, and its output column name and type."""

    position: int
    name: str
    data_type: str = "string"


def parse_records(
    lines_df: DataFrame,
    schema: str,
    keep: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse headerless CSV by position, passing through the columns in ``keep``.

    A missing, empty or unparsable field becomes null without affecting the others; extra fields are
    ignored. ``options`` are Spark's CSV options, such as ``mode``, ``sep`` or ``nullValue``.
    """
    record = from_csv("line", schema, {**CSV_OPTIONS, **(options or {})})
    return lines_df.filter("trim(line) != ''").select(*keep, expand_struct(record))


def select_fields(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` by position from CSV lines with any number of columns."""
    if min(field.position for field in fields) < 0:
        raise ValueError("Field positions count from 0.")
    types_by_position = {field.position: field.data_type for field in fields}
    if len(types_by_position) < len(fields):
        raise ValueError("A position can be picked only once.")
    schema = ", ".join(
        f"_c{i} {types_by_position.get(i, 'string')}"
        for i in range(max(types_by_position) + 1)
    )
    selected_df = parse_records(lines_df, schema).select(
        [f"_c{field.position}" for field in fields]
    )
    return selected_df.toDF(*[field.name for field in fields])


def parse_exact_width(
    lines_df: DataFrame, column_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the fields as strings and add ``width_ok``, true if the field count matches ``column_names``."""
    schema = _build_string_schema([*column_names, "_misfit"])
    records_df = parse_records(
        lines_df, schema, keep, {"columnNameOfCorruptRecord": "_misfit"}
    )
    return records_df.withColumn("width_ok", isnull("_misfit")).drop("_misfit")


def parse_with_header(
    numbered_lines_df: DataFrame,
    default_names: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse CSV files with a header on line 1 into string columns with lowercase names.

    Column names come from the first header found, or from ``default_names`` if there are no files.
    The other headers are validated lazily as rows are read. Case and quoting may differ; any other
    mismatch raises an error.
    """
    header_row = numbered_lines_df.filter("line_no = 1").select(lower("line")).first()
    if header_row is None:
        return parse_records(
            numbered_lines_df, _build_string_schema(default_names), options=options
        )
    column_names = next(
        csv.reader(header_row, delimiter=(options or {}).get("sep", ","))
    )
    # Parse one extra field to detect headers with too many columns.
    fields = [f"_c{position}" for position in range(len(column_names) + 1)]
    header = from_csv(
        lower("line"),
        _build_string_schema(fields),
        {**CSV_OPTIONS, "sep": (options or {}).get("sep", ",")},
    )
    actual_names = array(*(coalesce(header[field], lit("")) for field in fields))
    is_record = (
        when(expr("line_no != 1"), True)
        .when(actual_names == lit([*column_names, ""]), False)
        .otherwise(
            expr("raise_error('The files have different headers; see ' || file_name)")
        )
    )
    return parse_records(
        numbered_lines_df.filter(is_record),
        _build_string_schema(column_names),
        options=options,
    )


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read headerless CSV files by position, handling malformed fields as :func:`parse_records` does.

    ``mode="DROPMALFORMED"`` drops malformed rows, and ``mode="FAILFAST"`` raises an error. Because
    of column pruning, Spark detects malformed values only in the columns that a query uses.
    """
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path, schema)


def read_csv_with_header(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a header row. A file with a mismatched header raises an error."""
    reader_options = {
        **CSV_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        **options,
    }
    return spark.read.options(**reader_options).csv(path)


def _build_string_schema(column_names: Sequence[str]) -> str:
    return ", ".join(
        "`{}` string".format(name.replace("`", "``")) for name in column_names
    )
