"""Partitioned full-table reads from a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.sources.splitting import (
    BoundValue,
    SplitPointFinder,
    build_partition_predicates,
    compute_equal_width_bounds,
)

_DERBY_URL_PREFIX = "jdbc:derby:"
_NUMERIC_AND_TEMPORAL_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may contain secrets, so ``repr`` omits them."""

    url: str = field(repr=False)
    driver: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    fetch_size: int = 10_000


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_on: str | Sequence[str] | None = None,
    bounds: tuple[BoundValue, BoundValue] | None = None,
) -> DataFrame:
    """Read every row of ``table``, with the column names and types that the database reports.

    The read is split into up to ``database.connections`` partitions by ``split_on``: one or more
    numeric, date, timestamp or string columns. Partitions are ranges of the first column with equal
    row counts, so each query can use an index, and outlier ids and sentinel dates cannot cause skew.
    A single value (or null) with too many rows is split further by the next column. Only rows that
    are equal in all the columns must share a partition. The default is all numeric, date and
    timestamp columns, in schema order.

    String partitions are balanced if the database collation sorts the values by code point, as it
    does for hexadecimal ids. Other collations may cause skew, but every row is still read exactly once.

    With ``bounds``, no count queries are run and the first column is split into equal-width ranges.
    Nulls and out-of-bounds values are always read, so partitioning never changes the result.

    Timestamps without a time zone become ``timestamp_ntz``. All-uppercase column names, which is how
    some databases report unquoted identifiers, are lowercased.
    """
    partition_columns = _resolve_partition_columns(
        _read(spark, database, table), split_on
    )
    if bounds is not None:
        split_points = [
            (bound,)
            for bound in compute_equal_width_bounds(*bounds, database.connections)
        ]
    else:
        finder = SplitPointFinder(
            lambda query: _read_preserving_timestamps(spark, database, query).collect(),
            table,
        )
        split_points = finder.equal_shares(partition_columns, database.connections)
    df = _read_preserving_timestamps(
        spark,
        database,
        table,
        build_partition_predicates(partition_columns, split_points) or None,
    )
    return df.toDF(*[name.lower() if name.isupper() else name for name in df.columns])


def _resolve_partition_columns(
    table: DataFrame, split_on: str | Sequence[str] | None
) -> list[str]:
    """Return the validated partition columns, defaulting to all numeric and temporal columns.

    String columns must be named explicitly, since databases also report documents and other
    unsortable types as strings.
    """
    if split_on is None:
        split_on = [
            column.name
            for column in table.schema
            if isinstance(column.dataType, _NUMERIC_AND_TEMPORAL_TYPES)
        ]
    columns = [split_on] if isinstance(split_on, str) else list(split_on)
    if not columns:
        raise ValueError(
            f"Name a column of {table.schema.simpleString()} to divide the read by."
        )
    partition_schema = table.select(columns).schema
    if not all(
        isinstance(column.dataType, (*_NUMERIC_AND_TEMPORAL_TYPES, StringType))
        for column in partition_schema
    ):
        raise ValueError(
            f"A read is divided by numbers, dates, times or texts, not by {partition_schema.simpleString()}."
        )
    return columns


def _read_preserving_timestamps(
    spark: SparkSession,
    database: Database,
    table: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``table``, fetching ``timestamp_ntz`` columns as strings and casting them back.

    JDBC interprets a timestamp as an instant in the JVM's time zone, which shifts it unless that
    zone is UTC. Strings are unaffected.
    """
    schema = _read(spark, database, table).schema
    timestamp_aliases = {
        column.name: column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    }
    options = {}
    if timestamp_aliases and database.url.startswith(_DERBY_URL_PREFIX):
        timestamp_aliases = {name: f"{name} as text" for name in timestamp_aliases}
        source_columns_sql = ", ".join(f'"{name}"' for name in schema.names)
        string_columns_sql = ", ".join(
            f'{_derby_timestamp_to_string_sql(name)} AS "{alias}"'
            for name, alias in timestamp_aliases.items()
        )
        table = f"(SELECT {source_columns_sql}, {string_columns_sql} FROM {table}) with_texts"
    elif timestamp_aliases:
        options["customSchema"] = ", ".join(
            f"`{name}` string" for name in timestamp_aliases
        )

    df = _read(spark, database, table, predicates, **options)
    columns = [
        df[f"`{timestamp_aliases.get(column.name, column.name)}`"].cast(column.dataType)
        for column in schema
    ]
    return df.select(columns).toDF(*schema.names)


def _read(
    spark: SparkSession,
    database: Database,
    table: str,
    predicates: list[str] | None = None,
    **options: str,
) -> DataFrame:
    properties = {
        "driver": database.driver,
        "fetchsize": str(database.fetch_size),
        "preferTimestampNTZ": "true",
        **database.properties,
        **options,
    }
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )


def _derby_timestamp_to_string_sql(column: str) -> str:
    """Build SQL that formats a Derby timestamp from its date, time and fractional parts.

    Derby's own string conversion shifts values that fall in a daylight saving gap of the JVM's
    time zone. The individual parts are unaffected.
    """
    quoted_column = f'"{column}"'
    return f"CHAR(DATE({quoted_column})) || ' ' || CHAR(TIME({quoted_column})) || SUBSTR(VARCHAR({quoted_column}), 20)"
