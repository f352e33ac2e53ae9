"""Ranking, row numbering and lag operators that avoid sorting a large group in a single task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallymill.operators import sizing
from tallymill.storage.scratch import checkpoint

# Part file names use a five-digit index, so name order matches partition order up to this limit.
MAX_SLICES = 100_000

Order = Sequence[str | Column]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_column: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For ``k`` below 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {k}")


def build_sorted_slices(
    df: DataFrame, order: Order, row_count: int | None = None
) -> DataFrame:
    """Sort ``df`` into evenly sized range partitions and checkpoint the result.

    Adds ``_slice`` and ``_position``, which both increase with ``order``. If an estimated
    ``row_count`` is given, larger inputs get more partitions instead of larger ones.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return checkpoint(
        _range_partition_and_sort(df, order, row_count).withColumns(position_columns)
    )


def add_global_row_number(
    df: DataFrame,
    order: Order,
    output_column: str,
    total: str | None = None,
    running_sums: Mapping[str, str] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 and following ``order``, as ``output_column``.

    ``total`` names an optional column for the total row count, and ``running_sums`` maps output
    column names to the columns to sum cumulatively. Rows are range-partitioned, sorted and
    checkpointed. The driver collects only one summary row per chunk of ``sizing.ROWS_PER_TASK`` rows
    to compute chunk offsets, and each task sums one chunk. Output partitions are in row number order.
    ``row_count`` is passed to :func:`build_sorted_slices`.
    """
    sum_columns = dict(running_sums or {})
    chunk_id = expr(f"_position div {sizing.ROWS_PER_TASK}")
    sorted_df = build_sorted_slices(df, order, row_count)
    summary_df = sorted_df.groupBy("_slice", chunk_id.alias("_stretch")).agg(
        count("*").alias("_rows"),
        F.min("_position").alias("_first"),
        *[F.sum(column).alias(alias) for alias, column in sum_columns.items()],
    )
    chunks = sorted(summary_df.collect(), key=lambda chunk: chunk["_first"])

    # Renumber the slices so that each chunk becomes its own slice.
    slice_offsets = {
        chunk["_slice"]: i - chunk["_stretch"] for i, chunk in enumerate(chunks)
    }
    sliced_df = sorted_df.withColumn(
        "_slice", (chunk_id + _lookup_by_slice(slice_offsets, "bigint")).cast("int")
    )
    if sum_columns:
        sliced_df = sliced_df.repartitionById(max(1, len(chunks)), "_slice")

    def compute_prefix_sums(column: str) -> dict:
        return dict(
            enumerate(
                accumulate((chunk[column] or 0 for chunk in chunks[:-1]), initial=0)
            )
        )

    preceding_row_counts = compute_prefix_sums("_rows")
    position_offsets = {
        i: preceding_row_counts[i] + 1 - chunk["_first"]
        for i, chunk in enumerate(chunks)
    }
    new_columns = {
        output_column: col("_position") + _lookup_by_slice(position_offsets, "bigint")
    }
    if total:
        new_columns[total] = lit(sum(chunk["_rows"] for chunk in chunks)).cast("bigint")
    running_window = Window.partitionBy("_slice").orderBy("_position")
    for alias, column in sum_columns.items():
        data_type = summary_df.schema[alias].dataType.simpleString()
        slice_running_sum = coalesce(F.sum(column).over(running_window), lit(0))
        preceding_sum = _lookup_by_slice(compute_prefix_sums(alias), data_type)
        new_columns[alias] = (slice_running_sum + preceding_sum).cast(data_type)
    return sliced_df.withColumns(new_columns).drop("_slice", "_position")


def add_lag_columns(
    df: DataFrame, keys: Sequence[str], order: Order, values: Mapping[str, str]
) -> DataFrame:
    """Add values from the previous row in each group, or null for the group's first row.

    ``values`` maps output column names to source columns. Rows are sorted into evenly sized range
    partitions. Only a group's first and last row in each partition are sent to a single task, to
    resolve lags across partition boundaries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    lagged_df = partitioned_df.withColumns(
        {
            "_opens": lag("_range").over(partition_window).isNull(),
            "_closes": lead("_range").over(partition_window).isNull(),
            **{
                name: lag(column).over(partition_window)
                for name, column in values.items()
            },
        }
    )
    boundary_window = Window.partitionBy(
        *keys, expr("if(_opens OR _closes, NULL, _range)")
    ).orderBy(*order)
    return lagged_df.withColumns(
        {
            name: when(col("_opens"), lag(column).over(boundary_window)).otherwise(
                col(name)
            )
            for name, column in values.items()
        }
    ).drop("_range", "_opens", "_closes")


def _range_partition_and_sort(
    df: DataFrame, order: Order, row_count: int | None
) -> DataFrame:
    # Break ties by source partition ID so that duplicate rows can span multiple range partitions.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    if row_count is not None:
        num_partitions = min(
            sizing.estimate_partition_count(df.sparkSession, row_count), MAX_SLICES
        )
        partitioned_df = tagged_df.repartitionByRange(num_partitions, *order, "_origin")
    elif int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_SLICES:
        partitioned_df = tagged_df.repartitionByRange(MAX_SLICES, *order, "_origin")
    else:
        partitioned_df = tagged_df.repartitionByRange(*order, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order)


def _lookup_by_slice(values: Mapping[int, object], data_type: str) -> Column:
    """Look up ``_slice`` in a constant array, passed as a single JSON literal regardless of the slice count."""
    string_values = [str(values.get(i, 0)) for i in range(max(values, default=0) + 1)]
    lookup_array = from_json(lit(json.dumps(string_values)), "array<string>").cast(
        f"array<{data_type}>"
    )
    return get(lookup_array, "_slice")
