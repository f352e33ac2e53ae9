"""Exact medians for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from tallymill.operators.joins import join_nullable_keys

BANDS_PER_DOUBLING = 1024
# Offset that keeps the base-2 logarithm positive, even for the smallest positive double.
_LOWEST_EXPONENT = 1100
# True if the run of _rows sorted rows ending at position _through contains either middle row.
_CONTAINS_MEDIAN_ROW = (
    "_through >= (count + 1) div 2 AND _through - _rows <= count div 2"
)


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tallies: Mapping[str, str] | None = None,
    copies: str = "1",
) -> DataFrame:
    """Compute ``count``, ``minimum``, ``maximum``, ``mean`` and the exact ``median`` for each group.

    ``lower_median`` is the lower of the two middle values, so it always occurs in the group.
    Values in ``value_column`` must be finite or null; nulls are ignored. ``tallies`` maps additional
    output columns to SQL predicates on the value, and each column counts the matching rows. For
    pre-aggregated input, ``copies`` names the column that holds each row's frequency weight.

    Spark's built-in ``median`` collects all of a group's values in one task. This function instead
    counts each distinct value and builds a histogram of narrow logarithmic bands. Cumulative counts
    identify the band that contains the median, and only that band's distinct values are sorted.
    """
    tallies = dict(tallies or {})
    band_index = expr(
        f"""if({value_column} = 0, 0, int(signum({value_column}))
               * floor((log2(abs({value_column})) + {_LOWEST_EXPONENT}) * {BANDS_PER_DOUBLING}))"""
    )
    value_counts_df = (
        df.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(expr(f"sum({copies}) AS _rows"))
        .withColumn("_band", band_index)
    )
    histogram_df = value_counts_df.groupBy(*keys, "_band").agg(
        expr("sum(_rows) AS _rows"),
        expr(f"min({value_column}) AS minimum"),
        expr(f"max({value_column}) AS maximum"),
        expr(f"sum(double({value_column}) * _rows) AS _sum"),
        *[
            expr(f"sum(if({predicate}, _rows, 0)) AS {name}")
            for name, predicate in tallies.items()
        ],
    )
    running_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bands_df = (
        histogram_df.withColumns(
            {
                "_through": F.sum("_rows").over(running_window),
                "count": F.sum("_rows").over(group_window),
                "minimum": F.min("minimum").over(group_window),
                "maximum": F.max("maximum").over(group_window),
                "_sum": F.sum("_sum").over(group_window),
                **{name: F.sum(name).over(group_window) for name in tallies},
            }
        )
        .filter(_CONTAINS_MEDIAN_ROW)
        .withColumn("_below_band", expr("_through - _rows"))
        .drop("_rows", "_through")
    )
    band_running_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_column)
    )
    median_values_df = (
        join_nullable_keys(value_counts_df, median_bands_df, [*keys, "_band"])
        .withColumn("_through", col("_below_band") + band_running_count)
        .filter(_CONTAINS_MEDIAN_ROW)
    )
    return median_values_df.groupBy(*keys).agg(
        *[
            expr(f"max({name}) AS {name}")
            for name in ("count", "minimum", "maximum", *tallies)
        ],
        expr("max(_sum / count) AS mean"),
        expr(f"double(min({value_column}) + max({value_column})) / 2 AS median"),
        expr(f"min({value_column}) AS lower_median"),
    )
