"""Field profiling and type inference for CSV files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    when,
)

# Matches a field and its trailing comma. Double-quoted fields may contain commas.
FIELD_PATTERN = r'(?s)("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
INTEGER_PATTERN = r"^-?(0|[1-9][0-9]{0,17})\z"
DECIMAL_PATTERN = r"^(-?[0-9]+\.[0-9]+|NaN)\z"
# Minimum percentage of non-empty values that must match a type for it to be inferred.
MIN_TYPE_MATCH_PERCENT = 95


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile the non-blank ``(source, line)`` rows, returning one row per ``source`` and field ``position``.

    A line counts as ``missing`` if it has too few fields, and otherwise under ``empties``, ``integers``,
    ``decimals`` or ``texts``. Values are not trimmed, and integers with a leading zero, such as zip codes,
    count as text. Each distinct value is classified once, and ``distinct_values`` is an exact count.
    """
    quote_aware_fields = when(
        col("line").contains('"'),
        regexp_extract_all(concat("line", lit(",")), lit(FIELD_PATTERN)),
    )
    unquote_expr = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field) AS value"""
    category_expr = f"""CASE WHEN value = '' THEN 'empties' WHEN value RLIKE r'{INTEGER_PATTERN}' THEN 'integers'
                    WHEN value RLIKE r'{DECIMAL_PATTERN}' THEN 'decimals' ELSE 'texts' END"""
    categories = ["empties", "integers", "decimals", "texts"]
    counts = (
        lines.filter("trim(line) != ''")
        .select(
            "source",
            posexplode(quote_aware_fields.otherwise(split("line", ","))).alias(
                "position", "field"
            ),
        )
        .groupBy("source", "position", expr(unquote_expr))
        .count()
        .withColumn("kind", expr(category_expr))
        .groupBy("source", "position")
        .agg(
            expr("sum(count) AS present"),
            *(
                expr(f"sum(if(kind = '{category}', count, 0)) AS {category}")
                for category in categories
            ),
            expr("count_if(value != '') AS distinct_values"),
        )
    )
    threshold_expr = f"{MIN_TYPE_MATCH_PERCENT} * (present - empties)"
    inferred_type_expr = f"""CASE WHEN present = empties THEN 'string' WHEN 100 * integers >= {threshold_expr} THEN 'bigint'
                        WHEN 100 * (integers + decimals) >= {threshold_expr} THEN 'double' ELSE 'string' END"""
    missing_count = F.max("present").over(Window.partitionBy("source")) - col("present")
    return counts.select(
        "source",
        "position",
        missing_count.alias("missing"),
        *categories,
        "distinct_values",
        expr(inferred_type_expr).alias("inferred_type"),
    )
