"""Resolve vendor names to their canonical spellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.text import trim_to_null
from tallymill.operators.spelling import add_canonical_spelling
from tallymill.plans.freight.sentences import parse_sentences


def count_vendor_names(lines: DataFrame) -> DataFrame:
    """Count the lines (``quote_lines``) for each distinct vendor name."""
    names = (
        parse_sentences(lines).select(trim_to_null("vendor").alias("vendor")).dropna()
    )
    return names.groupBy("vendor").agg(expr("count(*) AS quote_lines"))


def resolve_canonical_names(lines: DataFrame) -> DataFrame:
    """Map each vendor name to the most frequently quoted name within one typo of it."""
    return add_canonical_spelling(
        count_vendor_names(lines), "vendor", "quote_lines", "common_name"
    )
