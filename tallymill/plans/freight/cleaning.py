"""A cleaned, deduplicated quotes table that price reports can use instead of the raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallymill.operators.spelling import add_canonical_spelling
from tallymill.plans.freight.quotes import QUOTE_COLUMNS
from tallymill.plans.freight.repair import parse_and_repair_lines
from tallymill.storage.scratch import materialize


def clean_quotes(lines: DataFrame) -> DataFrame:
    """Return deduplicated quotes, including recovered ones, with canonical vendor names.

    Without this, a misspelled vendor would compete with itself, and a duplicate line would hide a quote.
    ``copies`` counts the source lines of each quote, and ``repaired_copies`` counts those that were
    malformed. Quotes are not filtered by price.
    """
    valid, repaired = parse_and_repair_lines(lines)
    recovered = repaired.filter("status = 'recovered'").selectExpr(
        *QUOTE_COLUMNS, "copies", "copies AS repaired_copies"
    )
    valid_with_counts = valid.selectExpr(
        *QUOTE_COLUMNS, "1L AS copies", "0L AS repaired_copies"
    )
    quotes = materialize(
        _sum_duplicate_counts(valid_with_counts.unionByName(recovered)), "quotes"
    )

    vendor_counts = (
        quotes.filter("vendor IS NOT NULL")
        .groupBy("vendor")
        .agg(expr("sum(copies) AS quotes"))
    )
    corrections = add_canonical_spelling(
        vendor_counts, "vendor", "quotes", "common_name"
    ).filter("common_name != vendor")
    with_corrections = quotes.join(
        materialize(corrections.drop("quotes"), "respellings"), "vendor", "left"
    )
    return _sum_duplicate_counts(
        with_corrections.withColumn("vendor", coalesce("common_name", "vendor"))
    )


def _sum_duplicate_counts(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(QUOTE_COLUMNS).agg(
        expr("sum(copies) AS copies"), expr("sum(repaired_copies) AS repaired_copies")
    )
