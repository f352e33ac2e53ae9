"""Recover quotes from malformed lines that the strict sentence pattern misses or parses incorrectly."""

import unicodedata
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from tallymill.functions.dates import parse_iso_date
from tallymill.functions.numbers import parse_dollar_amount, is_positive_dollars
from tallymill.functions.structs import expand_struct
from tallymill.functions.text import trim_to_null
from tallymill.plans.freight.quotes import QUOTE_COLUMNS, validate_quotes
from tallymill.plans.freight.sentences import SENTENCE_PATTERN
from tallymill.storage.scratch import materialize, materialize_and_count

# The standard opening needs no word boundary: after a lost line break, it directly follows the previous word.
_OPENING_PATTERN = r"(?:\b(?:on|for)|(?-i:On)(?= \S+ the cost per ton)) (\S+?),? (?:the )?(?:cost|price|rate)"
_ZIP_CODE_PATTERN = r"(\d+)(?:-\d{4})?"
# Case-insensitive pattern that accepts some alternative wordings and sentences truncated after any part.
LENIENT_SENTENCE_PATTERN = (
    rf"(?is){_OPENING_PATTERN}(?: (?:per|a) ton(?:ne)?)?"
    rf"(?: from {_ZIP_CODE_PATTERN}(?= )(?: to {_ZIP_CODE_PATTERN}(?= )"
    r"(?: (?:is|was|will be)( .*))?)?)?"
)
SENTENCE_START_PATTERN = rf"(?i)(?={_OPENING_PATTERN})"
# Delimiters before the vendor name. "at" takes precedence, to handle "$51.06 with tax at Pelmor".
USUAL_LEAD = r"(?i) at( |\z)"
OTHER_LEAD = r"(?i) (with|by)( |\z)"
# The text between the verb and the vendor delimiter must be a single amount. A bare number is treated as dollars.
DOLLAR_AMOUNT_PATTERN = (
    r"(?i)^(?:(?:US)?\$ ?|USD ?)?(\d+(?:,\d{3})*(?:\.\d\d)?)(?: ?USD| dollars)?\z"
)
# Without a vendor delimiter, truncation may have dropped digits or the currency, so require a dollar sign and cents.
COMPLETE_AMOUNT_PATTERN = r"^ (\$ ?\S*\.\d\d)(?: a| w| wi| wit| b)?\z"

# A name is treated as truncated if it is a prefix of exactly one common name that is at least this many times as frequent.
COMMON_NAME_FACTOR = 10
MIN_PREFIX_LENGTH = 4


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return one row per distinct sentence in each malformed line, with any fields that could be parsed.

    ``repairs`` lists the fixes applied: ``respaced``, ``digits``, ``split``, ``reworded``,
    ``currency_sign`` or ``vendor_completed``. ``status`` is ``recovered`` for a complete quote,
    ``partial`` if only some fields were parsed, and ``unrelated`` if none were. ``copies`` counts the
    lines with the same text. Values are not imputed: a cost stays null if it is missing, is in another
    currency or has extra words next to it, as does any zip code or cost that may be truncated.
    """
    _, repaired = parse_and_repair_lines(lines)
    return repaired


def parse_and_repair_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed quotes for the valid lines and the :func:`repair_lines` result for the rest."""
    validated = validate_quotes(lines)
    is_valid = expr("status = 'ok'") & (
        regexp_count("text", lit(f"(?i){_OPENING_PATTERN}")) <= 1
    )
    counts = materialize(
        validated.groupBy(
            when(~is_valid, col("text")).alias("text"),
            when(is_valid, col("vendor")).alias("vendor"),
        ).count(),
        "damaged-lines",
    )
    valid = validated.filter(is_valid)
    malformed = counts.filter("trim(text) != ''").select("text", "count")
    truncated_names, truncated_count = materialize_and_count(
        _match_truncated_names(counts.filter("vendor IS NOT NULL")), "cut-off-names"
    )
    if truncated_count:
        # A line truncated inside the vendor name still matches the pattern, so it can only be detected by name.
        malformed = malformed.union(
            valid.join(truncated_names, "vendor", "left_semi").groupBy("text").count()
        )
        valid = valid.join(truncated_names, "vendor", "left_anti")
    return valid.select(QUOTE_COLUMNS), _add_repair_status(
        _parse_leniently(malformed).join(truncated_names, "vendor", "left")
    )


def _match_truncated_names(name_counts: DataFrame) -> DataFrame:
    """Return ``(vendor, full_name)`` for rare names that are a prefix of exactly one much more frequent name."""
    completions = (
        name_counts.filter(
            f"count >= {COMMON_NAME_FACTOR} AND length(vendor) > {MIN_PREFIX_LENGTH}"
        )
        .selectExpr(
            "*", f"explode(sequence({MIN_PREFIX_LENGTH}, length(vendor) - 1)) AS cut"
        )
        .groupBy(expr("left(vendor, cut) AS beginning"))
        .agg(
            expr("max(vendor) AS full_name"),
            expr("max(count) AS full_count"),
            expr("count(*) AS n"),
        )
        .filter("n = 1")
    )
    return (
        name_counts.join(completions, expr("vendor = beginning"))
        .filter(f"full_count >= {COMMON_NAME_FACTOR} * count")
        .select("vendor", "full_name")
    )


def _parse_leniently(malformed: DataFrame) -> DataFrame:
    non_ascii_digits, ascii_digits = _build_digit_translation()
    normalized = malformed.withColumn(
        "respaced", trim(regexp_replace("text", r"[\s\p{Z}]+", " "))
    ).withColumn("tidy", translate("respaced", non_ascii_digits, ascii_digits))
    segments = F.filter(
        split("tidy", SENTENCE_START_PATTERN),
        lambda segment: segment.rlike(f"(?i)^{_OPENING_PATTERN}"),
    )
    sentences = normalized.withColumn(
        "pieces", transform(segments, lambda segment: trim(segment))
    ).selectExpr(
        "*", "posexplode_outer(array_distinct(pieces)) AS (position, sentence)"
    )
    fields = {
        name: nullif(
            regexp_extract("sentence", LENIENT_SENTENCE_PATTERN, group), lit("")
        )
        for group, name in enumerate(
            ["week", "departure_zipcode", "arrival_zipcode", "offer"], 1
        )
    }
    return _parse_amount_and_vendor(sentences.withColumns(fields))


def _parse_amount_and_vendor(sentences: DataFrame) -> DataFrame:
    """Split the text after the verb into ``amount`` and ``vendor``, and add the normalized amount as ``cost``."""
    primary_split, fallback_split = (
        split("offer", delimiter, 2) for delimiter in (USUAL_LEAD, OTHER_LEAD)
    )
    parts = when(size(primary_split) == 2, primary_split).otherwise(fallback_split)
    amount = f"nullif(if(size(parts) = 2, trim(parts[0]), regexp_extract(offer, r'{COMPLETE_AMOUNT_PATTERN}')), '')"
    cost = f"'$' || nullif(regexp_extract(amount, r'{DOLLAR_AMOUNT_PATTERN}'), '')"
    return (
        sentences.select("*", expand_struct(struct(parts.alias("parts"))))
        .withColumns({"amount": expr(amount), "vendor": get("parts", 1)})
        .withColumns({"cost": expr(cost), "vendor": trim_to_null("vendor")})
    )


def _add_repair_status(sentences: DataFrame) -> DataFrame:
    repairs = f"""array_compact(array(
        if(respaced != trim(text), 'respaced', NULL),
        if(tidy != respaced, 'digits', NULL),
        if(size(pieces) > 1, 'split', NULL),
        if(amount IS NOT NULL AND sentence NOT RLIKE r'^{SENTENCE_PATTERN}', 'reworded', NULL),
        if(cost_per_ton IS NOT NULL AND cost != amount, 'currency_sign', NULL),
        if(full_name IS NOT NULL, 'vendor_completed', NULL)))"""
    status = """CASE WHEN cost_per_ton IS NOT NULL THEN 'recovered'
                     WHEN week IS NOT NULL THEN 'partial' ELSE 'unrelated' END"""
    typed = sentences.withColumns(
        {
            "quote_date": parse_iso_date("week"),
            "cost_per_ton": when(
                is_positive_dollars("cost"), parse_dollar_amount("cost")
            ),
            "vendor": coalesce("full_name", "vendor"),
        }
    )
    return typed.selectExpr(
        "text",
        "count AS copies",
        "coalesce(position, 0) + 1 AS sentence_no",
        f"{status} AS status",
        f"array_join({repairs}, ',') AS repairs",
        *QUOTE_COLUMNS,
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return the non-ASCII decimal digits and their ASCII equivalents, for use with ``F.translate``."""
    digits = [char for char in map(chr, range(128, 0x10000)) if char.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(char)) for char in digits)
