"""Parse and validate typed quotes, the shared input of the price and network analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from tallymill.functions.dates import parse_iso_date
from tallymill.functions.numbers import parse_dollar_amount, is_positive_dollars
from tallymill.functions.text import trim_to_null
from tallymill.plans.freight.sentences import parse_sentences
from tallymill.storage.files import side_by_side
from tallymill.storage.scratch import materialize, write_and_reload

LANE_KEYS = ["departure_zipcode", "arrival_zipcode"]
QUOTE_COLUMNS = ["week", "quote_date", *LANE_KEYS, "cost_per_ton", "vendor"]


def parse_priced_quotes(lines: DataFrame) -> DataFrame:
    """Parse the lines with a positive dollar amount into typed quotes, keeping duplicates.

    ``quote_date`` is null unless ``week`` is a valid date, and ``vendor`` is null if it is blank.
    """
    return _cast_fields(
        parse_sentences(lines).filter(is_positive_dollars("cost"))
    ).select(QUOTE_COLUMNS)


def validate_quotes(lines: DataFrame) -> DataFrame:
    """Return every line with its raw ``text``, any fields that could be parsed, and a validation ``status``.

    The status is ``ok``, ``bad_cost`` or ``unmatched``.
    """
    status = (
        when(isnull("cost"), "unmatched")
        .when(is_positive_dollars("cost"), "ok")
        .otherwise("bad_cost")
    )
    with_status = parse_sentences(lines, keep=["text"]).withColumn("status", status)
    validated = with_status.withColumn("cost", expr("if(status = 'ok', cost, NULL)"))
    return _cast_fields(validated).select("text", "status", *QUOTE_COLUMNS)


def write_validated_quotes(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``quotes`` and ``quarantine`` tables and return the validation results read back from them."""
    validated = materialize(
        validate_quotes(lines).withColumn(
            "text", expr("if(status = 'ok', NULL, text)")
        ),
        "checked-lines",
    )
    accepted, rejected = side_by_side(
        lines.sparkSession,
        lambda: write_and_reload(
            validated.filter("status = 'ok'").select(QUOTE_COLUMNS),
            f"{output_dir}/quotes",
        ),
        lambda: write_and_reload(
            validated.filter("status != 'ok'"), f"{output_dir}/quarantine"
        ),
    )
    return accepted.selectExpr("'ok' AS status", "*").unionByName(rejected.drop("text"))


def _cast_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "quote_date": parse_iso_date("week"),
            "cost_per_ton": parse_dollar_amount("cost"),
            "vendor": trim_to_null("vendor"),
        }
    )
