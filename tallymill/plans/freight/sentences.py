"""Parse quote sentences into five string columns and write them as CSV and JSON Lines.

``On 2024-03-04 the cost per ton from 04217 to 45475 is $51.06 at Pelmor Haulage`` yields the week,
both zip codes, the cost and the vendor, each exactly as written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    explode,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
)

from tallymill.functions.structs import expand_struct
from tallymill.storage.files import (
    EXACT_CSV,
    data_files,
    first_line,
    read_files,
    records_per_file,
    write_files,
)
from tallymill.storage.scratch import write_and_reload

# Matches a quote sentence anywhere in a line. The vendor extends to the end of the line.
SENTENCE_PATTERN = r"On (\S+) the cost per ton from (\d+) to (\d+) is (\S+) at (.*)"
FIELDS = ["week", "departure_zipcode", "arrival_zipcode", "cost", "vendor"]
FIELD_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)
OUTPUT_FORMATS = ("csv", "json")

_PATTERN_TOKENS = SENTENCE_PATTERN.split(" ")
_FIELD_TOKEN_INDEX = dict(
    zip(FIELDS, (i for i, token in enumerate(_PATTERN_TOKENS) if token.startswith("(")))
)


def parse_sentences(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the five fields from the first sentence of each line. All are null if the line does not match.

    Only the vendor can contain spaces, so one regex match and a split yield all fields, at half the cost
    of one match per field.
    """
    tokens = split(
        regexp_extract("text", f"(?s){SENTENCE_PATTERN}", 0), " ", len(_PATTERN_TOKENS)
    )
    return lines.select(*keep, expand_struct(struct(tokens.alias("words")))).selectExpr(
        *keep,
        *[f"get(words, {i}) AS {field}" for field, i in _FIELD_TOKEN_INDEX.items()],
    )


def extract_fields(lines: DataFrame) -> DataFrame:
    """Return five string fields per line, all empty if the line does not match."""
    return parse_sentences(lines).fillna("")


def get_output_path(output_dir: str, file_format: str) -> str:
    return f"{output_dir}/extracted.{file_format}"


def trim_csv_values(records: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces and tabs. The CSV writer's own trimming would also strip control characters."""
    return records.select(*(btrim(field, lit(" \t")).alias(field) for field in FIELDS))


def write_outputs(records: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``extracted.csv`` and ``extracted.json``, and return the records, which are computed once.

    JSON keeps every value as it is, so the CSV and the result are read from it and nothing else is
    stored. The CSV has no header and drops the values' outer spaces and tabs.
    """
    write_files(records, get_output_path(output_dir, "json"), "json")
    json_records = read_output(records.sparkSession, output_dir, "json")
    write_files(
        trim_csv_values(json_records),
        get_output_path(output_dir, "csv"),
        "csv",
        **EXACT_CSV,
    )
    return json_records


def describe_outputs(spark: SparkSession, output_dir: str) -> str:
    """Return a human-readable list of the output files, followed by a sample JSON record."""
    files = [
        path
        for file_format in OUTPUT_FORMATS
        for path in data_files(spark, get_output_path(output_dir, file_format))
    ]
    sample = first_line(spark, get_output_path(output_dir, "json"))
    return "\n".join([*files, f"Sample record: {sample or 'none'}"])


def read_output(spark: SparkSession, output_dir: str, file_format: str) -> DataFrame:
    # Raise maxStringLen, or the JSON reader returns nulls for records with a string over 20 million characters.
    path = get_output_path(output_dir, file_format)
    return read_files(
        spark, path, file_format, FIELD_SCHEMA, maxStringLen=str(2**31 - 1)
    )


def read_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the CSV and JSON outputs, tagging each row with its ``file_format``."""
    csv, json = (
        read_output(spark, output_dir, file_format).selectExpr(
            f"'{file_format}' AS file_format", "*"
        )
        for file_format in OUTPUT_FORMATS
    )
    return csv.unionByName(json)


def audit_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the records, empty records and data files in each of the two output directories.

    Per-file counts are written to the ``audit`` table.
    """
    csv, json = (
        records_per_file(read_output(spark, output_dir, file_format)).selectExpr(
            f"'{file_format}' AS file_format", "*"
        )
        for file_format in OUTPUT_FORMATS
    )
    file_counts = write_and_reload(csv.unionByName(json), f"{output_dir}/audit")
    # An output with no records has no per-file counts, so add a placeholder row for each format.
    formats = spark.range(1).select(
        explode(lit(list(OUTPUT_FORMATS))).alias("file_format")
    )
    return (
        file_counts.unionByName(formats, allowMissingColumns=True)
        .groupBy("file_format")
        .agg(
            expr("coalesce(sum(records), 0) AS records"),
            expr("coalesce(sum(empty_records), 0) AS empty_records"),
            expr("count(file_name) AS data_files"),
        )
    )
