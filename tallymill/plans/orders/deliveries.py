"""Ingestion of order CSV files: permissive parsing, and strict validation with a quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.sources.delimited import parse_exact_width, parse_records
from tallymill.sources.tables import SCHEMAS
from tallymill.storage.files import side_by_side
from tallymill.storage.scratch import materialize, write_and_reload

ORDER_SCHEMA = SCHEMAS["customer_orders"]
ORDER_COLUMNS = ["cust_id", "item_id", "amount_spent"]
LINE_POSITION_COLUMNS = ["file_name", "line_no"]

# A plain decimal number, or NaN.
AMOUNT_PATTERN = r"^([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\z"


def parse_orders(
    lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse headerless CSV lines into typed orders. Malformed fields become null and their rows are kept."""
    return parse_records(lines, ORDER_SCHEMA, passthrough_columns)


def validate_orders(numbered_lines: DataFrame) -> DataFrame:
    """Set each line's status to ``ok``, ``field_count`` or ``bad_amount``; order columns are null unless ``ok``."""
    status_expr = f"""CASE WHEN NOT width_ok THEN 'field_count'
                      WHEN amount_spent NOT RLIKE r'{AMOUNT_PATTERN}' THEN 'bad_amount'
                      ELSE 'ok' END AS status"""
    return (
        parse_exact_width(
            numbered_lines, ORDER_COLUMNS, keep=[*LINE_POSITION_COLUMNS, "line"]
        )
        .selectExpr("*", status_expr)
        .selectExpr(
            *LINE_POSITION_COLUMNS,
            "line",
            "status",
            "if(status = 'ok', cust_id, NULL) AS cust_id",
            "if(status = 'ok', item_id, NULL) AS item_id",
            "if(status = 'ok', try_cast(amount_spent AS float), NULL) AS amount_spent",
        )
    )


def write_validated_orders(numbered_lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``orders`` and ``quarantine`` tables and return the validation results read back from them."""
    validated = validate_orders(numbered_lines).withColumn(
        "line", expr("if(status = 'ok', NULL, line)")
    )
    materialized = materialize(validated, "checked-lines")
    accepted, rejected = side_by_side(
        materialized.sparkSession,
        lambda: write_and_reload(
            materialized.filter("status = 'ok'").drop("line", "status"),
            f"{output_dir}/orders",
        ),
        lambda: write_and_reload(
            materialized.filter("status != 'ok'").drop(*ORDER_COLUMNS),
            f"{output_dir}/quarantine",
        ),
    )
    accepted_with_status = accepted.selectExpr(
        *LINE_POSITION_COLUMNS, "'ok' AS status", *ORDER_COLUMNS
    )
    return accepted_with_status.unionByName(
        rejected.drop("line"), allowMissingColumns=True
    )
