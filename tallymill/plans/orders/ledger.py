"""Persisted spend statistics, updated incrementally from incoming order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallymill.plans.orders.deliveries import parse_orders
from tallymill.storage.scratch import materialize, materialize_and_count
from tallymill.storage.versioned import VersionedTable

TOTALS_SCHEMA = "cust_id string, order_rows bigint, amounts bigint, total_spent double, max_spent float"


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Compute per-customer aggregates that, unlike a mean, can be merged incrementally."""
    return orders.groupBy("cust_id").agg(
        expr("count(*) AS order_rows"),
        expr("count(amount_spent) AS amounts"),
        expr("sum(amount_spent) AS total_spent"),
        expr("max(amount_spent) AS max_spent"),
    )


def compute_stats_from_totals(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "cust_id",
        "order_rows",
        "total_spent",
        "max_spent",
        "try_divide(total_spent, amounts) AS avg_spent",
    )


class SpendLedger:
    """Stores customer totals and tracks the files already processed into them.

    A merge writes its file names first and the totals last, under the same version. File names are
    only read up to the latest version of the totals, so merges are atomic and idempotent: an
    interrupted merge has no effect and a completed one is never reapplied. Each file must be
    delivered in full.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = VersionedTable(
            spark, f"{path}/totals", TOTALS_SCHEMA, ["cust_id"]
        )
        self._files = VersionedTable(spark, f"{path}/files", "file_name string")

    def exists(self) -> bool:
        return self._totals.has_versions()

    def create(self, orders: DataFrame) -> None:
        """Initialize the totals from the order archive, which later merges do not reread."""
        if self.exists():
            raise ValueError("The ledger exists already.")
        self._totals.replace(compute_customer_totals(orders), version=0)

    def merge(self, incoming_lines: DataFrame) -> int:
        """Merge ``(file_name, line)`` rows from unprocessed files and return the number of new files."""
        version = self._totals.next_version()
        file_names = incoming_lines.select("file_name").distinct()
        new_files, new_file_count = materialize_and_count(
            file_names.join(self._files.read(before=version), "file_name", "left_anti"),
            "new-files",
        )
        if new_file_count == 0:
            return 0

        new_orders = parse_orders(
            incoming_lines.join(new_files, "file_name", "left_semi")
        )
        batch_totals = materialize(compute_customer_totals(new_orders), "added-totals")
        updated_totals = (
            batch_totals.unionByName(
                self._totals.read_matching(batch_totals.select("cust_id"))
            )
            .groupBy("cust_id")
            .agg(
                *[
                    expr(f"sum({name}) AS {name}")
                    for name in ("order_rows", "amounts", "total_spent")
                ],
                expr("max(max_spent) AS max_spent"),
            )
        )
        self._files.write(new_files, version)
        self._totals.write(updated_totals, version)
        return new_file_count

    def read(self) -> DataFrame:
        """Return each customer's order count and total, maximum and mean amount."""
        return compute_stats_from_totals(self._totals.read())
