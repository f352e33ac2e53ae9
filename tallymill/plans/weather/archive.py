"""A versioned archive of weather readings, updated by upserts from delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymill.plans.weather.deliveries import READING_SCHEMA, parse_readings
from tallymill.storage.scratch import materialize
from tallymill.storage.versioned import VersionedTable

READING_KEYS = ["stationid", "obs_date", "measure_type"]


class WeatherArchive:
    """A table with one reading per station, date and measure type.

    Each delivered reading stores its source ``(file_name, line_no)`` and is overwritten only by a
    reading from a later position, so merges are idempotent and order-independent. A merge writes
    only the changed readings and commits atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{READING_SCHEMA}, file_name string, line_no bigint"
        self._table = VersionedTable(spark, path, schema, READING_KEYS)

    def exists(self) -> bool:
        return self._table.has_versions()

    def create(self, readings: DataFrame) -> None:
        """Initialize the archive from historical readings, keeping the lowest temperature per key."""
        if self.exists():
            raise ValueError("The archive exists already.")
        deduplicated = (
            _drop_incomplete_readings(readings)
            .groupBy(READING_KEYS)
            .agg(F.min("temperature").alias("temperature"))
        )
        initial_readings = deduplicated.selectExpr(
            "*", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
        )
        self._table.replace(initial_readings, version=0)

    def merge(self, numbered_lines: DataFrame) -> None:
        """Upsert readings parsed from ``(file_name, line_no, line)`` rows."""
        latest = (
            _drop_incomplete_readings(
                parse_readings(numbered_lines, keep=["file_name", "line_no"])
            )
            .groupBy(READING_KEYS)
            .agg(expr("max(struct(file_name, line_no, temperature)) AS line"))
            .select(*READING_KEYS, "line.temperature", "line.file_name", "line.line_no")
        )
        if not self._table.read().filter("file_name IS NOT NULL").isEmpty():
            latest = self._without_outdated(materialize(latest, "delivered-readings"))
        self._table.write(latest, self._table.next_version())

    def _without_outdated(self, incoming: DataFrame) -> DataFrame:
        existing = self._table.read_matching(incoming.select(READING_KEYS)).filter(
            "file_name IS NOT NULL"
        )
        return (
            incoming.join(
                existing.selectExpr(
                    *READING_KEYS, "struct(file_name, line_no) AS known_position"
                ),
                READING_KEYS,
                "left",
            )
            .filter(
                "known_position IS NULL OR known_position < struct(file_name, line_no)"
            )
            .drop("known_position")
        )

    def read(self) -> DataFrame:
        """Return the current readings with their ``origin``: ``archive`` or ``delivery``."""
        origin = "if(file_name IS NULL, 'archive', 'delivery') AS origin"
        return self._table.read().selectExpr(*READING_KEYS, "temperature", origin)


def _drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    # Avoid dropna, which would also drop NaN readings.
    return readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*READING_KEYS, "temperature"])
    )
