"""Loaders for the session channel and timestamp tables, from Parquet or a database."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.database import Database, read_database_table
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import materialize

CHANNEL_TABLE = "user_session_channel"
TIMESTAMP_TABLE = "session_timestamp"
DATABASE_SCHEMA = "raw_data"


class SessionTables(NamedTuple):
    channels: DataFrame
    timestamps: DataFrame

    def copied(self) -> "SessionTables":
        """Materialize both tables to shared storage so that a source database is read only once."""
        return SessionTables(
            materialize(self.channels, "channels"),
            materialize(self.timestamps, "timestamps"),
        )


def from_folder(spark: SparkSession, data_dir: str) -> SessionTables:
    return SessionTables(
        read_table(spark, data_dir, CHANNEL_TABLE),
        read_table(spark, data_dir, TIMESTAMP_TABLE),
    )


def load_from_database(
    spark: SparkSession,
    database: Database,
    schema: str = DATABASE_SCHEMA,
    channel_table: str = CHANNEL_TABLE,
    timestamp_table: str = TIMESTAMP_TABLE,
) -> SessionTables:
    """Load both tables from a database schema. Each uses a secondary partition column to split nulls and hot keys."""
    return SessionTables(
        read_database_table(
            spark,
            database,
            f"{schema}.{channel_table}",
            split_on=["sessionid", "userid"],
        ),
        read_database_table(
            spark, database, f"{schema}.{timestamp_table}", split_on=["ts", "sessionid"]
        ),
    )


def load(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> SessionTables:
    """Load both tables from ``database`` if provided, otherwise from ``data_dir``."""
    return (
        load_from_database(spark, database)
        if database
        else from_folder(spark, data_dir)
    )


def load_snapshot(
    spark: SparkSession, data_dir: str | None, database: Database | None = None
) -> SessionTables:
    """Like :func:`load`, but materialize database tables so that repeated reads return the same rows."""
    return (
        load_from_database(spark, database).copied()
        if database
        else from_folder(spark, data_dir)
    )
