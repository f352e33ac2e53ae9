"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallymill.storage.folders import ManagedFolders


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on a single machine gets a temporary folder if the setting is missing. On a cluster
    that is an error, since the other machines could not read such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back."""
    df.write.parquet(path, mode="overwrite")
    return _read_back(df, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table so a plan can reuse it without recomputing it.

    Spark has accurate size statistics for a written table, so it only broadcasts it if it is small.
    The table is deleted when the application exits.
    """
    return ScratchTable(df.sparkSession, label).save(df)


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr("count(*) AS rows")), label
    )
    return materialized_df, observation.get["rows"]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """Temporary table for intermediate results. Each save truncates lineage and deletes the previous data."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._written = ManagedFolders(spark, temporary=True)

    def save(self, df: DataFrame) -> DataFrame:
        path = new_scratch_path(self._spark, self._label)
        self._written.write(df, path)
        self._written.remove_all_but({path})
        return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
