"""Read text files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.sources.tables import BATCH_BYTES
from tallymill.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read the lines of a file, directory or glob pattern, without line terminators."""
    return spark.read.text(path).toDF(column)


def stream_lines(
    spark: SparkSession, path: str, column: str = "line", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of files as they arrive in a directory."""
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        .text(path)
        .toDF(column)
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(file_name, line)``. File names under ``path`` must be unique."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_file_lines`, adding a 1-based ``line_no`` within each file.

    Large files are read in blocks by multiple tasks. A first pass counts the lines in each block to
    compute its line number offset, so no task has to hold a whole file.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (cumulative_line_count - col("last_position")).alias("shift"),
        )
    )
    return lines_df.join(
        materialize(block_offsets_df, "blocks"), ["file_name", "block"]
    ).selectExpr("file_name", "position + shift AS line_no", "line")
