"""Argument parsing, SparkSession setup and output helpers shared by all jobs."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.database import Database
from tallymill.storage.files import EXACT_CSV, write_files

PREVIEW_ROWS = 20
PREVIEW_COLUMN_WIDTH = 60


def create_job_parser(description: str) -> ArgumentParser:
    return ArgumentParser(
        description=description, formatter_class=RawDescriptionHelpFormatter
    )


def add_result_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder that gets the result as a subfolder; without it, a preview is printed",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format of the result",
    )


def start_session(name: str) -> SparkSession:
    """Get or create a SparkSession with the web UI disabled. The launcher sets the master, memory and shared directory."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    return (
        SparkSession.builder.appName(f"tallymill {name}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def write_or_show_result(result_df: DataFrame, name: str, args: Namespace) -> None:
    """Overwrite the ``name`` subdirectory of ``--output`` with the result, or show a preview if it is not set."""
    if args.output is None:
        result_df.show(PREVIEW_ROWS, truncate=PREVIEW_COLUMN_WIDTH)
    else:
        options = {} if args.format == "parquet" else {"header": "true", **EXACT_CSV}
        write_files(result_df, f"{args.output}/{name}", args.format, **options)


def read_connection_config(path: str) -> Database:
    """Read database connection settings from a ``key=value`` file, which keeps secrets off the command line.

    ``url`` and ``driver`` are required, and ``connections`` limits read parallelism. All other
    keys, such as ``user`` and ``password``, are passed through as connection properties.
    """
    settings = {}
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.strip() and not line.lstrip().startswith("#"):
            key, _, value = line.partition("=")
            settings[key.strip()] = value.strip()
    missing_keys = [key for key in ("url", "driver") if key not in settings]
    if missing_keys:
        raise ValueError(f"{path} does not set {' and '.join(missing_keys)}.")
    url = settings.pop("url")
    driver = settings.pop("driver")
    max_connections = int(settings.pop("connections", Database.connections))
    return Database(url, driver, settings, max_connections)
