"""Parse a stream of freight text lines and append the records to CSV and JSON Lines sinks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.freight.sentences import (
    trim_csv_values,
    extract_fields,
    get_output_path,
)
from tallymill.storage.files import EXACT_CSV
from tallymill.streaming.job import start_stream


def append_records(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one streaming query per output format.

    Spark's file sink logs each committed file in ``_spark_metadata``. Spark readers use that log,
    so they see each record exactly once, even after an interrupted batch.
    """
    records_df = extract_fields(lines_df)
    writers = {
        "csv": trim_csv_values(records_df).writeStream.options(**EXACT_CSV),
        "json": records_df.writeStream,
    }
    return [
        start_stream(
            writer.format(file_format).option(
                "path", get_output_path(folder, file_format)
            ),
            f"{folder}/checkpoint-{file_format}",
            interval,
        )
        for file_format, writer in writers.items()
    ]
