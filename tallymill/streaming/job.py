"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_INTERVAL_SECONDS = 5


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to versioned tables under ``folder``.

    Each batch uses its batch ID as the table version and reads state only from earlier versions.
    Replays after a restart are therefore idempotent: they rewrite the same version.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the stream returned by :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def prepare(self, *input_dfs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds :meth:`apply_batch`."""

    def start(
        self, *input_dfs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process available input and stop."""
        writer = (
            self.prepare(*input_dfs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
        )
        return start_stream(writer, f"{self.folder}/checkpoint", interval)

    def catch_up(self, *input_dfs: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        await_all([self.start(*input_dfs)])
        return self.result()


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
