"""Trigger interval and micro-batch size configuration for streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval`` (e.g. ``5 minutes``) or, if unset, process available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the Parquet files under ``path`` as a stream. The path may be a glob."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(schema).options(
            maxFileAge="36500d", pathGlobFilter="*.parquet", **rate_limit
        )
        return reader.parquet(path)

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
