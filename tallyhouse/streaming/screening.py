"""Route streaming orders to accepted and quarantine outputs, and maintain metrics per received date.

Orders are partitioned by batch ID, so writes are idempotent: a micro-batch replayed after a restart overwrites its
own earlier output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.sinks import replace_table
from tallyhouse.streaming.daily_table import DailyTable, make_aggregate_merge


def received_date() -> Column:
    return col("received_at").cast("date")


def build_validation_writer(
    orders: DataFrame,
    is_valid: Column,
    accepted_path: str,
    quarantine_path: str,
    metrics_table: DailyTable,
    metrics: list[Column],
    aggregate_daily: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a stream writer that splits orders on ``is_valid`` and updates the daily metrics table.

    ``metrics`` are per-order expressions. ``aggregate_daily`` aggregates by ``received_date`` and must accept both
    per-order metric rows and rows of ``metrics_table``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(batch_df.filter(is_valid), f"{accepted_path}/batch_id={batch_id}")
        replace_table(
            batch_df.filter(~is_valid), f"{quarantine_path}/batch_id={batch_id}"
        )
        daily_metrics = aggregate_daily(
            batch_df.select(received_date().alias("received_date"), *metrics)
        )
        metrics_table.update(
            daily_metrics, batch_id, make_aggregate_merge(aggregate_daily)
        )

    metrics_table.create()
    return orders.writeStream.foreachBatch(write_batch)
