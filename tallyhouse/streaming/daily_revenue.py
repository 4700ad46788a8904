"""Incrementally aggregate completed-order revenue by day and country from the order feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import settings
from tallyhouse.shop.feed import is_completed, total, cast_feed_types
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.daily_table import DailyTable, make_upsert_merge
from tallyhouse.streaming.pace import TriggerConfig

# Rows that match on these columns are duplicate deliveries of the same order.
ORDER_DEDUP_KEYS = ("order_id", "order_date", "country", "amount")

# The deduplication state holds every order seen, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_revenue_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the stream's daily revenue table under ``output_dir``."""
    schema = "order_date date, country string, orders bigint, revenue decimal(28,2)"
    return DailyTable(spark, f"{output_dir}/daily_revenue", schema)


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    def deduplicate_each_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_each_batch, df.schema)


def aggregate_daily_revenue(feed: DataFrame, *, many_copies: bool = False) -> DataFrame:
    """Deduplicate completed orders and aggregate count and revenue by day and country, in streaming or batch mode.

    There is no watermark: an order may be redelivered months later, and late data must not be dropped.
    In streaming mode, all duplicates of a row are shuffled to one task. For a heavily duplicated feed, ``many_copies``
    reduces this skew by deduplicating locally before the shuffle, at the cost of a pass through Python.
    """
    orders = (
        cast_feed_types(feed)
        .filter(is_completed())
        .select(*ORDER_DEDUP_KEYS)
        .dropna(subset=["order_id", "order_date"])
    )
    grouped = (
        (_deduplicate_arrow_batches(orders) if many_copies else orders)
        .distinct()
        .groupBy("order_date", "country")
    )
    return grouped.agg(count("*").alias("orders"), total().alias("revenue"))


def start_daily_revenue(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    state_partitions: int | None = None,
    *,
    many_copies: bool = False,
) -> StreamingQuery:
    """Stream the order feed and upsert each micro-batch into the revenue table, rewriting only the affected months.

    The number of state partitions cannot change after the first start. Every micro-batch commits every state
    partition, so the default is one per core.
    """
    table = get_revenue_table(spark, output_dir)
    merge = make_upsert_merge("order_date", "country")
    table.create()
    totals = aggregate_daily_revenue(
        pace.read(spark, feed_dir, SCHEMAS["order_feed"]), many_copies=many_copies
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.update(batch_df, batch_id, merge)
    )
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    # A streaming query copies the session configuration when it starts.
    with settings(
        spark,
        {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return pace.start(writer, f"{output_dir}/_checkpoints/daily_revenue")
