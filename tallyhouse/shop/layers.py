"""Medallion layers for the order feed: bronze (raw rows), silver (deduplicated orders) and gold (daily revenue)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import money
from tallyhouse.operators.duplicates import deduplicate_by_key
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.folders import Folder, parse_valid_dates
from tallyhouse.sources.sinks import (
    append_table,
    cluster_for_write,
    empty_dates,
    overwrite_dates,
    replace_table,
    list_partition_dates,
)

SILVER_TABLE = "silver_orders"
SILVER_COLUMNS = (
    "order_id",
    "record_id",
    "customer_id",
    "product_id",
    "order_date",
    "country",
    "quantity",
    "amount",
    "status",
)
# Each batch adds up to this many files per date partition. Use about one bucket per 128 MB of daily orders.
SILVER_BUCKETS = 4

_EXPIRY_MARKER_DIR = "_expired_before"


def append_to_bronze(batch: DataFrame, path: str) -> None:
    """Append all rows to bronze, partitioned by order date. The raw date is preserved in ``order_date_text``."""
    parsed = batch.withColumns(
        {"order_date_text": col("order_date"), "order_date": parse_date("order_date")}
    )
    append_table(parsed, path, ["order_date"])


def merge_into_silver(
    batch: DataFrame, database: Database, buckets: int | None = None
) -> DataFrame:
    """Insert the earliest received row of each new order into silver, and return the silver table.

    The merge is insert-only and detects new orders against the table's own files, so a replay or a restart
    after a partial write creates no duplicates. A new table uses ``buckets`` per day (default ``SILVER_BUCKETS``).
    An existing table keeps its bucket count, and requesting a different one raises ``ValueError``.
    """
    valid_rows = batch.filter(col("order_id").isNotNull()).withColumn(
        "order_date", parse_date("order_date")
    )
    orders = deduplicate_by_key(
        valid_rows, "order_id", ["received_at", "record_id"]
    ).select(*SILVER_COLUMNS)

    def append(df: DataFrame, num_buckets: int) -> None:
        database.write_bucketed(
            SILVER_TABLE, df, "customer_id", num_buckets, ["order_date"], "append"
        )

    if database.has(SILVER_TABLE):
        database.recover_partitions(SILVER_TABLE)
    else:
        append(orders.limit(0), buckets or SILVER_BUCKETS)
    if buckets not in (None, existing_buckets := database.buckets_of(SILVER_TABLE)):
        raise ValueError(
            f"The silver table has {existing_buckets} buckets, not {buckets}."
        )
    append(
        orders.join(read_silver(database).select("order_id"), "order_id", "anti"),
        existing_buckets,
    )
    return read_silver(database)


def read_silver(database: Database) -> DataFrame:
    return database.read_unbucketed(SILVER_TABLE).select(*SILVER_COLUMNS)


def load_delivery(
    batch: DataFrame, bronze_path: str, database: Database, buckets: int | None = None
) -> DataFrame:
    """Ingest one batch of the feed into bronze and silver, and return the silver table."""
    append_to_bronze(batch, bronze_path)
    return merge_into_silver(batch, database, buckets)


def rebuild_gold(database: Database, path: str) -> DataFrame:
    """Recompute daily revenue per customer from silver, across all statuses, and return the gold table.

    Gold partitions before silver's retention cutoff are preserved, even if late orders have arrived for those dates.
    """
    silver = read_silver(database)
    gold_dir = Folder(database.spark, path)
    revenue = silver.groupBy("customer_id", "order_date").agg(
        F.sum(money("amount")).alias("revenue")
    )
    cutoff_date = get_retention_cutoff(database.folder(SILVER_TABLE))
    if cutoff_date is None:
        return replace_table(revenue, path, ["order_date"])
    unexpired_revenue = revenue.filter(
        coalesce(col("order_date") >= cutoff_date, lit(True))
    )
    overwrite_dates(
        cluster_for_write(unexpired_revenue, ["order_date"]), gold_dir, "order_date"
    )
    return (
        database.spark.read.schema(revenue.schema).parquet(path).select(revenue.columns)
    )


def get_retention_cutoff(layer: Folder) -> date | None:
    """Return the date before which the layer's orders were expired, or ``None`` if expiry has never run."""
    return max(parse_valid_dates(layer.child(_EXPIRY_MARKER_DIR).names()), default=None)


def expire_before(layer: Folder, cutoff_date: date) -> None:
    """Empty the partitions before ``cutoff_date``. No other rows are read or written, and null dates are retained.

    The expiry marker is written first, so gold is never rebuilt from a partially expired partition.
    """
    layer.child(_EXPIRY_MARKER_DIR).write_note(str(cutoff_date), "")
    empty_dates(
        layer,
        "order_date",
        [day for day in list_partition_dates(layer, "order_date") if day < cutoff_date],
    )
