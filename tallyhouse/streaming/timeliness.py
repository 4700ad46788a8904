"""Validate each order's date against its received date, and report daily freshness metrics for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.daily_table import DailyTable
from tallyhouse.streaming.pace import TriggerConfig
from tallyhouse.streaming.screening import received_date, build_validation_writer

ACCEPTED = "timely_orders"
QUARANTINE = "misdated_orders"

_TIMELINESS_STATUSES = ("undated", "future", "accepted")


def get_freshness_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the table of freshness metrics per received date."""
    schema = (
        "received_date date, total_rows bigint, undated_rows bigint, future_rows bigint, accepted_rows bigint, "
        "future_pct double, late_rows bigint, max_delay_days int, latest_order_date date"
    )
    return DailyTable(spark, f"{output_dir}/daily_freshness", schema)


def with_timeliness(orders: DataFrame) -> DataFrame:
    """Add a ``timeliness`` status (undated, future or accepted) and, for accepted orders, ``delay_days``."""
    delay = datediff(received_date(), parse_date("order_date"))
    status = when(delay >= 0, "accepted").when(delay < 0, "future").otherwise("undated")
    return orders.withColumns(
        {"timeliness": status, "delay_days": when(delay >= 0, delay)}
    )


def _aggregate_daily_freshness(figures: DataFrame) -> DataFrame:
    return figures.groupBy("received_date").agg(
        *[
            F.sum(f"{prefix}_rows").alias(f"{prefix}_rows")
            for prefix in ("total", *_TIMELINESS_STATUSES)
        ],
        safe_divide(F.sum("future_rows") * 100, F.sum("total_rows")).alias(
            "future_pct"
        ),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_delay_days").alias("max_delay_days"),
        F.max("latest_order_date").alias("latest_order_date"),
    )


def start_timeliness(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Stream the order feed and quarantine orders that are undated or dated after their received date."""
    flagged_orders = with_timeliness(pace.read(spark, feed_dir, SCHEMAS["order_feed"]))
    timeliness = col("timeliness")
    metrics = [
        lit(1).alias("total_rows"),
        *[
            (timeliness == status).cast("int").alias(f"{status}_rows")
            for status in _TIMELINESS_STATUSES
        ],
        when(col("delay_days") > 0, 1).otherwise(0).alias("late_rows"),
        col("delay_days").alias("max_delay_days"),
        when(timeliness == "accepted", parse_date("order_date")).alias(
            "latest_order_date"
        ),
    ]
    paths = (f"{output_dir}/{ACCEPTED}", f"{output_dir}/{QUARANTINE}")
    table = get_freshness_table(spark, output_dir)
    writer = build_validation_writer(
        flagged_orders,
        timeliness == "accepted",
        *paths,
        table,
        metrics,
        _aggregate_daily_freshness,
    )
    return pace.start(writer, f"{output_dir}/_checkpoints/timeliness")
