"""Validate incoming orders, quarantine invalid ones and compute daily data quality scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.periods import SHOP_AS_OF
from tallyhouse.quality.grades import with_score
from tallyhouse.quality.orders import with_quality_flags
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.daily_table import DailyTable
from tallyhouse.streaming.pace import TriggerConfig
from tallyhouse.streaming.screening import received_date, build_validation_writer

ACCEPTED = "accepted_orders"
QUARANTINE = "quarantined_orders"
ALERT_SCORE_THRESHOLD = 95

_COUNT_COLUMNS = ("total_rows", "passed_rows", "failed_rows")


def get_score_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the table of row counts, quality score, grade and alert flag per received date."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = (
        f"received_date date, {count_fields}, score double, grade string, alert boolean"
    )
    return DailyTable(spark, f"{output_dir}/daily_scores", schema)


def _aggregate_daily_scores(counts: DataFrame) -> DataFrame:
    daily_counts = counts.groupBy("received_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return with_score(daily_counts).withColumn(
        "alert", col("score") < ALERT_SCORE_THRESHOLD
    )


def start_quality_monitor(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    as_of: date | None = SHOP_AS_OF,
) -> StreamingQuery:
    """Stream and validate the order feed. Orders dated after ``as_of`` (or their received date, if None) fail."""
    flagged_orders = with_quality_flags(
        pace.read(spark, feed_dir, SCHEMAS["order_feed"]), as_of or received_date()
    )
    is_valid = col("is_quality_pass")
    counts = [
        flag.cast("bigint").alias(name)
        for flag, name in zip(
            (lit(1), is_valid, ~is_valid), _COUNT_COLUMNS, strict=True
        )
    ]
    paths = f"{output_dir}/{ACCEPTED}", f"{output_dir}/{QUARANTINE}"
    writer = build_validation_writer(
        flagged_orders,
        is_valid,
        *paths,
        get_score_table(spark, output_dir),
        counts,
        _aggregate_daily_scores,
    )
    return pace.start(writer, f"{output_dir}/_checkpoints/quality_monitor")
