"""Publish and export the order feed, validating each output by reading it back."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    current_date,
    current_timestamp,
    length,
)

from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.shop.feed import (
    ORDER_MONTH_COLUMNS,
    is_completed,
    total,
    with_order_month,
)
from tallyhouse.sources.files import (
    FileFormat,
    compact,
    get_file_stats,
    write_with_mode,
)
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.sinks import replace_table


def publish(feed: DataFrame, path: str) -> DataFrame:
    """Overwrite the production table, partitioned by year and month, and return a summary of each partition."""
    with_audit_columns = with_order_month(feed).withColumns(
        {"write_timestamp": current_timestamp(), "write_date": current_date()}
    )
    return (
        replace_table(with_audit_columns, path, ORDER_MONTH_COLUMNS, verify=True)
        .groupBy(*ORDER_MONTH_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            total(money("amount")).alias("amount_sum"),
            F.max("write_timestamp").alias("write_timestamp"),
        )
    )


def compute_control_totals(orders: DataFrame) -> DataFrame:
    """Return one row of control totals to detect lost rows, nulls, characters, or amount and timestamp precision."""
    string_columns = [
        name for name, data_type in orders.dtypes if data_type == "string"
    ]
    return orders.agg(
        count("*").alias("row_count"),
        sum(count("*") - count(name) for name in orders.columns).alias("null_values"),
        sum(sum_or_zero(length(name)) for name in string_columns).alias("text_chars"),
        total(money("amount")).alias("amount_sum"),
        F.max("received_at").alias("last_received"),
    )


def export(
    feed: DataFrame, output_dir: str, formats: Mapping[str, FileFormat]
) -> DataFrame:
    """Write one subdirectory per format, then read each back and return its control totals and size."""
    spark = feed.sparkSession

    def export_format(format_name: str) -> DataFrame:
        path = f"{output_dir}/{format_name}"
        formats[format_name].write(feed, path)
        size = get_file_stats(spark, path).select("size_bytes").scalar()
        return compute_control_totals(
            formats[format_name].read(spark, path, feed.schema)
        ).withColumn("size_bytes", size)

    return union_with_labels("target", run_concurrently(spark, formats, export_format))


def write_sequentially(
    spark: SparkSession, writes: Sequence[tuple[DataFrame, str]], path: str
) -> DataFrame:
    """Apply each ``(orders, mode)`` write to ``path`` in order, recording the outcome and row counts after each."""
    steps = []
    for step_no, (orders, mode) in enumerate(writes, start=1):
        outcome = write_with_mode(orders, path, mode)
        stored = spark.read.schema(orders.schema).parquet(path)
        steps.append(
            (
                step_no,
                mode,
                outcome,
                *stored.agg(count("*"), count_if(is_completed())).first(),
            )
        )
    schema = "step_no int, write_mode string, outcome string, row_count bigint, completed_rows bigint"
    return create_literal_table(spark, steps, schema)


def compact_orders(
    spark: SparkSession, source: str, target: str, max_files: int | None = None
) -> DataFrame:
    """Compact order files into a new directory, and report file counts and totals ``before`` and ``after``."""

    def compute_stats(orders: DataFrame, path: str) -> DataFrame:
        return orders.agg(
            get_file_stats(spark, path)
            .select("file_count")
            .scalar()
            .alias("file_count"),
            count("*").alias("row_count"),
            count_distinct("order_id").alias("distinct_orders"),
            total(money("amount")).alias("amount_sum"),
        )

    compacted = compact(spark, source, target, max_files)
    phases = {
        "before": compute_stats(spark.read.parquet(source), source),
        "after": compute_stats(compacted, target),
    }
    return union_with_labels("phase", phases)
