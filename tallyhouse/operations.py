"""Commands that run the warehouse, shop and streaming pipelines against storage directories."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.quality import suite
from tallyhouse.quality.grades import PASS
from tallyhouse.quality.publication import publish_if_valid
from tallyhouse.quality.rules import rules_from_config
from tallyhouse.shop import exports, retention
from tallyhouse.shop.layers import load_delivery
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming import daily_revenue, quality_monitor, raw_ingest, timeliness
from tallyhouse.streaming.pace import TriggerConfig, await_all
from tallyhouse.warehouse import audits, health, raw, runner
from tallyhouse.warehouse.model import (
    ENTITIES,
    LAYER_TABLES,
    Settings,
    get_publication_rules,
)
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.update import update_warehouse


class Unsuccessful(Exception):
    """Raised when a command completes but its ``report`` contains failures."""

    def __init__(self, report: DataFrame):
        super().__init__("See the report.")
        self.report = report


def _require_success(report: DataFrame, success_condition: Column) -> DataFrame:
    if not report.filter(~success_condition).isEmpty():
        raise Unsuccessful(report)
    return report


def _known(entities: Sequence[str]) -> Sequence[str]:
    if unknown := set(entities) - set(ENTITIES):
        raise ValueError(f"Unknown entities: {', '.join(sorted(unknown))}.")
    return entities


def run(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    landing_dir: str | None = None,
    layers: Sequence[str] = tuple(LAYER_TABLES),
    table: str | None = None,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build all warehouse layers, selected layers or a single table, stopping at the first layer that fails."""
    report = runner.run_layers(
        Warehouse(spark, warehouse_dir), landing_dir, layers, table, as_of, settings
    ).report
    return _require_success(report, col("status") == runner.SUCCESS)


def update(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    landing_dir: str,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest new landing dates, rewrite the affected months of the daily marts, and report each date's status."""
    return update_warehouse(
        Warehouse(spark, warehouse_dir), landing_dir, as_of, settings
    )


def ingest(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    landing_dir: str,
    entities: Sequence[str] = ENTITIES,
    full: bool = False,
) -> DataFrame:
    """Load new landing dates into the raw layer, or fully refresh the selected raw tables if ``full`` is set."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_fn = raw.refresh if full else raw.ingest_new_dates
    results = run_concurrently(
        spark, _known(entities), lambda entity: load_fn(warehouse, landing_dir, entity)
    )
    rows = [
        (entity, len(result.dates), result.rows) for entity, result in results.items()
    ]
    return create_literal_table(
        spark, rows, "entity string, dates_loaded bigint, rows_added bigint"
    )


def reload(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    landing_dir: str,
    start: date,
    end: date,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replace a range of landing dates in the raw layer, then rebuild staging and the marts."""
    report = runner.backfill_range(
        Warehouse(spark, warehouse_dir), landing_dir, start, end, as_of, settings
    ).report
    return _require_success(report, col("status") == runner.SUCCESS)


def audit(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run all health checks on an existing warehouse, and fail if any check fails."""
    return _require_success(
        health.build_health_report(Warehouse(spark, warehouse_dir), as_of, settings),
        col("passed"),
    )


def lineage(spark: SparkSession, warehouse_dir: str, *, landing_dir: str) -> DataFrame:
    """Reconcile the landing files with the raw layer by date, and fail on a mismatch or missing lineage."""
    report = audits.build_lineage_report(Warehouse(spark, warehouse_dir), landing_dir)
    return _require_success(
        report, (col("status") != "mismatch") & (col("missing_lineage") == 0)
    )


def validate(
    spark: SparkSession,
    table_dir: str,
    *,
    rules: Sequence[Mapping],
    history_dir: str | None = None,
) -> DataFrame:
    """Validate a Parquet table against data quality rules, and fail if any rule fails."""
    report = suite.validate(spark.read.parquet(table_dir), rules_from_config(rules))
    if history_dir:
        suite.append_to_history(report, history_dir)
    return _require_success(report, col("status") == PASS)


def publish(
    spark: SparkSession,
    candidate_dir: str,
    *,
    target_dir: str,
    rules: Sequence[Mapping] | None = None,
) -> DataFrame:
    """Publish candidate tables if all rules (default: the warehouse's) pass; otherwise fail with the failed rules."""
    report = publish_if_valid(
        spark, candidate_dir, rules or get_publication_rules(), target_dir
    )
    if not (failed_rules := report.filter(col("status") != PASS)).isEmpty():
        raise Unsuccessful(failed_rules)
    return report


def load_orders(
    spark: SparkSession,
    delivery_dir: str,
    *,
    bronze_dir: str,
    database: str,
    buckets: int | None = None,
) -> DataFrame:
    """Append an order feed delivery to bronze, and merge its new orders into silver."""
    delivery_df = spark.read.schema(SCHEMAS["order_feed"]).parquet(delivery_dir)
    return load_delivery(
        delivery_df, bronze_dir, Database.open(spark, database), buckets
    )


def expire_orders(
    spark: SparkSession,
    bronze_dir: str,
    *,
    database: str,
    gold_dir: str,
    as_of: date,
    bronze_days: int = retention.BRONZE_RETENTION_DAYS,
    silver_months: int = retention.SILVER_RETENTION_MONTHS,
) -> DataFrame:
    """Expire old orders from bronze and silver after aggregating their revenue into gold."""
    db = Database.open(spark, database)
    return retention.expire_orders(
        db, bronze_dir, gold_dir, as_of, bronze_days, silver_months
    )


def compact_orders(
    spark: SparkSession,
    table_dir: str,
    *,
    output_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Compact small order files into a few large files in a new directory."""
    return exports.compact_orders(spark, table_dir, output_dir, max_files)


def follow_landing(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    landing_dir: str,
    entities: Sequence[str] = ENTITIES,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream landing files into the raw layer until caught up, or indefinitely if ``interval`` is set."""
    warehouse = Warehouse(spark, warehouse_dir)
    trigger = TriggerConfig(interval, files_per_batch)
    await_all(
        [
            raw_ingest.start_raw_ingest(warehouse, landing_dir, entity, trigger)
            for entity in _known(entities)
        ]
    )


def follow_revenue(
    spark: SparkSession,
    feed_dir: str,
    *,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    many_copies: bool = False,
) -> DataFrame:
    """Aggregate order stream revenue by day and country until caught up, or indefinitely if ``interval`` is set."""
    trigger = TriggerConfig(interval, files_per_batch)
    start_query = daily_revenue.start_daily_revenue
    await_all(
        [
            start_query(
                spark,
                feed_dir,
                output_dir,
                trigger,
                state_partitions,
                many_copies=many_copies,
            )
        ]
    )
    return daily_revenue.get_revenue_table(spark, output_dir).read()


def follow_quality(
    spark: SparkSession,
    feed_dir: str,
    *,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run data quality checks on the order stream until caught up, or indefinitely if ``interval`` is set.

    An order is future-dated if its date is after ``as_of``, which defaults to the order's arrival date.
    """
    trigger = TriggerConfig(interval, files_per_batch)
    await_all(
        [
            quality_monitor.start_quality_monitor(
                spark, feed_dir, output_dir, trigger, as_of
            )
        ]
    )
    return quality_monitor.get_score_table(spark, output_dir).read()


def monitor_timeliness(
    spark: SparkSession,
    feed_dir: str,
    *,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the timeliness of the order stream until caught up, or indefinitely if ``interval`` is set."""
    await_all(
        [
            timeliness.start_timeliness(
                spark, feed_dir, output_dir, TriggerConfig(interval, files_per_batch)
            )
        ]
    )
    return timeliness.get_freshness_table(spark, output_dir).read()
