"""Jobs that build or audit individual warehouse tables. See ``runner`` for building entire layers."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.jdbc import open_database
from tallyhouse.warehouse import audits, marts, reporting
from tallyhouse.warehouse.inputs import (
    make_raw_reader,
    open_staging,
    get_target_warehouse,
)
from tallyhouse.warehouse.model import ENTITIES, PROD, Settings
from tallyhouse.warehouse.staging import (
    derive_on_demand,
    count_rows_by_outcome,
    rebuild_on_demand,
)
from tallyhouse.warehouse.store import Staging, Warehouse

_PROPOSED_SETTINGS = Settings(
    statuses=("completed", "pending", "cancelled"), default_discount=0
)


def _build_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings = Settings(),
) -> Staging:
    return rebuild_on_demand(
        get_target_warehouse(spark, output_dir),
        make_raw_reader(spark, data_dir),
        settings=settings,
    )


def _build_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    mart: str,
    as_of: date = WAREHOUSE_AS_OF,
) -> DataFrame:
    target = get_target_warehouse(spark, output_dir)
    return marts.rebuild(target, open_staging(spark, data_dir, target), [mart], as_of)[
        mart
    ]


def _open_marts(data_dir: str, staging: Staging, *names: str) -> list[DataFrame]:
    """Read the named marts from the warehouse, or build them in a scratch directory if there is no prod layer."""
    warehouse = Warehouse(staging.spark, data_dir)
    if warehouse.folder(PROD).exists():
        return [warehouse.read(PROD, name) for name in names]
    return list(
        marts.rebuild(
            get_target_warehouse(staging.spark), staging, names, WAREHOUSE_AS_OF
        ).values()
    )


def stage_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild staging customers: validate, deduplicate by ID and by email, normalize names and fill in defaults."""
    return _build_staging(spark, data_dir, output_dir).customers


def stage_products(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild staging products, keeping one valid row per product from the earliest product list that contains it."""
    return _build_staging(spark, data_dir, output_dir).products


def stage_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild staging customers and then orders, keeping one valid row per order that has a staged customer."""
    return _build_staging(spark, data_dir, output_dir, settings).orders


def stage_order_items(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild staging order items after their parent tables, keeping one valid row per line item, with its total."""
    return _build_staging(spark, data_dir, output_dir, settings).order_items


def stage_rejection_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild all staging tables and count the raw rows that were staged or rejected, by rejection reason."""
    read_raw = make_raw_reader(spark, data_dir)
    staging = _build_staging(spark, data_dir, output_dir, settings)
    counts = run_concurrently(
        spark,
        ENTITIES,
        lambda entity: count_rows_by_outcome(
            entity, read_raw(entity), staging.table(entity), settings
        ),
    )
    return union_with_labels("entity", counts)


def compare_staging_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    proposed: Settings = _PROPOSED_SETTINGS,
    current: Settings = Settings(),
) -> DataFrame:
    """Dry-run the proposed staging settings and list the orders they would change."""
    read_raw = make_raw_reader(spark, data_dir)
    baseline = derive_on_demand(spark, read_raw, current)
    return audits.find_changed_orders(
        baseline, derive_on_demand(spark, read_raw, proposed, like=baseline)
    )


def mart_daily_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily sales mart: orders, units, revenue, customers and average order value per day."""
    return _build_mart(spark, data_dir, output_dir, "daily_sales")


def mart_monthly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly sales mart, counting distinct customers per month."""
    return _build_mart(spark, data_dir, output_dir, "monthly_sales")


def mart_daily_category(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of daily sales by product category."""
    return _build_mart(spark, data_dir, output_dir, "daily_category_metrics")


def mart_daily_product(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of daily sales by product."""
    return _build_mart(spark, data_dir, output_dir, "daily_product_metrics")


def mart_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = WAREHOUSE_AS_OF,
) -> DataFrame:
    """Rebuild the customer metrics mart: lifetime orders, revenue and recency, including customers with no orders."""
    return _build_mart(spark, data_dir, output_dir, "customer_metrics", as_of)


def run_database_mart_report(
    spark: SparkSession,
    data_dir: str,
    *,
    jdbc_url: str | None = None,
    sql: str = reporting.CATEGORY_MONTHS,
    categories: Sequence[str] = reporting.TRIAL_CATEGORIES,
    start_date: date = date(2025, 10, 1),
    end_date: date = WAREHOUSE_AS_OF,
) -> DataFrame:
    """Load two sales marts into a relational database and run the report query there once per category.

    Without a JDBC URL, an embedded database is used, which requires a local Spark master.
    """
    tables = _open_marts(data_dir, open_staging(spark, data_dir), *reporting.MARTS)
    parameter_sets = [
        {"category": category, "start_date": start_date, "end_date": end_date}
        for category in categories
    ]
    with open_database(spark, jdbc_url) as database:
        return reporting.run_report(
            database,
            dict(zip(reporting.MARTS, tables, strict=True)),
            sql,
            parameter_sets,
        )


def audit_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts across raw, staging and prod, and report the percentage dropped in staging per entity."""
    staging = open_staging(spark, data_dir)
    customer_metrics, daily_sales = _open_marts(
        data_dir, staging, "customer_metrics", "daily_sales"
    )
    return audits.count_rows_by_layer(
        make_raw_reader(spark, data_dir),
        staging,
        {"customers": customer_metrics, "orders": daily_sales},
    )


def audit_customer_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw and staging customers tables to show what staging removed."""
    customers_by_layer = {
        "raw": make_raw_reader(spark, data_dir)("customers"),
        "staging": open_staging(spark, data_dir).customers,
    }
    return union_with_labels(
        "layer",
        {
            layer: audits.count_customer_issues(df)
            for layer, df in customers_by_layer.items()
        },
    )


def audit_staging_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Check the staging tables for duplicates, orphaned rows, invalid values, unknown codes and out-of-range dates."""
    return audits.count_staging_rule_violations(
        open_staging(spark, data_dir), as_of, settings
    )


def audit_order_totals(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = audits.TOLERANCE
) -> DataFrame:
    """List the orders whose total amount does not match their line item revenue."""
    return audits.find_order_total_mismatches(open_staging(spark, data_dir), tolerance)


def audit_revenue(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = audits.TOLERANCE
) -> DataFrame:
    """Reconcile staged revenue with the stored daily sales mart, per date and in total."""
    staging = open_staging(spark, data_dir)
    [daily_sales] = _open_marts(data_dir, staging, "daily_sales")
    return audits.reconcile_revenue(staging, daily_sales, tolerance)


def audit_order_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders dated before the customer's signup date."""
    return audits.find_orders_before_signup(open_staging(spark, data_dir))
