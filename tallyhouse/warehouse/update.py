"""Daily update: ingest new landing dates and rewrite only the changed month partitions of the daily marts.

A late-arriving customer, product or order can add or remove rows of any age, so staging and the marts are recomputed
from the full raw layer. Skipping unchanged months saves writes and avoids churn for consumers that copy or cache them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.versions import get_current_version
from tallyhouse.warehouse import marts, raw
from tallyhouse.warehouse.model import ENTITIES, MARTS, PROD, Settings
from tallyhouse.warehouse.staging import rebuild_on_demand
from tallyhouse.warehouse.store import Warehouse

_METRIC_COLUMNS = ("total_orders", "total_items", "total_revenue", "total_customers")


def _diff_daily_sales(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    def select_metrics(daily_sales: DataFrame, alias: str) -> DataFrame:
        return daily_sales.select("order_date", struct(*_METRIC_COLUMNS).alias(alias))

    change_kind = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("restated")
    )
    joined_df = select_metrics(before_df, "before").join(
        select_metrics(after_df, "after"), "order_date", "full"
    )
    return joined_df.select("order_date", change_kind.alias("change_kind"), "after.*")


def update_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update all tables and report whether each sales date was added, removed, restated or unchanged.

    If a run fails, every table still holds either its old or its new rows, and rerunning completes the update.
    """
    spark = warehouse.spark
    daily_sales_exists = get_current_version(
        warehouse.folder(PROD, "daily_sales")
    ).exists()
    before_df = (
        materialize(warehouse.read(PROD, "daily_sales")) if daily_sales_exists else None
    )

    run_concurrently(
        spark,
        ENTITIES,
        lambda entity: raw.ingest_new_dates(warehouse, landing_dir, entity),
    )
    staging = rebuild_on_demand(warehouse, warehouse.raw, settings=settings)
    after_df = marts.rebuild(warehouse, staging, MARTS, as_of, only_changes=True)[
        "daily_sales"
    ]
    # Materialize the report, because the next update may overwrite its source files.
    return materialize(
        _diff_daily_sales(
            before_df if daily_sales_exists else after_df.limit(0), after_df
        )
    )
