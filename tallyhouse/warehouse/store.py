"""Warehouse storage: Parquet tables under ``<root>/<layer>/<table>``, with daily marts partitioned by month."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, trunc, xxhash64

from tallyhouse.functions.columns import as_columns
from tallyhouse.operators.skew import HotKeyStats
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import is_tiny
from tallyhouse.sources.folders import Folder, limit_listing_parallelism
from tallyhouse.sources.sinks import (
    cluster_for_write,
    empty_dates,
    overwrite_dates,
    read_output_table,
    replace_table,
    list_partition_dates,
)
from tallyhouse.sources.tables import SOURCE_SCHEMAS
from tallyhouse.warehouse.model import (
    DAILY_MARTS,
    ENTITIES,
    INGESTED_AT,
    PARTITION_DATE,
    PROD,
    RAW,
    SOURCE_FILE,
    STAGING,
)

AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
ORDER_MONTH = "order_month"

# All ingested data and previous table versions are retained, so use a codec with a high compression ratio.
CODEC = "zstd"

# These marts have nearly one row per sold line item. Each task has enough data to write its own monthly files, and
# an extra shuffle just for the write would be too expensive.
_LARGE_MARTS = ("daily_product_metrics",)

# These tables hold immutable facts, so they have no update timestamp.
_TABLES_WITHOUT_UPDATED_AT = (
    "order_items",
    "daily_category_metrics",
    "daily_product_metrics",
)


def _with_storage_columns(table: str, rows: DataFrame) -> DataFrame:
    audit_cols = (
        AUDIT_TIMESTAMP_COLUMNS[:1]
        if table in _TABLES_WITHOUT_UPDATED_AT
        else AUDIT_TIMESTAMP_COLUMNS
    )
    partition_exprs = (
        {ORDER_MONTH: trunc("order_date", "month")} if table in DAILY_MARTS else {}
    )
    return rows.withColumns(
        {name: current_timestamp() for name in audit_cols} | partition_exprs
    )


def _compute_monthly_checksums(rows: DataFrame) -> dict[date, list]:
    """Return an order-independent checksum per month: the row count and the sums of two 64-bit row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr
        for column in as_columns(rows.columns)
        for expr in (column.isNull(), column)
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in range(2)
    ]
    checksums_df = rows.groupBy(trunc("order_date", "month")).agg(
        count("*"), *hash_sums
    )
    return {month: checksum for month, *checksum in checksums_df.collect()}


class Staging:
    """The four staging tables, without audit timestamps. Each is loaded once, on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._censuses: dict[str, HotKeyStats] = {}
        self._locks = {entity: Lock() for entity in ENTITIES}

    def table(self, entity: str) -> DataFrame:
        with self._locks[entity]:
            if entity not in self._opened:
                self._opened[entity] = self._open_table(entity)
            return self._opened[entity]

    def census(self, entity: str, raw: DataFrame | None = None) -> HotKeyStats:
        """Return the entity's cached hot key stats. Stats computed on raw rows are reused for the staged table."""
        if entity not in self._censuses:
            self._censuses.setdefault(
                entity, HotKeyStats(self.table(entity) if raw is None else raw)
            )
        return self._censuses[entity]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")


@dataclass(frozen=True)
class Warehouse:
    """Read and write access to the layers stored under one root folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        limit_listing_parallelism(self.spark)

    def folder(self, *names: str) -> Folder:
        return Folder(self.spark, self.root).child("/".join(names))

    def read(self, layer: str, table: str, **partition_filters: object) -> DataFrame:
        """Read a stored table. For a daily mart, ``order_month=<first day of month>`` reads only that partition."""
        path = self.folder(layer, table).path
        if layer != RAW:
            return read_output_table(self.spark, path, **partition_filters).drop(
                ORDER_MONTH
            )
        # An empty raw table has no files to infer the schema from.
        lineage_schema = (
            f"{INGESTED_AT} timestamp, {SOURCE_FILE} string, {PARTITION_DATE} date"
        )
        return self.spark.read.schema(
            f"{SOURCE_SCHEMAS[table]}, {lineage_schema}"
        ).parquet(path)

    def replace(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a staging or prod table, adding audit timestamps. Return the stored rows without the timestamps."""
        partition_cols = [ORDER_MONTH] if table in DAILY_MARTS else []
        path = self.folder(layer, table).path
        should_repartition = table not in _LARGE_MARTS or is_tiny(rows)
        return replace_table(
            _with_storage_columns(table, rows),
            path,
            partition_cols,
            regroup=should_repartition,
            codec=CODEC,
        ).select(rows.columns)

    def restate(self, mart: str, rows: DataFrame) -> DataFrame:
        """Update a mart to match ``rows`` and return the stored result. Daily marts rewrite only the changed months.

        Changes are detected against the stored data, so rerunning completes an interrupted restatement. Months
        are compared by checksum to avoid shuffling the rows.
        """
        folder = self.folder(PROD, mart)
        if mart not in DAILY_MARTS or not list_partition_dates(folder, ORDER_MONTH):
            return self.replace(PROD, mart, rows)
        rows = materialize(rows)
        stored_df = (
            self.spark.read.schema(rows.schema)
            .parquet(folder.path)
            .select(rows.columns)
        )
        old_checksums = _compute_monthly_checksums(stored_df)
        new_checksums = _compute_monthly_checksums(rows)
        changed_months = {
            month
            for month in old_checksums | new_checksums
            if old_checksums.get(month) != new_checksums.get(month)
        }
        if not new_checksums:
            return self.replace(PROD, mart, rows)
        restated_df = _with_storage_columns(mart, rows).filter(
            col(ORDER_MONTH).isin(*changed_months)
        )
        overwrite_dates(
            cluster_for_write(restated_df, [ORDER_MONTH]), folder, ORDER_MONTH, CODEC
        )
        empty_dates(folder, ORDER_MONTH, changed_months - new_checksums.keys())
        return self.read(PROD, mart).select(rows.columns)

    def raw(self, entity: str) -> DataFrame:
        return self.read(RAW, entity)

    def staging(self) -> Staging:
        """Return the stored staging tables without rebuilding them."""
        return Staging(
            self.spark,
            lambda entity: self.read(STAGING, entity).drop(*AUDIT_TIMESTAMP_COLUMNS),
        )
