"""Catalog table utilities: databases, bucketing, schema evolution, views and table inventory."""

import atexit
import logging
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, pmod

from tallyhouse.errors import SPARK_ERRORS, attempt, summarize_error
from tallyhouse.functions.columns import quote_identifier
from tallyhouse.plans.concurrency import Result, run_concurrently
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.plans.sizing import estimate_size_bytes, get_target_task_bytes
from tallyhouse.sources.folders import Folder, limit_listing_parallelism
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.sinks import cluster_for_write

logger = logging.getLogger(__name__)

_MIN_BUCKETS, _MAX_BUCKETS = 2, 65_536
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Database:
    """A catalog database and its managed Parquet tables."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, spark: SparkSession, name: str | None = None) -> "Database":
        """Get or create the named database. Without a name, create a temporary one that is dropped on exit."""
        limit_listing_parallelism(spark)
        if name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")
            return cls(spark, name)
        name = f"tallyhouse_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE DATABASE {name} LOCATION :folder",
            args={"folder": new_scratch_path(spark, "database")},
        )

        @atexit.register
        def drop_temp_database() -> None:
            with suppress(*SPARK_ERRORS, ConnectionError):
                if SparkSession.getActiveSession() is not None:
                    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")

        return cls(spark, name)

    def qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding the session's temporary views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        use_backup = not self.has(table) and self.has(table + _SUPERSEDED)
        return self.spark.table(
            self.qualified(table + _SUPERSEDED if use_backup else table)
        )

    def for_each_table(
        self, operation: Callable[[DataFrame], Result]
    ) -> dict[str, Result | Exception]:
        """Apply an operation to all tables concurrently and return each table's result or Spark error."""
        return run_concurrently(
            self.spark,
            self.table_names(),
            lambda table: attempt(lambda: operation(self.read(table))),
        )

    def register(self, table: str, path: str) -> None:
        """Register Parquet files as an external table. The files are not copied and survive dropping the table."""
        location = Folder(self.spark, path).absolute_path()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION :path",
            args={"path": location},
        )

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def create(self, table: str, columns_ddl: str) -> None:
        """Create an empty table from column definitions such as ``id bigint, name string``."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) USING parquet"
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append the rows, matching columns by name."""
        df.select(self.read(table).columns).write.insertInto(self.qualified(table))

    def rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def add_columns(self, table: str, columns_ddl: str) -> None:
        """Add columns that are null for existing rows. No data is rewritten."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({columns_ddl})"
        )

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table to cast, drop or backfill columns, which Parquet does not support in place.

        Once the staging table is written, the original is renamed to a backup, which is dropped after the swap.
        If the swap is interrupted, ``read`` falls back to the backup and the next rewrite starts from it.
        """
        staging_table = f"{table}_rewritten"
        backup_table = table + _SUPERSEDED
        transform(self.read(table)).write.saveAsTable(
            self.qualified(staging_table), "parquet", "overwrite"
        )
        if self.has(table):
            self.drop(backup_table)
            self.rename(table, backup_table)
        self.rename(staging_table, table)
        self.drop(backup_table)

    def recover_partitions(self, table: str) -> None:
        """Register partitions that an interrupted write completed but did not add to the catalog."""
        self.spark.catalog.recoverPartitions(self.qualified(table))

    def analyze(self, table: str) -> None:
        """Compute table and column statistics, which the cost-based optimizer uses to reorder joins."""
        self.spark.sql(
            f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def write_bucketed(
        self,
        table: str,
        df: DataFrame,
        bucket_key: str,
        num_buckets: int,
        partition_by: Sequence[str] = (),
        mode: str = "overwrite",
    ) -> None:
        """Write a table bucketed and sorted by ``bucket_key``.

        Rows are first clustered by partition and bucket. This produces one file per bucket instead of one per
        bucket and task, plus a few extra files for a bucket with a hot key.
        """
        bucketed_df = df.withColumn(
            "_bucket", pmod(F.hash(bucket_key), lit(num_buckets))
        )
        writer = (
            cluster_for_write(bucketed_df, [*partition_by, "_bucket"])
            .drop("_bucket")
            .write
        )
        writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            self.qualified(table), "parquet", mode, list(partition_by) or None
        )

    def _detail(self, table: str, property_name: str) -> str:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}[property_name]

    def buckets_of(self, table: str) -> int:
        return int(self._detail(table, "Num Buckets"))

    def folder(self, table: str) -> Folder:
        return Folder(self.spark, self._detail(table, "Location"))

    def refresh(self, table: str) -> None:
        """Invalidate the table's cached file listing."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def read_unbucketed(self, table: str) -> DataFrame:
        """Read the table with size-based splits. A bucketed scan would send all rows of a hot key to one task."""
        return self.spark.read.schema(self.read(table).schema).parquet(
            self.folder(table).path
        )


def compute_bucket_count(df: DataFrame, partition_by: Sequence[str] = ()) -> int:
    """Return a power-of-two bucket count that gives files near the target task size in an average partition."""
    num_partitions = df.select(*partition_by).distinct().count() if partition_by else 1
    files_per_partition = (
        estimate_size_bytes(df)
        / get_target_task_bytes(df.sparkSession)
        / max(num_partitions, 1)
    )
    return min(
        2 ** math.ceil(math.log2(max(files_per_partition, _MIN_BUCKETS))), _MAX_BUCKETS
    )


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
    *,
    share_views: bool = False,
) -> DataFrame:
    """Register the DataFrames as temporary views and run a parameterized SQL query.

    Parameters are bound to ``:name`` markers as values, never interpolated as SQL. With ``share_views``, the views
    are visible to all sessions in the application as ``global_temp.<name>``.
    """
    for name, df in views.items():
        (
            df.createOrReplaceGlobalTempView
            if share_views
            else df.createOrReplaceTempView
        )(name)
    return spark.sql(query, args=dict(parameters or {}))


def _get_table_shape(table: DataFrame) -> tuple[int, int | Exception]:
    """Return the column count and the row count or error. The catalog has the schema even if counting fails."""
    return len(table.columns), attempt(table.count)


def build_table_inventory(
    spark: SparkSession, databases: Mapping[str, Database]
) -> DataFrame:
    """Return column and row counts per table, with totals per database, labeled by the keys of ``databases``.

    An unreadable table gets status ``FAILED`` and a row count of -1, and is excluded from the row totals.
    """
    rows = []
    for name, database in databases.items():
        for table, shape in database.for_each_table(_get_table_shape).items():
            column_count, row_count = (
                (0, shape) if isinstance(shape, Exception) else shape
            )
            if isinstance(row_count, Exception):
                logger.warning(
                    "Cannot read %s.%s: %s", name, table, summarize_error(row_count)
                )
                rows.append((name, table, column_count, -1, "FAILED"))
            else:
                rows.append((name, table, column_count, row_count, "SUCCESS"))
    inventory_df = create_literal_table(
        spark,
        rows,
        "database_name string, table_name string, column_count int, row_count bigint, status string",
    )
    database_window = Window.partitionBy("database_name")
    return inventory_df.withColumns(
        {
            "database_tables": count("*").over(database_window),
            "database_columns": F.sum("column_count").over(database_window),
            "database_rows": F.sum(greatest("row_count", lit(0))).over(database_window),
        }
    )
