"""Streaming sink for daily aggregates. Each micro-batch rewrites only the month partitions it affects."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tallyhouse.sources.folders import Folder, limit_listing_parallelism
from tallyhouse.sources.sinks import cluster_for_write, overwrite_dates

_MONTH = "month"
_BATCH_ID_FILE = "_batch_id"

# Takes the existing rows of the affected partitions and a micro-batch's changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by month. The first column must be the date."""

    spark: SparkSession
    path: str
    columns: str

    def create(self) -> None:
        """Create the table directory so it can be read as an empty table before the first micro-batch."""
        limit_listing_parallelism(self.spark)
        Folder(self.spark, self.path).make()

    def _by_month(self, folder: Folder) -> DataFrame:
        return self.spark.read.schema(f"{self.columns}, {_MONTH} date").parquet(
            folder.path
        )

    def update(
        self, changes_df: DataFrame, batch_id: int, merge: MergeFunction
    ) -> None:
        """Merge a micro-batch's changes into their month partitions, exactly once.

        The merged partitions are first written to an intermediate folder tagged with the batch ID. A batch replayed
        after a restart reuses that output instead of merging into partitions that may already contain its changes.
        """
        table_folder = Folder(self.spark, self.path)
        changes_folder = table_folder.child("_last_batch/changes")
        merged_folder = table_folder.child("_last_batch/months")
        # A replayed batch must still be evaluated, or Spark would not commit its state.
        changes_df.withColumn(
            _MONTH, trunc(changes_df.columns[0], "month")
        ).write.parquet(changes_folder.path, "overwrite")
        if merged_folder.read_note(_BATCH_ID_FILE) != str(batch_id):
            changes_df = self._by_month(changes_folder)
            months = [
                month for (month,) in changes_df.select(_MONTH).distinct().collect()
            ]
            is_affected = col(_MONTH).isin(months) | (
                col(_MONTH).isNull() & lit(None in months)
            )
            merge(
                self._by_month(table_folder).filter(is_affected), changes_df
            ).write.parquet(merged_folder.path, "overwrite")
            merged_folder.write_note(_BATCH_ID_FILE, str(batch_id))
        overwrite_dates(
            cluster_for_write(self._by_month(merged_folder), [_MONTH]),
            table_folder,
            _MONTH,
        )

    def read(self) -> DataFrame:
        return self._by_month(Folder(self.spark, self.path)).drop(_MONTH)


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function that upserts rows on ``keys``, using null-safe equality."""

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_conditions = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return existing_df.join(changes_df, join_conditions, "anti").unionByName(
            changes_df
        )

    return merge


def make_aggregate_merge(
    aggregate_daily: Callable[[DataFrame], DataFrame],
) -> MergeFunction:
    """Return a merge function that re-aggregates existing and new metrics into one row per day."""

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        daily_metrics = aggregate_daily(existing_df.unionByName(changes_df))
        return daily_metrics.withColumn(
            _MONTH, trunc(daily_metrics.columns[0], "month")
        )

    return merge
