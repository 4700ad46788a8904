"""Write a fact table and a dimension table with matching buckets, so they can be joined without a shuffle.

Each bucket is read and joined by a single task, so a hot key would cause a straggler. Rows with hot keys are
therefore written to a separate partition, which is read in size-based splits instead of by bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.operators.skew import SALT_COUNT, hot_keys, mark_hot_keys
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.catalog import Database, compute_bucket_count

HAS_HOT_KEY = "has_hot_key"


@dataclass(frozen=True)
class BucketedPair:
    """Co-bucketed fact and dimension tables in one database. The dimension has one row per join key."""

    database: Database
    facts: str
    dimension: str
    key: str

    def store(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        partition_facts_by: Sequence[str] = (),
    ) -> None:
        """Overwrite both tables, using at least one bucket per core because the join runs one task per bucket."""
        spark = self.database.spark
        num_buckets = max(
            compute_bucket_count(facts, partition_facts_by),
            spark.sparkContext.defaultParallelism,
        )
        hot_keys_df = hot_keys(facts, [self.key])
        tables = {
            self.facts: (facts, partition_facts_by),
            self.dimension: (dimension, ()),
        }

        def add_hot_key_flag(df: DataFrame) -> DataFrame:
            if hot_keys_df is None:
                return df.withColumn(HAS_HOT_KEY, lit(False))
            return (
                mark_hot_keys(df, hot_keys_df, [self.key])
                .withColumn(HAS_HOT_KEY, col(SALT_COUNT).isNotNull())
                .drop(SALT_COUNT)
            )

        def write_table(table: str) -> None:
            df, partition_cols = tables[table]
            self.database.write_bucketed(
                table,
                add_hot_key_flag(df),
                self.key,
                num_buckets,
                [*partition_cols, HAS_HOT_KEY],
            )

        run_concurrently(spark, tables, write_table)

    def join(self, dimension_columns: Sequence[str], how: str = "inner") -> DataFrame:
        """Join the fact table to the selected dimension columns. ``hot_keys`` bounds the number of broadcast rows."""

        def read_partition(table: str, is_hot: bool) -> DataFrame:
            df = (
                self.database.read_unbucketed(table)
                if is_hot
                else self.database.read(table)
            )
            return df.filter(col(HAS_HOT_KEY) == is_hot).drop(HAS_HOT_KEY)

        non_hot_dim, hot_dim = (
            read_partition(self.dimension, is_hot).select(self.key, *dimension_columns)
            for is_hot in (False, True)
        )
        bucket_joined_df = read_partition(self.facts, False).join(
            non_hot_dim, self.key, how
        )
        return bucket_joined_df.unionByName(
            read_partition(self.facts, True).join(broadcast(hot_dim), self.key, how)
        )
