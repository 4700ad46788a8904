"""Foreign key checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.numbers import sum_or_zero


def count_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return one row with counts of child rows, null keys, orphan rows and distinct non-null orphan keys.

    Matching is null-safe: a null key matches a null key in the parent table. Both key columns are unioned and
    aggregated instead of joined, so hot and duplicate keys are reduced to one row per task before the shuffle.
    """
    keys_df = child_df.select(
        as_column(foreign_key).alias("key"), lit(False).alias("is_parent")
    ).unionByName(
        parent_df.select(
            as_column(parent_key or foreign_key).alias("key"),
            lit(True).alias("is_parent"),
        )
    )
    key_counts_df = keys_df.groupBy("key").agg(
        count_if(~col("is_parent")).alias("rows"),
        bool_or("is_parent").alias("has_parent"),
    )
    is_null = col("key").isNull()
    is_orphan = ~col("has_parent")
    return key_counts_df.agg(
        sum_or_zero("rows").alias("child_rows"),
        sum_or_zero(when(is_null, col("rows"))).alias("null_keys"),
        sum_or_zero(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan & ~is_null).alias("orphan_keys"),
    )
