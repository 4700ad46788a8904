"""Data profiling for columns, keys, partitions and schemas."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    spark_partition_id,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyhouse.cleaning.missing import non_finite_as_null
from tallyhouse.functions.columns import as_column
from tallyhouse.functions.numbers import (
    coalesce_zero,
    percentage,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.operators.ranking import with_rank_statistics
from tallyhouse.operators.reshape import aggregate_to_rows, union_by_name
from tallyhouse.plans.scratch import materialize
from tallyhouse.quality.grades import pass_or_fail

_NUMERIC_STATISTICS = {
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": avg,
    "stddev_value": stddev_samp,
}
_STRING_STATISTICS = {"min_text": F.min, "max_text": F.max}


def _count_values_by_type(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Count rows per ``column_name`` and ``value``, with one DataFrame per data type to avoid casting values."""
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType.simpleString()].append(as_column(name))
    return [
        df.unpivot([], same_type_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        for same_type_columns in columns_by_type.values()
    ]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and percentage for each value in the given columns, including null."""
    counts_df = union_by_name(
        typed_df.withColumn("value", col("value").cast("string"))
        for typed_df in _count_values_by_type(df, columns)
    )
    return counts_df.withColumn(
        "row_pct", percentage("row_count", df.agg(count("*")).scalar())
    )


def build_column_profile(df: DataFrame, identifiers: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its completeness, exact distinct count and numeric or string statistics.

    NaN and infinite values count as null. ``identifiers`` lists ID columns to exclude from numeric statistics.
    """
    df = non_finite_as_null(df)

    def build_stats_struct(field: StructField) -> Column:
        column = as_column(field.name)
        is_measure = (
            isinstance(field.dataType, NumericType) and field.name not in identifiers
        )
        is_string = isinstance(field.dataType, StringType)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            count(column).alias("filled"),
            *[
                (agg_func(column) if is_measure else lit(None))
                .cast("double")
                .alias(name)
                for name, agg_func in _NUMERIC_STATISTICS.items()
            ],
            *[
                (agg_func(column) if is_string else lit(None))
                .cast("string")
                .alias(name)
                for name, agg_func in _STRING_STATISTICS.items()
            ],
        )

    stats_df = aggregate_to_rows(df, [build_stats_struct(field) for field in df.schema])
    distinct_counts_df = union_by_name(
        typed_df.groupBy("column_name").agg(count("value").alias("distinct_count"))
        for typed_df in _count_values_by_type(df, df.columns)
    )
    null_count = col("total_rows") - col("filled")
    return stats_df.join(distinct_counts_df, "column_name", "left").select(
        "column_name",
        "total_rows",
        null_count.alias("null_count"),
        coalesce_zero("distinct_count").alias("distinct_count"),
        percentage("filled", "total_rows").alias("completeness_pct"),
        pass_or_fail(null_count == 0).alias("status"),
        *_NUMERIC_STATISTICS,
        *_STRING_STATISTICS,
    )


def compute_key_frequencies(df: DataFrame, key: str) -> DataFrame:
    """Return each key's row count, share of rows, skew ratio to the mean count and rank (1 is most frequent)."""
    counts_df = materialize(
        df.groupBy(as_column(key).alias("key_value")).agg(count("*").alias("row_count"))
    )
    row_share = safe_divide("row_count", df.agg(count("*")).scalar())
    return with_rank_statistics(counts_df, "row_count").select(
        *counts_df.columns,
        row_share.alias("row_share"),
        (row_share * col("group_rows")).alias("skew_ratio"),
        (col("rows_above") + 1).alias("frequency_rank"),
    )


def count_rows_per_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Count the rows in each partition, including empty partitions."""
    counts_df = df.groupBy(spark_partition_id().alias("partition_id")).agg(
        count("*").alias("rows")
    )
    partition_ids_df = df.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("partition_id")
    )
    sizes_df = (
        union_by_name([counts_df, partition_ids_df])
        .groupBy("partition_id")
        .agg(sum_or_zero("rows").alias("row_count"))
    )
    return sizes_df.withColumn("is_empty", col("row_count") == 0)


def detect_schema_drift(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row per column of either table with its drift status and each side's type and non-null count."""

    def profile_schema(df: DataFrame, prefix: str) -> DataFrame:
        column_structs = [
            struct(
                lit(name).alias("column_name"),
                lit(data_type.replace("timestamp_ntz", "timestamp")).alias(
                    f"{prefix}_type"
                ),
                count(as_column(name)).alias(f"{prefix}_non_null"),
            )
            for name, data_type in df.dtypes
        ]
        return aggregate_to_rows(df, column_structs)

    drift = (
        when(col("right_type").isNull(), "left_only")
        .when(col("left_type").isNull(), "right_only")
        .when(col("left_type") != col("right_type"), "retyped")
        .otherwise("same")
    )
    joined_df = profile_schema(left_df, "left").join(
        profile_schema(right_df, "right"), "column_name", "full"
    )
    return joined_df.select(
        "column_name",
        "left_type",
        "right_type",
        drift.alias("drift"),
        "left_non_null",
        "right_non_null",
    )
