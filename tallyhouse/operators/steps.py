"""Inequality (as-of) lookups that avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import fill_nulls_in_order
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import fits_broadcast

_MAX_BINARY_SEARCH_STEPS = 100_000


def _lookup_by_binary_search(
    df: DataFrame,
    value_col: str,
    steps_df: DataFrame,
    threshold_col: str,
    num_steps: int,
) -> DataFrame:
    """Binary search a sorted step array sent to every task, one projection per iteration, without shuffling ``df``."""
    sorted_steps = steps_df.agg(
        sort_array(collect_list(struct(threshold_col, "_step")))
    ).scalar()
    search_df = df.withColumn("_below", lit(0))
    for power in reversed(range(num_steps.bit_length())):
        probe_position = col("_below") + 2**power
        is_below = get(sorted_steps, probe_position - 1)[threshold_col] < col(value_col)
        search_df = search_df.withColumn(
            "_below", when(is_below, probe_position).otherwise(col("_below"))
        )
    return search_df.withColumn("_step", get(sorted_steps, col("_below") - 1)["_step"])


def _lookup_by_sort_merge(
    df: DataFrame, value_col: str, steps_df: DataFrame, threshold_col: str
) -> DataFrame:
    """Sort the distinct values together with the steps, then forward-fill each step to the values above it."""
    values_df = df.select(value_col).filter(col(value_col).isNotNull()).distinct()
    merged_df = union_by_name(
        [values_df, steps_df.withColumnRenamed(threshold_col, value_col)]
    )
    merged_df = merged_df.withColumn("_is_step", col("_step").isNotNull())
    filled_df = fill_nulls_in_order(
        merged_df, [value_col, "_is_step"], forward={"_step": "_step"}
    )
    return lookup_join(
        df, filled_df.filter(~col("_is_step")).drop("_is_step"), value_col, "left"
    )


def lookup_step_below(
    df: DataFrame, value_col: str, steps_df: DataFrame, threshold_col: str
) -> DataFrame:
    """Add the columns of the step with the highest threshold strictly below each row's value.

    Thresholds must be unique and non-null. The added columns are null if the value is null or no threshold
    is below it.
    """
    step_structs_df = materialize(
        steps_df.select(threshold_col, struct(*steps_df.columns).alias("_step"))
    )
    if (
        fits_broadcast(step_structs_df)
        and (num_steps := step_structs_df.count()) <= _MAX_BINARY_SEARCH_STEPS
    ):
        result_df = _lookup_by_binary_search(
            df, value_col, step_structs_df, threshold_col, num_steps
        )
    else:
        result_df = _lookup_by_sort_merge(df, value_col, step_structs_df, threshold_col)
    return result_df.select(*df.columns, "_step.*")
