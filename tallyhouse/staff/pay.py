"""Salary rankings and statistics by department.

Department sizes can be heavily skewed, so ranks are computed from counts per distinct salary and
row numbers from sorted ranges, avoiding a window partitioned by department.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, element_at, lit, when

from tallyhouse.functions.numbers import (
    coalesce_zero,
    percentage,
    safe_divide,
    rounded_ratio,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.operators.ranking import ntile_from_position, compute_rank_statistics
from tallyhouse.plans.scratch import materialize_unless_small
from tallyhouse.staff.roster import HIGH_SALARY, is_active

SALARY_BRACKETS = ("Top 25%", "Top 50%", "Top 75%", "Bottom 25%")
LOWER_TAIL_PERCENTS = (25, 50, 75)

_SALARY_TYPE = "decimal(20,2)"


def rank_salaries(employees_df: DataFrame) -> DataFrame:
    """Compute salary ranks, quartiles and percentiles per department for active employees with a non-null salary."""
    salaries_df = employees_df.filter(is_active() & col("salary").isNotNull()).select(
        "employee_id", "department", "salary"
    )
    numbered_df = number_rows(
        salaries_df,
        [desc("salary"), "employee_id"],
        ["department"],
        position="row_num",
        size="staff",
    )
    rank_stats_df = compute_rank_statistics(
        salaries_df, "salary", ["department"], total="payroll"
    )
    join_keys = ["department", "salary"]
    ranked_df = lookup_join(
        numbered_df,
        materialize_unless_small(rank_stats_df),
        join_keys,
        nulls_match=True,
        count_keys_in=salaries_df,
    )
    quartile = ntile_from_position("row_num", "staff", len(SALARY_BRACKETS))
    return ranked_df.select(
        *salaries_df.columns,
        "row_num",
        (col("rows_above") + 1).alias("salary_rank"),
        (col("values_above") + 1).alias("dense_salary_rank"),
        quartile.alias("quartile"),
        element_at(lit(list(SALARY_BRACKETS)), quartile).alias("salary_bracket"),
        coalesce_zero(safe_divide("rows_below", col("staff") - 1)).alias(
            "relative_rank"
        ),
        safe_divide(col("rows_below") + col("rows_equal"), "staff").alias(
            "share_at_or_below"
        ),
        (col("salary") * col("staff") > col("payroll")).alias("above_average"),
    )


def _lower_tail_mean(percent: int) -> Column:
    """Return the mean of salaries with a percent rank of at most ``percent``, compared using integer arithmetic."""
    is_in_tail = col("rows_below") * 100 <= (col("group_rows") - 1) * percent
    headcount = when(is_in_tail, col("rows_equal"))
    return rounded_ratio(
        F.sum(headcount * col("salary")), F.sum(headcount), _SALARY_TYPE
    ).alias(f"lower_{percent}_mean")


def summarize_departments(employees_df: DataFrame) -> DataFrame:
    """Summarize high earners, the gap between max and mean active salary, and lower-tail means per department."""
    high_earner_count = count_if(col("salary") > HIGH_SALARY)
    active_salary = when(is_active(), col("salary"))
    total_gap_to_max = F.max(active_salary) * count(active_salary) - F.sum(
        active_salary
    )
    totals_df = employees_df.groupBy("department").agg(
        count("*").alias("total_count"),
        high_earner_count.alias("high_earner_count"),
        percentage(high_earner_count, count("*")).alias("high_earner_pct"),
        rounded_ratio(total_gap_to_max, count(active_salary), _SALARY_TYPE).alias(
            "salary_gap"
        ),
    )
    tail_means_df = (
        compute_rank_statistics(employees_df, "salary", ["department"])
        .groupBy(col("department").alias("tail_department"))
        .agg(*[_lower_tail_mean(percent) for percent in LOWER_TAIL_PERCENTS])
    )
    return totals_df.join(
        tail_means_df, col("department").eqNullSafe(col("tail_department")), "left"
    ).drop("tail_department")
