"""Employee sales summaries and running sales metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_bounded_window_columns
from tallyhouse.plans.scratch import materialize_unless_small
from tallyhouse.staff.roster import is_active

MOVING_AVERAGE_WINDOW_SIZE = 3


def summarize_employee_sales(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each active employee's sales totals and manager, and whether they earn more than that manager."""
    sales_totals = sales.groupBy("employee_id").agg(
        count("*").alias("sales"), F.sum("amount").alias("revenue")
    )
    managers = employees.select("employee_id", "name", "salary").toDF(
        "manager_id", "manager_name", "manager_salary"
    )
    active_employees = employees.filter(is_active()).select(
        "employee_id", "name", "department", "salary", "manager_id"
    )
    return (
        lookup_join(active_employees, managers, "manager_id", "left")
        .join(sales_totals, "employee_id", "left")
        .select(
            "employee_id",
            "name",
            "department",
            "salary",
            coalesce_zero("sales").alias("total_sales"),
            coalesce_zero("revenue").alias("total_revenue"),
            "manager_name",
            "manager_salary",
            coalesce(col("salary") > col("manager_salary"), lit(False)).alias(
                "earns_more_than_manager"
            ),
        )
    )


def compute_running_metrics(sales: DataFrame) -> DataFrame:
    """Return each sale with the company-wide running total and count through its date, and a moving average.

    Sales on the same date share their running total and count, so that window runs over daily aggregates.
    """
    cumulative_window = Window.orderBy("sale_date")
    running_totals = (
        sales.groupBy("sale_date")
        .agg(F.sum("amount").alias("amount"), count("*").alias("sales"))
        .select(
            "sale_date",
            F.sum("amount").over(cumulative_window).alias("running_total"),
            F.sum("sales").over(cumulative_window).alias("cumulative_count"),
        )
    )
    preceding_rows = MOVING_AVERAGE_WINDOW_SIZE - 1
    avg_column = f"moving_avg_{MOVING_AVERAGE_WINDOW_SIZE}"
    sales_with_avg = with_bounded_window_columns(
        sales.select("sale_id", "sale_date", "amount"),
        ["sale_date", "sale_id"],
        lambda window: {
            avg_column: avg("amount").over(window.rowsBetween(-preceding_rows, 0))
        },
        before=preceding_rows,
    )
    joined_df = lookup_join(
        sales_with_avg,
        materialize_unless_small(running_totals),
        "sale_date",
        nulls_match=True,
        count_keys_in=sales,
    )
    return joined_df.select(
        "sale_id",
        "sale_date",
        "amount",
        "running_total",
        "cumulative_count",
        avg_column,
    )
