"""Revenue trends and the executive dashboard.

The unpartitioned windows run over daily or monthly aggregates, so their row count is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    desc,
    lag,
    lit,
    trunc,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.numbers import growth_percentage, safe_divide, sum_or_zero
from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.warehouse.model import (
    REVENUE_TYPE,
    round_to_cents,
    filter_completed_orders,
)
from tallyhouse.warehouse.sales import get_line_sales, get_order_sales
from tallyhouse.warehouse.store import Staging

MOVING_AVERAGE_ROWS = 7


def _aggregate_revenue_by_period(
    staging: Staging, period: Column, output_column: str
) -> DataFrame:
    return (
        filter_completed_orders(staging.orders)
        .groupBy(period)
        .agg(F.sum("total_amount").alias(output_column))
    )


def compute_monthly_growth(staging: Staging) -> DataFrame:
    """Compute each month's revenue growth relative to the most recent earlier month with completed orders."""
    monthly_revenue = _aggregate_revenue_by_period(
        staging, trunc("order_date", "month").alias("order_month"), "revenue"
    )
    return monthly_revenue.withColumn(
        "prev_revenue", lag("revenue").over(Window.orderBy("order_month"))
    ).withColumns(
        {
            "revenue_change": round_to_cents(col("revenue") - col("prev_revenue")),
            "growth_pct": growth_percentage("revenue", "prev_revenue", REVENUE_TYPE),
        }
    )


def compute_cumulative_revenue(staging: Staging) -> DataFrame:
    """Compute daily revenue with a running total and a moving average that skips days without completed orders."""
    cumulative_window = Window.orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    moving_window = cumulative_window.rowsBetween(
        1 - MOVING_AVERAGE_ROWS, Window.currentRow
    )
    return _aggregate_revenue_by_period(
        staging, col("order_date"), "daily_revenue"
    ).withColumns(
        {
            "cumulative_revenue": round_to_cents(
                F.sum("daily_revenue").over(cumulative_window)
            ),
            f"moving_avg_{MOVING_AVERAGE_ROWS}": safe_divide(
                F.sum("daily_revenue").over(moving_window),
                count("*").over(moving_window),
            ),
        }
    )


def _select_metrics(
    df: DataFrame,
    label: ColumnLike,
    value: ColumnLike,
    entity_id_column: str | None = None,
) -> DataFrame:
    entity_id = col(entity_id_column) if entity_id_column else lit(None)
    return df.select(
        as_column(label).alias("label"),
        entity_id.cast("bigint").alias("entity_id"),
        round_to_cents(value).alias("metric_value"),
    )


def build_dashboard(staging: Staging, top_k: int) -> DataFrame:
    """Build a long-format table of totals, top customers and products, and category, month and segment metrics.

    Order lines are scanned twice, to aggregate by customer and month and to aggregate by product. Every sales
    section is derived from one of these two summaries.
    """
    revenue = F.sum("revenue").alias("revenue")
    summaries = {
        "customer_months": get_order_sales(staging)
        .filter(col("revenue").isNotNull())
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(revenue, count("*").alias("orders")),
        "products": get_line_sales(staging)
        .groupBy("product_id")
        .agg(revenue)
        .join(staging.products, "product_id"),
    }
    customer_months, products = run_concurrently(
        staging.spark, summaries, lambda name: materialize(summaries[name])
    ).values()

    totals = customer_months.agg(
        round_to_cents(sum_or_zero("revenue")).alias("revenue"),
        sum_or_zero("orders").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    customer_revenue = customer_months.groupBy("customer_id").agg(revenue)
    top_customers = (
        customer_revenue.orderBy(desc("revenue"), "customer_id")
        .limit(top_k)
        .join(staging.customers, "customer_id")
    )
    top_products = products.orderBy(desc("revenue"), "product_id").limit(top_k)
    sections = {
        "total": _select_metrics(
            totals.unpivot([], None, "name", "value"), "name", "value"
        ),
        "top_customer": _select_metrics(
            top_customers, "customer_name", "revenue", "customer_id"
        ),
        "top_product": _select_metrics(
            top_products, "product_name", "revenue", "product_id"
        ),
        "category": _select_metrics(
            products.groupBy("category").agg(revenue), "category", "revenue"
        ),
        "month": _select_metrics(
            customer_months.groupBy("month").agg(revenue),
            date_format("month", "yyyy-MM"),
            "revenue",
        ),
        "segment": _select_metrics(
            staging.customers.groupBy("customer_segment").count(),
            "customer_segment",
            "count",
        ),
    }
    return union_with_labels("section", sections)
