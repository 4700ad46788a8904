"""Order-level and line-level analytics, covering all order statuses unless noted otherwise."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    lit,
    stddev_samp,
    trunc,
    var_samp,
)

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import get_top_k
from tallyhouse.operators.statistics import QUARTILES_AND_P95, compute_exact_quantiles
from tallyhouse.warehouse.model import filter_completed_orders
from tallyhouse.warehouse.sales import with_customer, with_product
from tallyhouse.warehouse.store import Staging


def get_line_details(staging: Staging) -> DataFrame:
    """Return all order lines enriched with order date, customer name and product details."""
    lines = staging.order_items.drop("discount_percent")
    orders = with_customer(
        staging.orders.select("order_id", "customer_id", "order_date"),
        staging,
        "customer_name",
    )
    enriched_lines = with_product(
        lookup_join(lines, orders, "order_id"), staging, "product_name", "category"
    )
    return enriched_lines.select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_name",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "line_total",
    )


def summarize_amounts_by_status(staging: Staging) -> DataFrame:
    """Compute summary statistics and exact percentiles of order amounts by status."""
    orders = staging.orders
    amount_column = "total_amount"
    stats = orders.groupBy("order_status").agg(
        count("*").alias("total_orders"),
        F.sum(amount_column).alias("total_revenue"),
        F.min(amount_column).alias("min_value"),
        F.max(amount_column).alias("max_value"),
        safe_divide(F.sum(amount_column), count("*")).alias("mean_value"),
        var_samp(amount_column).alias("variance_value"),
        stddev_samp(amount_column).alias("stddev_value"),
    )
    return stats.join(
        compute_exact_quantiles(
            orders, amount_column, QUARTILES_AND_P95, ["order_status"]
        ),
        "order_status",
    )


def compare_to_average_order(staging: Staging) -> DataFrame:
    """Return each order's amount as a percentage of the overall average order value."""
    avg_order_value = staging.orders.agg(
        safe_divide(F.sum("total_amount"), count("*"))
    ).scalar()
    return staging.orders.select(
        "order_id",
        "total_amount",
        avg_order_value.alias("avg_order_value"),
        safe_divide(col("total_amount") * 100, avg_order_value).alias("pct_of_average"),
    )


def get_largest_orders_in_quarter(
    staging: Staging, as_of: date, threshold: Decimal, top_k: int
) -> DataFrame:
    """Return the largest completed orders above ``threshold`` in the calendar quarter containing ``as_of``."""
    quarter_start = trunc(lit(as_of), "quarter")
    in_quarter = (col("order_date") >= quarter_start) & (
        col("order_date") < add_months(quarter_start, 3)
    )
    large_orders = (
        filter_completed_orders(staging.orders)
        .filter(in_quarter & (col("total_amount") > threshold))
        .drop("order_status")
    )
    return get_top_k(
        large_orders, [desc("total_amount"), "order_id"], top_k, "amount_rank"
    )
