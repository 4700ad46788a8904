"""Completed sales facts at order and line item grain, used by the marts and analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizing import hash_repartition_bounded
from tallyhouse.warehouse.model import filter_completed_orders, line_revenue
from tallyhouse.warehouse.store import Staging


def with_line_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add each order's total ``quantity`` and unrounded ``revenue``; both are null for orders with no line items.

    Line items are aggregated first, so the join is one-to-one and cannot fan out order amounts.
    """
    totals = order_items.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(line_revenue()).alias("revenue")
    )
    return orders.join(totals, "order_id", "left")


def get_order_sales(staging: Staging) -> DataFrame:
    """Return one row per completed order, including orders with no line items."""
    order_items = (
        staging.order_items
    )  # Access first so that its two parent tables are staged concurrently.
    return with_line_totals(
        filter_completed_orders(staging.orders).drop("order_status"), order_items
    )


def get_line_sales(staging: Staging) -> DataFrame:
    """Return one row per line item of a completed order, with its unrounded ``revenue``, order date and customer."""
    order_items = staging.order_items
    orders = filter_completed_orders(staging.orders).select(
        "order_id", "order_date", "customer_id"
    )
    hot_key_stats = staging.census("order_items")
    return lookup_join(
        order_items,
        orders,
        "order_id",
        spread_by="order_item_id",
        count_keys_in=hot_key_stats,
    ).select(*orders.columns, "product_id", "quantity", line_revenue().alias("revenue"))


def get_line_count_upper_bound(staging: Staging) -> int:
    """Return an upper bound on the row count of ``get_line_sales`` without running the join."""
    return staging.census("order_items").rows


def with_product(line_items: DataFrame, staging: Staging, *columns: str) -> DataFrame:
    """Enrich line items with the given columns from the staged products table."""
    products = staging.products.select("product_id", *columns)
    return lookup_join(
        line_items, products, "product_id", count_keys_in=staging.census("order_items")
    )


def with_customer(df: DataFrame, staging: Staging, *columns: str) -> DataFrame:
    """Enrich rows with the given columns from the staged customers table."""
    return lookup_join(
        df, staging.customers.select("customer_id", *columns), "customer_id"
    )


def aggregate_sales(
    line_items: DataFrame,
    staging: Staging,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Count distinct ``orders``, ``customers`` and ``products`` and sum the measures for each group.

    Three distinct counts in one aggregation would expand each line item into four rows, two of which gain little from
    partial aggregation. Instead, each item yields one order row and one product row. An order has one customer, so
    customers are counted from the order rows. It also has one date, so partitioning by date reduces hot key skew.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    order_struct = struct(col("customer_id").alias("owner"), "order_id", *measures)
    product_struct = struct(
        col("product_id").alias("owner"), *map(lit(None).alias, ["order_id", *measures])
    )
    daily_group_cols = dict.fromkeys([*group_cols, "order_date"])
    exploded_df = line_items.select(
        *daily_group_cols, inline(array(order_struct, product_struct))
    )
    is_order = col("is_order")
    return (
        hash_repartition_bounded(
            exploded_df, 2 * get_line_count_upper_bound(staging), "order_date", "owner"
        )
        .groupBy(*daily_group_cols, "owner", "order_id")
        .agg(*sum_exprs)
        .groupBy(*group_cols, "owner", col("order_id").isNotNull().alias("is_order"))
        .agg(count("order_id").alias("orders"), *sum_exprs)
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("orders"),
            count_if(is_order).alias("customers"),
            count_if(~is_order).alias("products"),
            *sum_exprs,
        )
    )
