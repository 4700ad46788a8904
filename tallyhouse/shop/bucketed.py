"""Reports on orders with a matching customer. Results are identical for bucketed and unbucketed tables.

``sales_df`` is the orders joined to their customer's ``PROFILE_COLUMNS``. Spark applies each report's predicate
pushdown and column pruning through that join, down to the partitions and files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from tallyhouse.functions.numbers import MONEY_TOTAL, safe_divide
from tallyhouse.operators.bucketing import BucketedPair
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import get_top_k_per_group_with_ties
from tallyhouse.plans.scratch import materialize
from tallyhouse.shop.feed import (
    ORDER_MONTH_COLUMNS,
    is_completed,
    mean,
    total,
    cast_feed_types,
    with_order_month,
)
from tallyhouse.sources.catalog import Database, compute_bucket_count

PROFILE_COLUMNS = ("name", "age", "city", "tier")
RANKED_ORDER_COLUMNS = (
    "record_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "price",
    "amount",
    "status",
)


def build_unbucketed_sales(feed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Join orders to customers directly, without writing bucketed tables."""
    return lookup_join(
        feed_df,
        customers_df.select("customer_id", *PROFILE_COLUMNS),
        "customer_id",
        spread_by="record_id",
    )


def build_bucketed_sales(
    database: Database,
    feed_df: DataFrame,
    customers_df: DataFrame,
    *,
    by_month: bool = False,
) -> DataFrame:
    """Write orders and customers as co-bucketed tables and join them, optionally partitioning orders by month."""
    suffix = "_monthly" if by_month else ""
    tables = BucketedPair(
        database, f"orders{suffix}", f"customers{suffix}", "customer_id"
    )
    tables.store(
        with_order_month(feed_df), customers_df, ORDER_MONTH_COLUMNS if by_month else ()
    )
    return tables.join(PROFILE_COLUMNS)


def write_bucketed_products(database: Database, products_df: DataFrame) -> DataFrame:
    """Write the product catalogue bucketed by ``product_id`` and read it back unbucketed.

    With a bucketed scan, a join would shuffle all orders to match the small bucket count, limiting parallelism.
    """
    database.write_bucketed(
        "products", products_df, "product_id", compute_bucket_count(products_df)
    )
    return database.read_unbucketed("products")


def get_orders_for_month(sales_df: DataFrame, year: int, month: int) -> DataFrame:
    """Return one month's orders with customer details. Partition pruning applies to tables partitioned by month."""
    return sales_df.filter(
        (col("order_year") == year) & (col("order_month") == month)
    ).select(
        "record_id",
        "order_id",
        col("name").alias("customer_name"),
        "amount",
        col("country").alias("order_country"),
        col("tier").alias("customer_tier"),
        "status",
    )


def aggregate_by_tier(sales_df: DataFrame) -> DataFrame:
    """Return the order count, total sales, average order value and distinct customer count per tier."""
    return (
        cast_feed_types(sales_df)
        .groupBy("tier")
        .agg(
            count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_sales"),
            mean().alias("avg_order_value"),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )


def get_top_customers_per_city(
    sales_df: DataFrame,
    products_df: DataFrame,
    cities: Sequence[str],
    min_age: int,
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` customers by revenue in each given city, including ties, with their revenue share.

    Only completed orders for products in ``products_df`` by customers aged at least ``min_age`` are counted.
    """
    filtered_df = sales_df.filter(
        is_completed() & col("city").isin(*cities) & (col("age") >= min_age)
    )
    matched_df = lookup_join(
        filtered_df,
        products_df.select("product_id"),
        "product_id",
        "semi",
        spread_by="record_id",
    )
    customer_totals_df = materialize(
        cast_feed_types(matched_df)
        .groupBy("customer_id", "name", "city", "tier")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("product_id").alias("unique_products"),
            total().alias("total_revenue"),
            mean().alias("avg_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    city_totals_df = customer_totals_df.groupBy("city").agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("city_total_revenue")
    )
    top_customers_df = get_top_k_per_group_with_ties(
        customer_totals_df, ["city"], "total_revenue", top_k, "rank_in_city"
    )
    # Safe to broadcast: there is at most one row per requested city.
    return top_customers_df.join(broadcast(city_totals_df), "city").select(
        *top_customers_df.columns,
        "city_total_revenue",
        safe_divide(col("total_revenue") * 100, "city_total_revenue").alias(
            "revenue_percentage"
        ),
    )
