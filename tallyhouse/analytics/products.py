"""Product analytics: sales, price rankings, product affinity and the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    size,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero, safe_divide
from tallyhouse.operators.hierarchy import PATH_SEPARATOR, build_root_paths
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pairs import generate_member_pairs
from tallyhouse.operators.ranking import get_top_k, with_rank_statistics
from tallyhouse.operators.reshape import rollup_levels, compute_subtotals
from tallyhouse.plans.scratch import materialize_unless_small
from tallyhouse.plans.sizing import hash_repartition_bounded
from tallyhouse.warehouse.model import round_to_cents
from tallyhouse.warehouse.sales import (
    get_line_sales,
    get_line_count_upper_bound,
    aggregate_sales,
    with_product,
)
from tallyhouse.warehouse.store import Staging


def summarize_category_sales(staging: Staging) -> DataFrame:
    """Compute all-time sales and margin for every catalog category, including those with no sales."""
    lines = with_product(get_line_sales(staging), staging, "category", "cost")
    lines_with_cost = lines.withColumn("cost", col("cost") * col("quantity"))
    category_sales = aggregate_sales(
        lines_with_cost, staging, ["category"], ["quantity", "revenue", "cost"]
    )
    catalog_stats = staging.products.groupBy("category").agg(
        count("*").alias("listed_products"),
        safe_divide(F.sum("price"), count("*")).alias("avg_price"),
    )
    return catalog_stats.join(category_sales, "category", "left").select(
        *catalog_stats.columns,
        coalesce_zero("orders").alias("total_orders"),
        coalesce_zero("customers").alias("unique_customers"),
        coalesce_zero("products").alias("unique_products"),
        coalesce_zero("quantity").alias("total_items"),
        round_to_cents(coalesce_zero("revenue")).alias("total_revenue"),
        safe_divide((col("revenue") - col("cost")) * 100, "revenue").alias(
            "margin_pct"
        ),
    )


def get_best_sellers(staging: Staging, top_k: int) -> DataFrame:
    """Return the top products by revenue. Only the top rows are joined to the products table."""
    totals = (
        hash_repartition_bounded(
            get_line_sales(staging),
            get_line_count_upper_bound(staging),
            "product_id",
            "order_id",
        )
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )
    top_products = get_top_k(
        totals, [desc("revenue"), "product_id"], top_k, "revenue_rank"
    )
    return top_products.join(staging.products, "product_id").select(
        "revenue_rank",
        "product_id",
        "product_name",
        "category",
        "total_orders",
        "total_quantity",
        round_to_cents("revenue").alias("total_revenue"),
    )


def compute_revenue_rollup(staging: Staging) -> DataFrame:
    """Compute units and revenue per product, per category and overall.

    Sales are pre-aggregated by product, so the rollup expands product rows rather than order lines.
    """
    aggs = {"quantity": F.sum("quantity"), "revenue": F.sum("revenue")}
    sales = (
        get_line_sales(staging)
        .groupBy("product_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    levels = rollup_levels(["category", "product_id"])
    return compute_subtotals(
        sales.join(staging.products, "product_id"),
        levels,
        {**aggs, "name": F.max("product_name")},
    ).select(
        "grouped_by",
        "category",
        "product_id",
        when(col("product_id").isNotNull(), col("name")).alias("product_name"),
        col("quantity").alias("total_quantity"),
        round_to_cents("revenue").alias("total_revenue"),
    )


def rank_products_by_price(staging: Staging) -> DataFrame:
    """Compute each product's rank and dense rank by descending price, overall and within its category."""
    products = staging.products.select(
        "product_id", "product_name", "category", "price"
    )

    def compute_ranks(scope: str, partition_keys: list[str]) -> DataFrame:
        return with_rank_statistics(
            products.drop("product_name"), "price", partition_keys
        ).select(
            "product_id",
            (col("rows_above") + 1).alias(f"{scope}_rank"),
            (col("values_above") + 1).alias(f"{scope}_dense_rank"),
        )

    return products.join(compute_ranks("overall", []), "product_id").join(
        compute_ranks("category", ["category"]), "product_id"
    )


def compute_product_affinity(staging: Staging) -> DataFrame:
    """Count product pairs that co-occur in orders of any status, with association confidence in both directions."""
    order_products = staging.order_items.select("order_id", "product_id")
    order_counts = materialize_unless_small(
        order_products.groupBy("product_id").agg(
            count_distinct("order_id").alias("orders")
        )
    )
    pairs = (
        generate_member_pairs(order_products, "order_id", "product_id")
        .groupBy(col("low").alias("product_a"), col("high").alias("product_b"))
        .agg(count("*").alias("orders_together"))
    )
    for side in ("a", "b"):
        join_key = f"product_{side}"
        lines = order_products.withColumnRenamed("product_id", join_key)
        pairs = lookup_join(
            pairs,
            order_counts.toDF(join_key, f"orders_{side}"),
            join_key,
            count_keys_in=lines,
        )
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        safe_divide("orders_together", "orders_a").alias("confidence_a_to_b"),
        safe_divide("orders_together", "orders_b").alias("confidence_b_to_a"),
    )


def get_most_expensive_by_category(
    staging: Staging, reference_category: str
) -> DataFrame:
    """Return the most expensive products in each category, including ties.

    ``above_all`` and ``above_any`` flag whether the price exceeds all or any of the prices in ``reference_category``.
    """
    products = staging.products.select(
        "product_id", "product_name", "category", "price"
    )
    price_aggs = [F.min("price").alias("lowest"), F.max("price").alias("price")]
    price_ranges = materialize_unless_small(
        products.groupBy("category").agg(*price_aggs)
    )
    reference_range = price_ranges.filter(col("category") == reference_category)
    most_expensive = lookup_join(
        products, price_ranges.drop("lowest"), ["category", "price"], "semi"
    )
    return most_expensive.select(
        *products.columns,
        coalesce(
            col("price") > reference_range.select("price").scalar(), lit(True)
        ).alias("above_all"),
        coalesce(
            col("price") > reference_range.select("lowest").scalar(), lit(False)
        ).alias("above_any"),
    )


def build_category_tree(categories: DataFrame) -> DataFrame:
    """Return the categories reachable from a root, with their parent name, level and full path."""
    paths = build_root_paths(
        categories, "category_id", "parent_category_id", "category_name"
    )
    return categories.join(paths, "category_id").select(
        *categories.columns,
        try_element_at("path", lit(-2)).alias("parent_name"),
        size("path").alias("level"),
        array_join("path", PATH_SEPARATOR).alias("path"),
    )
