"""Analytics jobs. ``data_dir`` contains either a persisted warehouse or landing tables, which are staged first."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, orders, products, revenue
from tallyhouse.analytics.segments import (
    MAX_ITERATIONS,
    RESTARTS,
    TOLERANCE,
    fit_segments,
)
from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.inputs import open_staging


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by completed revenue, with value tiers and a flag for above-average spenders."""
    return customers.rank_customers_by_revenue(open_staging(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, *, as_of: date = WAREHOUSE_AS_OF
) -> DataFrame:
    """Score each buyer from 1 (best) to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(open_staging(spark, data_dir), as_of)


def customer_rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = WAREHOUSE_AS_OF,
    segments: int = 5,
    seed: int = 42,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Segment buyers by recency, frequency and spend using k-means instead of fixed quintiles."""
    rfm_values = customers.compute_rfm_values(open_staging(spark, data_dir), as_of)
    return fit_segments(rfm_values, segments, seed, restarts, max_iterations, tolerance)


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's first and last order, mean gap between orders and predicted next order date."""
    return customers.compute_lifetime_metrics(open_staging(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly signup cohorts by size, revenue and share of repeat buyers."""
    return customers.summarize_cohorts(open_staging(spark, data_dir))


def customer_purchase_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's purchases and flag multi-category buyers."""
    return customers.summarize_purchase_patterns(open_staging(spark, data_dir))


def customer_namesake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate accounts by pairing customers with the same name and country."""
    return customers.find_duplicate_customer_pairs(open_staging(spark, data_dir))


def customer_namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customers with the same name and country to their group's lowest id, one row per customer, not per pair."""
    return customers.find_duplicate_customer_groups(open_staging(spark, data_dir))


def customers_without_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = WAREHOUSE_AS_OF
) -> DataFrame:
    """List the customers who signed up but never ordered."""
    return customers.find_customers_without_orders(open_staging(spark, data_dir), as_of)


def top_customers_by_category(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Find the highest-spending customers in each product category."""
    return customers.get_top_spenders_by_category(open_staging(spark, data_dir), top)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer segments by size, mean orders and mean revenue."""
    return customers.compute_segment_averages(open_staging(spark, data_dir))


def segment_country_revenue(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Find the top customer segment and country combinations by revenue."""
    return customers.get_top_segment_countries(open_staging(spark, data_dir), top)


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table of all order lines with order, customer and product details for analysts."""
    return orders.get_line_details(open_staging(spark, data_dir))


def order_value_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's amount as a percentage of the average order value."""
    return orders.compare_to_average_order(open_staging(spark, data_dir))


def top_orders_of_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = WAREHOUSE_AS_OF,
    above: Decimal = Decimal(1000),
    top: int = 20,
) -> DataFrame:
    """List the largest completed orders above an amount threshold in the quarter of the reporting date."""
    return orders.get_largest_orders_in_quarter(
        open_staging(spark, data_dir), as_of, above, top
    )


def category_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and revenue per product, with a subtotal per category and the grand total."""
    return products.compute_revenue_rollup(open_staging(spark, data_dir))


def product_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rank and dense rank by price, overall and within its category."""
    return products.rank_products_by_price(open_staging(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time sales and profit margin per product category."""
    return products.summarize_category_sales(open_staging(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Find the top products by completed revenue."""
    return products.get_best_sellers(open_staging(spark, data_dir), top)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase counts and association confidence in both directions for product recommendations."""
    return products.compute_product_affinity(open_staging(spark, data_dir))


def priciest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most expensive products in each category and compare their prices with the Books category."""
    most_expensive = products.get_most_expensive_by_category(
        open_staging(spark, data_dir), "Books"
    )
    return most_expensive.withColumnsRenamed(
        {"above_all": "above_all_books", "above_any": "above_any_book"}
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category with its hierarchy level and path from the root."""
    return products.build_category_tree(read_table(spark, data_dir, "categories"))


def executive_dashboard(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Combine totals, top customers and products, category and monthly revenue, and segment sizes in one table."""
    return revenue.build_dashboard(open_staging(spark, data_dir), top)


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order amounts by status, with exact percentiles."""
    return orders.summarize_amounts_by_status(open_staging(spark, data_dir))


def revenue_growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show monthly completed revenue and its month-over-month change."""
    return revenue.compute_monthly_growth(open_staging(spark, data_dir))


def revenue_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show daily completed revenue with its running total and moving average."""
    return revenue.compute_cumulative_revenue(open_staging(spark, data_dir))
