"""Jobs that process the web shop's order feed, customer export, product catalog and baskets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.series import with_changes, with_trends
from tallyhouse.periods import SHOP_AS_OF
from tallyhouse.plans.scratch import resolve_output_path
from tallyhouse.shop import (
    amounts,
    baskets,
    bucketed,
    estimates,
    exports,
    layers,
    lookups,
    reports,
    search,
)
from tallyhouse.shop.feed import ORDER_MONTH_COLUMNS, deduplicate_profiles, is_completed
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.files import FORMATS
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_table

_SERIES_KEYS = ("country", "category")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_profiles(read_table(spark, data_dir, "customer_profiles"))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_orders")


def gold_customer_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge the feed into the silver orders, and rebuild the gold table of revenue per customer and day."""
    db = Database.open(spark, database)
    layers.merge_into_silver(_read_feed(spark, data_dir), db, buckets)
    return layers.rebuild_gold(
        db, resolve_output_path(spark, output_dir, "gold_customer_daily_revenue")
    )


def orders_publish(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders with a write timestamp, partitioned by year and month, and read them back to verify."""
    return exports.publish(
        _read_feed(spark, data_dir),
        resolve_output_path(spark, output_dir, "published_orders"),
    )


def orders_export_formats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the orders as CSV, JSON lines, ORC and Parquet with four codecs, and read each output back."""
    return exports.export(
        _read_feed(spark, data_dir),
        resolve_output_path(spark, output_dir, "order_exports"),
        FORMATS,
    )


def orders_write_modes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check the overwrite, append, ignore and error save modes on one path, which ends up with the full feed."""
    feed = _read_feed(spark, data_dir)
    completed = feed.filter(is_completed())
    not_completed = feed.filter(~is_completed())
    writes = [
        (completed, "overwrite"),
        (not_completed, "overwrite"),
        (completed, "append"),
        (not_completed, "ignore"),
        (not_completed, "error"),
    ]
    return exports.write_sequentially(
        spark, writes, resolve_output_path(spark, output_dir, "written_orders")
    )


def enriched_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    join_strategy: str | None = None,
) -> DataFrame:
    """Write orders enriched with customer, product and country code, partitioned by customer country.

    ``join_strategy`` selects ``merge`` or ``shuffle_hash`` for the customer join; the default depends on table size.
    """
    feed = _read_feed(spark, data_dir)
    customers = _read_customers(spark, data_dir)
    catalog = _read_catalog(spark, data_dir)
    enriched = lookups.enrich_orders(feed, customers, catalog, join_strategy)
    return replace_table(
        enriched,
        resolve_output_path(spark, output_dir, "enriched_orders"),
        ["country"],
        verify=True,
    )


def repeat_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders of customers who ordered more than once, with each customer's order count."""
    return lookups.get_repeat_customer_orders(
        _read_feed(spark, data_dir), _read_customers(spark, data_dir)
    )


def tier_top_orders(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """List the largest completed orders of each customer tier, with a running total."""
    return lookups.get_top_orders_per_tier(
        _read_feed(spark, data_dir), _read_customers(spark, data_dir), top
    )


def order_customer_match(
    spark: SparkSession, data_dir: str, *, how: str = "full"
) -> DataFrame:
    """Full outer join orders and profiles to find unmatched rows; also supports inner, left, right, semi and anti."""
    return lookups.join_profiles(
        _read_feed(spark, data_dir),
        read_table(spark, data_dir, "customer_profiles"),
        how,
    )


def order_large_domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders placed in the customer's home country that exceed the customer's daily income."""
    return lookups.get_large_domestic_orders(
        _read_feed(spark, data_dir), _read_customers(spark, data_dir)
    )


def order_cheaper_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, count the catalog products priced below its amount and return the most expensive one."""
    return lookups.summarize_cheaper_products(
        _read_feed(spark, data_dir), _read_catalog(spark, data_dir)
    )


def bucketed_month_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    year: int = 2024,
    month: int = 1,
) -> DataFrame:
    """Write orders partitioned by month and bucketed by customer, then read one month joined to customers."""
    feed = _read_feed(spark, data_dir)
    customers = _read_customers(spark, data_dir)
    sales = bucketed.build_bucketed_sales(
        Database.open(spark, database), feed, customers, by_month=True
    )
    return bucketed.get_orders_for_month(sales, year, month)


def bucketed_tier_sales(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Write orders and customers with matching bucketing, then report orders, sales and customers per tier."""
    feed = _read_feed(spark, data_dir)
    customers = _read_customers(spark, data_dir)
    return bucketed.aggregate_by_tier(
        bucketed.build_bucketed_sales(Database.open(spark, database), feed, customers)
    )


def city_customer_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    use_buckets: bool = True,
    cities: Sequence[str] = ("Hanoi", "HCM"),
    min_age: int = 25,
    top: int = 100,
) -> DataFrame:
    """Rank the top customers in the given cities by completed revenue, with their share of the city's revenue."""
    feed = _read_feed(spark, data_dir).select(*bucketed.RANKED_ORDER_COLUMNS)
    catalog = _read_catalog(spark, data_dir)
    customers = _read_customers(spark, data_dir).select(
        "customer_id", *bucketed.PROFILE_COLUMNS
    )
    if use_buckets:
        db = Database.open(spark, database)
        sales = bucketed.build_bucketed_sales(db, feed, customers)
        catalog = bucketed.write_bucketed_products(db, catalog)
    else:
        sales = bucketed.build_unbucketed_sales(feed, customers)
    return bucketed.get_top_customers_per_city(sales, catalog, cities, min_age, top)


def sales_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Report sales overall, by country, category, channel and day, and for the top products and customers."""
    sections = reports.build_sales_sections(_read_feed(spark, data_dir), top)
    return reports.write_sections(
        sections, resolve_output_path(spark, output_dir, "sales_report")
    )


def category_order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's channel split, weighted mean price, most ordered product, and first and last order."""
    return reports.compute_category_statistics(_read_feed(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders and revenue by country, category and channel, with labelled grouping levels."""
    return reports.build_revenue_cube(_read_feed(spark, data_dir))


def revenue_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    categories: Sequence[str] = ("Electronics", "Clothing", "Books"),
) -> DataFrame:
    """Write orders and revenue per country, pivoted by category; an empty list selects all categories."""
    pivoted = reports.pivot_countries_by_category(
        _read_feed(spark, data_dir), categories or None
    )
    return replace_table(
        pivoted, resolve_output_path(spark, output_dir, "countries_by_categories")
    )


def revenue_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each country's monthly completed revenue."""
    return reports.compute_yoy_growth(_read_feed(spark, data_dir))


def daily_series_trends(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write running totals, moving averages and cumulative shares of daily revenue per country and category."""
    trends = with_trends(
        reports.build_daily_revenue_series(_read_feed(spark, data_dir)),
        _SERIES_KEYS,
        "order_date",
        "revenue",
    )
    return replace_table(
        trends, resolve_output_path(spark, output_dir, "daily_trends"), ["country"]
    )


def daily_series_changes(
    spark: SparkSession, data_dir: str, *, streak_above: int = 1000
) -> DataFrame:
    """Report changes, gaps, record highs and streaks in daily revenue per country and category."""
    daily_revenue = reports.build_daily_revenue_series(_read_feed(spark, data_dir))
    return with_changes(
        daily_revenue, _SERIES_KEYS, "order_date", "revenue", streak_above
    )


def order_search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    page_no: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of a year's mid-priced sales in the USA and the UK, sorted by quantity descending."""
    return search.get_result_page(
        _read_feed(spark, data_dir), search.is_mid_priced_sale(year), page_no, page_size
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, *, with_exact: bool = True
) -> DataFrame:
    """Estimate distinct customer counts per country and overall, including the exact counts by default."""
    return estimates.estimate_distinct_customers(
        _read_feed(spark, data_dir), with_exact=with_exact
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of the order amounts per category and overall."""
    return estimates.estimate_amount_percentiles(_read_feed(spark, data_dir))


def sample_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    mean_draws: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Draw reproducible random samples of the orders, with and without replacement."""
    return estimates.draw_samples(
        _read_feed(spark, data_dir), fraction, mean_draws, seed
    )


def order_amount_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tax, rounded values, bounds, roots and logarithms, handling zero, negative and null amounts."""
    return amounts.derive_numeric_fields(_read_feed(spark, data_dir))


def order_user_functions(
    spark: SparkSession, data_dir: str, *, batch_wise: bool = True
) -> DataFrame:
    """Apply the sales team's Python UDFs to derive each order's amount band, discount and email parts."""
    return amounts.derive_pricing_fields(
        _read_feed(spark, data_dir), batch_wise=batch_wise
    )


def basket_order_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each basket's totals, amount band and date fields, partitioned by year and month."""
    features = baskets.derive_order_features(_read_baskets(spark, data_dir))
    return replace_table(
        features,
        resolve_output_path(spark, output_dir, "basket_features"),
        ORDER_MONTH_COLUMNS,
        verify=True,
    )


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each basket's product and price arrays into one row per line item."""
    return baskets.explode_lines(_read_baskets(spark, data_dir))


def basket_array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive array fields for each basket, and compare its products with the customer's previous basket."""
    return baskets.derive_array_fields(_read_baskets(spark, data_dir))


def basket_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the baskets into nested customer and order records."""
    return baskets.build_nested_records(_read_baskets(spark, data_dir))


def basket_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive case variants, substrings and labels from each basket's name, plus its email domain and masked email."""
    return baskets.derive_text_fields(_read_baskets(spark, data_dir))


def basket_calendar_fields(
    spark: SparkSession, data_dir: str, *, as_of: date = SHOP_AS_OF
) -> DataFrame:
    """Derive calendar fields, date offsets, period starts and formatted dates from each basket's timestamp."""
    return baskets.derive_calendar_fields(_read_baskets(spark, data_dir), as_of)
