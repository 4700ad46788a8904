"""Join orders to customers and products. ``customers`` must always have one profile per customer id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import (
    finite_or_null,
    money,
    nan_as_null,
    coalesce_zero,
)
from tallyhouse.functions.text import standardize
from tallyhouse.operators.joins import lookup_join, match_join
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.ranking import get_top_k_per_group
from tallyhouse.operators.steps import lookup_step_below
from tallyhouse.shop.feed import is_completed

# Two-letter codes for the countries where the shop operates.
COUNTRY_CODES = {
    "USA": "US",
    "UK": "GB",
    "Germany": "DE",
    "France": "FR",
    "Canada": "CA",
    "Japan": "JP",
    "Australia": "AU",
}
UNKNOWN, UNKNOWN_CODE = "Unknown", "UNKNOWN"

DAYS_PER_YEAR = 365


def enrich_orders(
    feed: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    join_strategy: str | None = None,
) -> DataFrame:
    """Enrich every order with its customer, product and shop country code, using defaults for unmatched lookups."""
    code_map = map_from_arrays(
        lit(list(COUNTRY_CODES)), lit(list(COUNTRY_CODES.values()))
    )
    country_code = coalesce(
        try_element_at(code_map, col("country")), lit(UNKNOWN_CODE)
    ).alias("country_code")
    orders = feed.select(
        "record_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
        country_code,
    )
    profiles = customers.select(
        "customer_id",
        col("name").alias("customer_name"),
        "country",
        col("tier").alias("customer_tier"),
    )
    with_customer = lookup_join(
        orders, profiles, "customer_id", "left", strategy=join_strategy
    )
    return (
        lookup_join(with_customer, catalog, "product_id", "left", count_keys_in=feed)
        .fillna(
            UNKNOWN,
            ["customer_name", "country", "customer_tier", "product_name", "category"],
        )
        .select(
            "record_id",
            "order_id",
            "order_date",
            *profiles.columns,
            "country_code",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "amount",
            (col("quantity") * col("unit_price")).alias("calculated_amount"),
        )
    )


def get_repeat_customer_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders of known customers who ordered more than once, with each customer's order count."""
    order_counts = feed.groupBy("customer_id").agg(
        count("order_id").alias("order_count")
    )
    repeat_customers = customers.select(
        "customer_id", col("name").alias("customer_name"), "tier"
    ).join(order_counts.filter(col("order_count") > 1), "customer_id")
    orders = lookup_join(
        feed.select("record_id", "order_id", "customer_id", "amount"),
        repeat_customers,
        "customer_id",
    )
    return orders.select("record_id", "order_id", *repeat_customers.columns, "amount")


def get_top_orders_per_tier(
    feed: DataFrame, customers: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` completed orders by amount in each customer tier, with a running total."""
    orders = feed.filter(is_completed()).select(
        "record_id", "order_id", "customer_id", money("amount").alias("amount")
    )
    with_tier = lookup_join(
        orders.dropna(subset="amount"),
        customers.select("customer_id", "name", "tier"),
        "customer_id",
    )
    top_orders = get_top_k_per_group(
        with_tier, ["tier"], [desc("amount"), "record_id"], top_k, "tier_rank"
    )
    return top_orders.select(
        "tier",
        "tier_rank",
        "record_id",
        "order_id",
        col("name").alias("customer_name"),
        "amount",
        F.sum("amount")
        .over(Window.partitionBy("tier").orderBy("tier_rank"))
        .alias("running_total"),
    )


def join_profiles(feed: DataFrame, profiles: DataFrame, how: str = "full") -> DataFrame:
    """Join orders to all profile rows on customer id using ``how``; semi and anti joins return only order columns."""
    orders = feed.select("record_id", "order_id", "customer_id")
    joined = match_join(
        orders, profiles.select("row_id", "customer_id", "name"), "customer_id", how
    )
    if how in ("semi", "anti"):
        return joined.select(orders.columns)
    match_kind = when(col("row_id").isNull(), "order_only").when(
        col("record_id").isNull(), "customer_only"
    )
    return joined.select(
        "record_id",
        "row_id",
        match_kind.otherwise("both").alias("match_kind"),
        "customer_id",
        "order_id",
        col("name").alias("customer_name"),
    )


def get_large_domestic_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders placed in the customer's home country that exceed the customer's daily income.

    Country comparison ignores case and spacing, and blank countries never match.
    """
    orders = feed.select(
        "record_id",
        "order_id",
        "customer_id",
        "country",
        finite_or_null("amount").alias("amount"),
    )
    incomes = customers.select(
        "customer_id",
        standardize("country").alias("home"),
        (finite_or_null("salary") / DAYS_PER_YEAR).alias("daily_income"),
    )
    is_domestic = (col("home") != "") & (standardize("country") == col("home"))
    is_large = (col("daily_income") > 0) & (col("amount") > col("daily_income"))
    # A shuffle hash join avoids sorting the orders; the income rows are narrow, so each task's hash table stays small.
    joined = lookup_join(
        orders, incomes, "customer_id", spread_by="record_id", strategy="shuffle_hash"
    )
    return joined.filter(is_domestic & is_large).select(*orders.columns, "daily_income")


def summarize_cheaper_products(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each order, count the products priced below its amount and return the most expensive one.

    The catalog is aggregated to distinct prices with cumulative counts, and each order looks up the nearest lower price.
    """
    prices = (
        catalog.filter(nan_as_null("unit_price").isNotNull())
        .groupBy(col("unit_price").alias("best_price"))
        .agg(count("*").alias("products"), F.min("product_id").alias("best_product_id"))
    )
    cumulative_counts = with_running_sums(
        prices, ["best_price"], {"cheaper": "products"}
    )
    price_lookup = cumulative_counts.select("best_price", "best_product_id", "cheaper")
    orders = feed.select("record_id", nan_as_null("amount").alias("amount"))
    return lookup_step_below(orders, "amount", price_lookup, "best_price").select(
        "record_id",
        coalesce_zero("cheaper").alias("cheaper_products"),
        "best_product_id",
        "best_price",
    )
