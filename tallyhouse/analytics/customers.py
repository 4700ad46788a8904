"""Customer analytics: revenue rankings, RFM scores, cohorts and duplicate detection.

Orders are always aggregated per customer before the join to customers, so high-volume customers do not skew it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.arrays import coalesce_empty
from tallyhouse.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.operators.pairs import generate_member_pairs
from tallyhouse.operators.ranking import (
    ntile_from_position,
    get_top_k,
    get_top_k_per_group,
    with_ntiles,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.warehouse.model import (
    round_to_cents,
    filter_completed_orders,
    is_completed,
)
from tallyhouse.warehouse.sales import get_line_sales, with_product
from tallyhouse.warehouse.store import Staging

QUINTILES = 5
MIN_MULTI_CATEGORY_COUNT = 3

_DUPLICATE_MATCH_KEYS = ["customer_name", "country"]


def _aggregate_completed_orders(staging: Staging) -> DataFrame:
    return (
        filter_completed_orders(staging.orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _get_customers_with_totals(staging: Staging) -> DataFrame:
    """Return all customers with their order totals, which are null for customers with no completed orders."""
    return staging.customers.join(
        _aggregate_completed_orders(staging), "customer_id", "left"
    )


def rank_customers_by_revenue(staging: Staging) -> DataFrame:
    """Return each customer's order totals across all statuses, with buyers ranked and tiered by completed revenue."""
    totals = staging.orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum(when(is_completed(), col("total_amount"))).alias("completed_revenue"),
    )
    customers = staging.customers.select(
        "customer_id", "customer_name", "customer_segment"
    )
    revenue = col("completed_revenue")
    ranked = number_rows(
        customers.join(totals, "customer_id", "left"),
        [revenue.desc_nulls_last(), "customer_id"],
    )

    buyer_count, overall_revenue = ranked.agg(
        count(revenue), sum_or_zero(revenue)
    ).first()
    rank = when(revenue.isNotNull(), col("position"))
    quintile = ntile_from_position(rank, lit(buyer_count), QUINTILES)
    tier = (
        when(quintile == 1, "High")
        .when(quintile == QUINTILES, "Low")
        .when(rank.isNotNull(), "Medium")
    )
    return ranked.select(
        *customers.columns,
        coalesce_zero("orders").alias("total_orders"),
        "total_revenue",
        safe_divide("total_revenue", "orders").alias("avg_order_value"),
        revenue,
        rank.alias("revenue_rank"),
        tier.alias("value_tier"),
        (revenue * buyer_count > overall_revenue).alias("above_average"),
    )


def compute_rfm_values(staging: Staging, as_of: date) -> DataFrame:
    """Compute each buyer's recency (days since last order), frequency (order count) and monetary value (spend)."""
    return _aggregate_completed_orders(staging).select(
        "customer_id",
        datediff(lit(as_of), "last_order_date").alias("recency_days"),
        col("total_orders").alias("frequency"),
        col("total_revenue").alias("monetary"),
    )


def compute_rfm_scores(staging: Staging, as_of: date) -> DataFrame:
    """Return RFM values with their quintile scores (1 is best). Ties are broken by ascending customer id."""
    sort_keys = {
        "r_score": col("recency_days"),
        "f_score": -col("frequency"),
        "m_score": -col("monetary"),
    }
    orderings = {
        score: [sort_key, "customer_id"] for score, sort_key in sort_keys.items()
    }
    scored = with_ntiles(
        materialize(compute_rfm_values(staging, as_of)), orderings, QUINTILES
    )
    return staging.customers.select("customer_id", "customer_name").join(
        scored, "customer_id"
    )


def compute_lifetime_metrics(staging: Staging) -> DataFrame:
    """Return each buyer's first and last order, and predict the next order date from the mean gap between orders."""
    order_key = struct("order_date", "order_id")
    buyers = (
        filter_completed_orders(staging.orders)
        .groupBy("customer_id")
        .agg(
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    lifetime_days = datediff("last.order_date", "first.order_date")
    mean_gap_days = safe_divide(lifetime_days, col("total_orders") - 1)
    return buyers.select(
        "customer_id",
        col("first.order_id").alias("first_order_id"),
        col("first.order_date").alias("first_order_date"),
        col("last.order_id").alias("last_order_id"),
        col("last.order_date").alias("last_order_date"),
        lifetime_days.alias("lifetime_days"),
        "total_orders",
        "total_revenue",
        mean_gap_days.alias("mean_gap_days"),
        date_add("last.order_date", F.round(mean_gap_days).cast("int")).alias(
            "predicted_next_order"
        ),
    )


def summarize_cohorts(staging: Staging) -> DataFrame:
    """Compute customer count, revenue and repeat buyers for each monthly signup cohort."""
    cohort_size = count("*")
    revenue = sum_or_zero("total_revenue")
    repeat_count = count_if(col("total_orders") >= 2)
    return (
        _get_customers_with_totals(staging)
        .groupBy(trunc("signup_date", "month").alias("cohort_month"))
        .agg(
            cohort_size.alias("customers"),
            round_to_cents(revenue).alias("total_revenue"),
            safe_divide(revenue, cohort_size).alias("revenue_per_customer"),
            repeat_count.alias("repeat_customers"),
            safe_divide(repeat_count * 100, cohort_size).alias("retention_pct"),
        )
    )


def summarize_purchase_patterns(staging: Staging) -> DataFrame:
    """Summarize each buyer's orders, spend, distinct products and purchased categories.

    Products are counted rather than collected, so the only array per buyer is bounded by the number of categories.
    """
    customer_products = (
        get_line_sales(staging).select("customer_id", "product_id").distinct()
    )
    purchase_stats = (
        with_product(customer_products, staging, "category")
        .groupBy("customer_id")
        .agg(
            count("*").alias("products"),
            sort_array(collect_set("category")).alias("categories"),
        )
    )
    categories = coalesce_empty("categories")
    return (
        _aggregate_completed_orders(staging)
        .join(purchase_stats, "customer_id", "left")
        .select(
            "customer_id",
            "total_orders",
            "total_revenue",
            safe_divide("total_revenue", "total_orders").alias("avg_order_value"),
            coalesce_zero("products").alias("distinct_products"),
            categories.alias("categories"),
            (size(categories) >= MIN_MULTI_CATEGORY_COUNT).alias("is_multi_category"),
        )
    )


def get_top_spenders_by_category(staging: Staging, top_k: int) -> DataFrame:
    """Return the top customers per category by unrounded spend. Ties are broken by ascending customer id."""
    spend = (
        with_product(get_line_sales(staging), staging, "category")
        .groupBy("category", "customer_id")
        .agg(F.sum("revenue").alias("spend"))
    )
    top_spenders = get_top_k_per_group(
        spend, ["category"], [desc("spend"), "customer_id"], top_k, "category_rank"
    )
    return top_spenders.join(staging.customers, "customer_id").select(
        "category",
        "category_rank",
        "customer_id",
        "customer_name",
        round_to_cents("spend").alias("total_spent"),
    )


def compute_segment_averages(staging: Staging) -> DataFrame:
    """Compute customer count, mean orders and mean revenue per segment, counting non-buyers as zero in the means."""
    return (
        _get_customers_with_totals(staging)
        .groupBy("customer_segment")
        .agg(
            count("*").alias("total_customers"),
            safe_divide(sum_or_zero("total_orders"), count("*")).alias("avg_orders"),
            safe_divide(sum_or_zero("total_revenue"), count("*")).alias("avg_revenue"),
        )
    )


def get_top_segment_countries(staging: Staging, top_k: int) -> DataFrame:
    """Return the top segment and country combinations by revenue."""
    totals = (
        staging.customers.join(_aggregate_completed_orders(staging), "customer_id")
        .groupBy("customer_segment", "country")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            round_to_cents(F.sum("total_revenue")).alias("total_revenue"),
        )
    )
    return get_top_k(
        totals,
        [desc("total_revenue"), "customer_segment", "country"],
        top_k,
        "revenue_rank",
    )


def _get_named_customers(staging: Staging) -> DataFrame:
    return staging.customers.filter(col("customer_name") != "").select(
        "customer_id", *_DUPLICATE_MATCH_KEYS
    )


def find_duplicate_customer_pairs(staging: Staging) -> DataFrame:
    """Return all pairs of customers with the same name and country.

    ``find_duplicate_customer_groups`` returns the same information in linear space.
    """
    pairs = generate_member_pairs(
        _get_named_customers(staging), _DUPLICATE_MATCH_KEYS, "customer_id"
    )
    return pairs.select(
        col("low").alias("customer_id_1"),
        col("high").alias("customer_id_2"),
        *_DUPLICATE_MATCH_KEYS,
    )


def find_duplicate_customer_groups(staging: Staging) -> DataFrame:
    """Return customers who share a name and country, each with their group's size and lowest customer id."""
    customers = _get_named_customers(staging)
    groups = customers.groupBy(_DUPLICATE_MATCH_KEYS).agg(
        F.min("customer_id").alias("first_customer_id"), count("*").alias("namesakes")
    )
    duplicates = lookup_join(
        customers, groups.filter(col("namesakes") > 1), _DUPLICATE_MATCH_KEYS
    )
    return duplicates.select(*customers.columns, "first_customer_id", "namesakes")


def find_customers_without_orders(staging: Staging, as_of: date) -> DataFrame:
    """Return customers with no orders of any status, along with the number of days since signup."""
    inactive_customers = staging.customers.join(
        staging.orders.select("customer_id").distinct(), "customer_id", "anti"
    )
    days = datediff(lit(as_of), "signup_date")
    return inactive_customers.select(
        "customer_id",
        "customer_name",
        "email",
        "signup_date",
        days.alias("days_since_signup"),
    )
