"""Sales reports built from the order feed. All order statuses are included unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    month,
    struct,
    when,
    year,
)

from tallyhouse.functions.numbers import (
    growth_percentage,
    coalesce_zero,
    percentage,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.operators.ranking import get_top_k_per_group
from tallyhouse.operators.reshape import (
    cube_levels,
    level_name,
    pivot_table,
    rollup_levels,
    union_by_name,
    compute_subtotals,
)
from tallyhouse.operators.statistics import compute_mode
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.shop.feed import is_completed, total, cast_feed_types
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.sinks import replace_table

DIMENSIONS = ("country", "category", "channel")

_SUMMARY, _DAILY = "summary", "order_date"
_TOP_SECTIONS = {"product_id": "top_product", "customer_id": "top_customer"}


def _get_top_ids(orders: DataFrame, top_k: int) -> list[tuple[str, list[str]]]:
    """Return the ``top_k`` product ids and customer ids by revenue, using a single scan."""
    revenue = (
        orders.unpivot("amount", list(_TOP_SECTIONS), "column", "id")
        .dropna(subset="id")
        .groupBy("column", "id")
        .agg(total().alias("revenue"))
    )
    top_rows = get_top_k_per_group(
        revenue, ["column"], [desc("revenue"), "id"], top_k
    ).collect()
    return [
        (column, [row.id for row in top_rows if row.column == column])
        for column in _TOP_SECTIONS
    ]


def build_sales_sections(feed: DataFrame, top_k: int) -> DataFrame:
    """Compute the same sales metrics overall, per dimension, per day, and for the top products and customers.

    The top ids are selected first to avoid distinct counts for all other products and customers. Orders are
    pre-aggregated to sums and distinct ids per combination of labels before being unpivoted into sections.
    """
    orders = cast_feed_types(feed)
    top_labels = {
        _TOP_SECTIONS[name]: when(col(name).isin(ids), col(name))
        for name, ids in _get_top_ids(orders, top_k)
    }
    orders = orders.withColumns({_SUMMARY: lit("all"), **top_labels})
    # Dates are grouped separately: their high cardinality would cancel out the benefit of pre-aggregation.
    grouping_sets = ((_SUMMARY, *DIMENSIONS, *top_labels), (_DAILY,))

    def unpivot_sections(df: DataFrame, labels: Sequence[str]) -> DataFrame:
        with_string_labels = df.withColumns(
            {name: col(name).cast("string") for name in labels}
        )
        unpivoted = with_string_labels.unpivot(
            [name for name in df.columns if name not in labels],
            labels,
            "section",
            "label",
        )
        return unpivoted.filter(
            col("label").isNotNull() | ~col("section").isin(*top_labels)
        )

    def aggregate_totals(labels: Sequence[str]) -> DataFrame:
        counts = count("*").alias("orders"), count("amount").alias("amounts")
        totals = F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
        return unpivot_sections(orders.groupBy(*labels).agg(*counts, *totals), labels)

    def mark_distinct_ids(
        id_column: str, count_column: str, labels: Sequence[str]
    ) -> DataFrame:
        pairs = unpivot_sections(
            orders.select(*labels, id_column).dropna(subset=id_column).distinct(),
            labels,
        )
        return (pairs.distinct() if len(labels) > 1 else pairs).select(
            "section", "label", lit(1).alias(count_column)
        )

    partial_aggregates = [
        create_literal_table(
            feed.sparkSession, [(_SUMMARY, "all")], "section string, label string"
        ),
        *[aggregate_totals(labels) for labels in grouping_sets],
        *[
            mark_distinct_ids("customer_id", "customers", labels)
            for labels in grouping_sets
        ],
        *[
            mark_distinct_ids("product_id", "products", labels)
            for labels in grouping_sets
        ],
    ]
    sections = materialize(
        union_by_name(partial_aggregates)
        .groupBy("section", "label")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("orders", "customers", "products")
            ],
            sum_or_zero("quantity").alias("items_sold"),
            total().alias("revenue"),
            safe_divide(F.sum("amount"), F.sum("amounts")).alias("avg_order_value"),
        )
    )
    total_revenue = (
        sections.filter(col("section") == _SUMMARY).select("revenue").scalar()
    )
    return sections.withColumn(
        "revenue_pct", percentage("revenue", total_revenue, "decimal(20,2)")
    )


def write_sections(sections: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the country, category and daily reports, read them back, and return them with the other sections."""

    def write_section(section: str) -> DataFrame:
        section_df = sections.filter(col("section") == section)
        if section != _DAILY:
            return replace_table(section_df, f"{output_dir}/by_{section}")
        with_date = section_df.withColumn("order_date", col("label").cast("date"))
        return replace_table(with_date, f"{output_dir}/by_day", ["order_date"]).drop(
            "order_date"
        )

    written = run_concurrently(
        sections.sparkSession, ("country", "category", _DAILY), write_section
    )
    return union_by_name(
        [sections.filter(~col("section").isin(*written)), *written.values()]
    )


def compute_category_statistics(feed: DataFrame) -> DataFrame:
    """Compute each category's channel split, quantity-weighted mean price, top product, and first and last amounts."""
    is_online = col("channel") == "Online"
    is_store = col("channel") == "Store"
    priced_quantity = when(col("price").isNotNull(), col("quantity"))
    arrival_key = struct("received_at", "record_id", "amount")
    totals = (
        cast_feed_types(feed)
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            count_if(is_online).alias("online_orders"),
            count_if(is_store).alias("store_orders"),
            total(when(is_online, col("amount"))).alias("online_revenue"),
            total(when(is_store, col("amount"))).alias("store_revenue"),
            safe_divide(
                F.sum(col("price") * priced_quantity), F.sum(priced_quantity)
            ).alias("weighted_avg_price"),
            F.min(arrival_key)["amount"].alias("first_amount"),
            F.max(arrival_key)["amount"].alias("last_amount"),
        )
    )
    top_products = compute_mode(feed, "product_id", ["category"]).toDF(
        "its_category", "top_product_id", "its_orders"
    )
    return totals.join(
        top_products, col("category").eqNullSafe(col("its_category")), "left"
    ).select(
        *totals.columns[:-2],
        "top_product_id",
        coalesce_zero("its_orders").alias("top_product_orders"),
        "first_amount",
        "last_amount",
    )


def build_revenue_cube(feed: DataFrame) -> DataFrame:
    """Build a cube of orders and revenue over the dimensions, expanding base aggregates rather than raw rows."""
    base_totals = (
        cast_feed_types(feed)
        .groupBy(*DIMENSIONS)
        .agg(count("*").alias("orders"), total().alias("revenue"))
    )
    cube = compute_subtotals(
        base_totals,
        cube_levels(DIMENSIONS),
        {"orders": F.sum("orders"), "revenue": total("revenue")},
    )
    in_rollup = col("grouped_by").isin(
        [level_name(level) for level in rollup_levels(DIMENSIONS)]
    )
    return cube.select(
        "grouped_by", *DIMENSIONS, in_rollup.alias("in_rollup"), "orders", "revenue"
    )


def pivot_countries_by_category(
    feed: DataFrame, categories: Sequence[str] | None
) -> DataFrame:
    """Pivot orders and revenue by category, with one row per country. ``None`` selects all categories."""
    pivoted = pivot_table(
        cast_feed_types(feed),
        ["country"],
        "category",
        {"orders": count("*"), "revenue": total()},
        categories,
    )
    names = [name.lower() for name in pivoted.columns]
    unique_names = [
        f"{name}_{index}" if name in names[:index] else name
        for index, name in enumerate(names)
    ]
    return pivoted.toDF(*unique_names)


def compute_yoy_growth(feed: DataFrame) -> DataFrame:
    """Compare each country's monthly completed revenue with the same month of the latest earlier year with data."""
    monthly_revenue = (
        cast_feed_types(feed)
        .filter(is_completed())
        .groupBy(
            "country",
            year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
        )
        .agg(total().alias("revenue"))
        .dropna(subset="order_year")
    )
    yoy_window = Window.partitionBy("country", "order_month").orderBy("order_year")
    with_prev_year = monthly_revenue.withColumn(
        "prev_year_revenue", lag("revenue").over(yoy_window)
    )
    return with_prev_year.withColumn(
        "growth_pct", growth_percentage("revenue", "prev_year_revenue")
    )


def build_daily_revenue_series(feed: DataFrame) -> DataFrame:
    """Aggregate completed revenue by country, category and day, excluding orders with a null key or amount."""
    keys = ["country", "category", "order_date"]
    daily_revenue = (
        cast_feed_types(feed)
        .filter(is_completed())
        .groupBy(keys)
        .agg(F.sum("amount").alias("revenue"))
    )
    return daily_revenue.dropna()
