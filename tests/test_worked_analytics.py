"""Test the analytics jobs against hand-calculated results on a small warehouse. All customers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.analytics import jobs
from tallyhouse.warehouse.jobs import mart_daily_category, stage_order_items
from tests.awkward_tables import write_tables
from tests.support import get_physical_plan, collect_sorted_rows

LANDED = date(2025, 1, 1)
JUNE = date(2025, 6, 30)
DECEMBER = date(2025, 12, 21)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Stage six customers with completed orders (including ties), one with only a cancelled order, one with none."""
    names = ["ada quill", " ADA\tQUILL", "bo", "cy", "di", "ed", "flo", "ada quill"]
    customers = [
        (
            n,
            name,
            f"c{n}@mail.example",
            "UK" if n < 8 else None,
            LANDED,
            "Basic" if n < 3 else None,
            LANDED,
        )
        for n, name in enumerate(names, 1)
    ]
    product_specs = [
        ("pen", "Books", 10, 4),
        ("ink", "Books", 10, 5),
        ("kite", "Toys", 5, 5),
        ("jam", "Food", 2, 1),
    ]
    products = [
        (n, *fields, Decimal(price), Decimal(cost), LANDED)
        for n, (*fields, price, cost) in enumerate(product_specs, 1)
    ]
    order_specs = [
        (1, JUNE, 20),
        (1, DECEMBER, 30),
        (2, DECEMBER, 50),
        (3, JUNE, 10),
        (4, JUNE, 10),
        (5, JUNE, 0),
    ]
    orders = [
        (n, customer_id, day, "completed", Decimal(amount), LANDED)
        for n, (customer_id, day, amount) in enumerate(order_specs, 1)
    ]
    orders += [
        (7, 6, DECEMBER, "completed", Decimal(24), LANDED),
        (8, 7, DECEMBER, "cancelled", Decimal(99), LANDED),
    ]
    item_specs = [
        (1, 1, 1, 10),
        (1, 2, 1, 10),
        (2, 1, 2, 10),
        (2, 3, 2, 5),
        (3, 3, 6, 5),
        (3, 1, 1, 10),
        (8, 1, 9, 11),
    ]
    order_items = [
        (n, *fields, Decimal(price), Decimal(0), LANDED)
        for n, (*fields, price) in enumerate(item_specs, 1)
    ]

    rows_by_entity = {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": order_items,
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        {f"landing_{name}": rows for name, rows in rows_by_entity.items()},
    )
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    stage_order_items(spark, data_dir, output_dir=warehouse_dir)
    return warehouse_dir


def test_revenue_ranking_breaks_ties_by_lowest_id_and_above_average_is_strict(
    spark, shop
):
    columns = (
        "customer_id",
        "total_orders",
        "total_revenue",
        "revenue_rank",
        "value_tier",
        "above_average",
    )
    assert collect_sorted_rows(
        jobs.customer_revenue_ranking(spark, shop), *columns
    ) == [
        (1, 2, 50, 1, "High", True),
        (2, 1, 50, 2, "High", True),
        (3, 1, 10, 4, "Medium", False),
        (4, 1, 10, 5, "Medium", False),
        (5, 1, 0, 6, "Low", False),
        (6, 1, 24, 3, "Medium", False),
        (7, 1, 99, None, None, None),
        (8, 0, None, None, None, None),
    ]


def test_rfm_assigns_six_customers_to_five_quintiles(spark, shop):
    assert collect_sorted_rows(jobs.customer_rfm(spark, shop)) == [
        (1, "Ada Quill", 10, 2, 50, 1, 1, 1),
        (2, "Ada Quill", 10, 1, 50, 1, 1, 1),
        (3, "Bo", 184, 1, 10, 3, 2, 3),
        (4, "Cy", 184, 1, 10, 4, 3, 4),
        (5, "Di", 184, 1, 0, 5, 4, 5),
        (6, "Ed", 10, 1, 24, 2, 5, 2),
    ]


def test_dashboard_counts_only_completed_orders_with_line_items(spark, shop):
    assert collect_sorted_rows(jobs.executive_dashboard(spark, shop, top=1)) == [
        ("category", "Books", None, 50),
        ("category", "Toys", None, 40),
        ("month", "2025-06", None, 20),
        ("month", "2025-12", None, 70),
        ("segment", "Basic", None, 2),
        ("segment", "Standard", None, 6),
        ("top_customer", "Ada Quill", 1, 50),
        ("top_product", "Pen", 1, 40),
        ("total", "customers", None, 2),
        ("total", "orders", None, 3),
        ("total", "revenue", None, 90),
    ]


def test_counts_distinct_orders_and_customers_per_category_without_expand(spark, shop):
    performance_df = jobs.category_performance(spark, shop)
    assert collect_sorted_rows(performance_df) == [
        ("Books", 2, 10, 3, 2, 2, 5, 50, 58),
        ("Food", 1, 2, 0, 0, 0, 0, 0, None),
        ("Toys", 1, 5, 2, 2, 1, 8, 40, 0),
    ]
    assert "Expand" not in get_physical_plan(performance_df)
    assert collect_sorted_rows(mart_daily_category(spark, shop)) == [
        (JUNE, "Books", 1, 2, 20, 1, 2),
        (DECEMBER, "Books", 2, 3, 30, 2, 1),
        (DECEMBER, "Toys", 2, 8, 40, 2, 1),
    ]


def test_rollup_includes_category_subtotals(spark, shop):
    assert collect_sorted_rows(
        jobs.category_product_rollup(spark, shop),
        "category",
        "product_name",
        "total_revenue",
    ) == [
        (None, None, 90),
        ("Books", None, 50),
        ("Books", "Ink", 10),
        ("Books", "Pen", 40),
        ("Toys", None, 40),
        ("Toys", "Kite", 40),
    ]


def test_groups_customers_by_normalized_name_and_country(spark, shop):
    assert collect_sorted_rows(jobs.customer_namesake_groups(spark, shop)) == [
        (n, "Ada Quill", "UK", 1, 2) for n in (1, 2)
    ]


def test_cancelled_orders_count_toward_order_history_and_average_value(spark, shop):
    assert collect_sorted_rows(
        jobs.customers_without_orders(spark, shop), "customer_id", "days_since_signup"
    ) == [(8, 364)]
    assert set(
        collect_sorted_rows(jobs.order_value_vs_average(spark, shop), "avg_order_value")
    ) == {(243 / 8,)}


def test_top_orders_of_quarter_exceed_amount_threshold(spark, shop):
    top_orders_df = jobs.top_orders_of_quarter(spark, shop, above=Decimal(24))
    assert collect_sorted_rows(top_orders_df, "amount_rank", "order_id") == [
        (1, 3),
        (2, 2),
    ]


def test_equal_prices_have_same_rank(spark, shop):
    ranks_df = jobs.product_price_ranks(spark, shop).drop(
        "product_name", "category", "price"
    )
    assert collect_sorted_rows(ranks_df) == [
        (1, 1, 1, 1, 1),
        (2, 1, 1, 1, 1),
        (3, 3, 2, 1, 1),
        (4, 4, 3, 1, 1),
    ]
