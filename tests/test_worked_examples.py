"""Test jobs end to end against hand-calculated results on small tables. All customers and orders are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics import jobs as analytics
from tallyhouse.cleaning import jobs as cleaning
from tallyhouse.cleaning.outliers import Fences, compute_iqr_fences
from tallyhouse.quality import jobs as quality
from tallyhouse.quality import rules, suite
from tallyhouse.shop import jobs as shop
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import SCHEMAS, read_table, table_path
from tests.support import collect_sorted_rows

VALID_ORDER = {
    "customer_id": "C1",
    "email": "c1@mail.example",
    "order_date": "2024-03-01",
    "country": "UK",
    "category": "Books",
    "amount": 40.0,
    "status": "completed",
    "received_at": datetime(2024, 3, 1),
}


@pytest.fixture
def store(spark, tmp_path):
    """Write dicts as an input table, defaulting the first column to a sequential ID, and return the data directory."""

    def write_table(name: str, rows: list[dict]) -> str:
        key, key_type = SCHEMAS[name].partition(",")[0].split()
        keyed_rows = [
            {key: n if key_type == "bigint" else f"{n:02}", **row}
            for n, row in enumerate(rows, start=1)
        ]
        create_literal_table(spark, keyed_rows, SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
        return str(tmp_path)

    return write_table


def orders(*overrides: dict) -> list[dict]:
    return [
        {**VALID_ORDER, "order_id": f"O{index}", **override}
        for index, override in enumerate(overrides)
    ]


def test_order_quality_reports_each_defect_type(spark, store):
    missing = [{"customer_id": None}, {"email": None}, {"amount": None}]
    invalid = [
        {"email": "c1.example"},
        {"order_date": "2024-02-30"},
        {"status": "lost"},
        {"country": "Atlantis"},
    ]
    out_of_range = [
        {"amount": -0.01},
        {"amount": 100_000.01},
        {"order_date": "2025-01-01"},
    ]
    data_dir = store(
        "order_feed",
        orders(*[{}] * 5, {"order_id": "O0"}, *missing, *invalid, *out_of_range),
    )

    failures_by_rule = dict(
        collect_sorted_rows(
            quality.order_quality_rules(spark, data_dir), "rule_name", "failed"
        )
    )
    assert (
        list(failures_by_rule.values()).count(0),
        failures_by_rule["email_regex"],
        failures_by_rule["amount_range"],
    ) == (4, 2, 3)
    assert collect_sorted_rows(
        quality.order_quality_score(spark, data_dir), "score", "grade"
    ) == [(37.5, "F")]
    assert (
        quality.order_quality_score(spark, data_dir, as_of=date(2025, 1, 1))
        .first()
        .score
        == 43.75
    )


def test_validation_suite_summarizes_customer_profile_failures(spark, store):
    defaults = {
        "name": "Bo",
        "status": "active",
        "registration_date": "2024-01-05",
        "last_login": datetime(2024, 2, 1),
    }
    overrides = [
        {"age": 25},
        {"age": 30, "name": None},
        {"age": 35, "email": "nobody"},
        {"age": 40, "customer_id": "C0", "email": "c0@mail.example"},
        {"age": -1, "status": "frozen"},
        {"age": 130, "last_login": datetime(2024, 1, 4)},
    ]
    rows = [
        {**defaults, "customer_id": f"C{n}", "email": f"c{n}@mail.example", **row}
        for n, row in enumerate(overrides)
    ]
    profiles_df = read_table(
        spark, store("customer_profiles", rows), "customer_profiles"
    )
    checks = [
        *map(rules.not_null, ["customer_id", "name", "email"]),
        *map(rules.unique, ["customer_id", "email"]),
        rules.email_format("email"),
        rules.value_range("age", 0, 120),
        rules.allowed_values("status", ["active"]),
        rules.date_order("registration_date", "last_login"),
        rules.outliers("age"),
    ]
    assert compute_iqr_fences(profiles_df, "age") == Fences(7.5, 57.5)
    assert collect_sorted_rows(
        suite.summarize(suite.validate(profiles_df, checks)),
        "rules_passed",
        "failed_rows",
    ) == [(3, 10)]


def test_imputes_missing_values_after_deduplication_and_before_clamping(spark, store):
    rows = [
        {
            "customer_id": "A",
            "name": " aDA quill",
            "age": 151,
            "salary": -100.0,
            "country": "uk ",
        },
        {"customer_id": "A", "age": 1, "salary": 1.0, "country": "France"},
        {
            "customer_id": "B",
            "age": 20,
            "salary": 700.0,
            "country": "UK",
            "registration_date": "2022-05-06",
        },
        {"customer_id": "C", "salary": float("nan")},
    ]
    cleaned_df = cleaning.clean_customer_profiles(
        spark, store("customer_profiles", rows)
    ).drop("email")
    assert collect_sorted_rows(cleaned_df) == [
        ("A", "Ada Quill", 120, 0, date(2024, 12, 31), "UK"),
        ("B", "Unknown", 20, 700, date(2022, 5, 6), "UK"),
        ("C", "Unknown", 85, 300, date(2024, 12, 31), "UK"),
    ]


def test_join_row_counts_with_one_unmatched_row_per_side(spark, store):
    store(
        "order_feed",
        orders(*[{"customer_id": customer_id} for customer_id in "AABCDX"]),
    )
    data_dir = store(
        "customer_profiles", [{"customer_id": customer_id} for customer_id in "ABCDE"]
    )
    expected = {"inner": 5, "left": 6, "right": 6, "full": 7, "semi": 5, "anti": 1}
    assert {
        how: shop.order_customer_match(spark, data_dir, how=how).count()
        for how in expected
    } == expected


def test_streak_restarts_after_non_qualifying_day(spark, store):
    amount_by_day = {1: 1500.0, 2: 1000.0, 3: 1200.0, 9: 1500.0}
    feed = orders(
        *[
            {"order_date": f"2024-03-0{day}", "amount": amount}
            for day, amount in amount_by_day.items()
        ]
    )
    data_dir = store("order_feed", feed)
    changes_df = shop.daily_series_changes(spark, data_dir).orderBy("order_date")
    assert changes_df.select(
        "streak_length", "is_new_high", "days_since_last", "change_pct"
    ).collect() == [
        (1, True, None, None),
        (0, False, 1, Decimal("-33.33")),
        (1, False, 1, 20),
        (2, True, 6, 25),
    ]
    last_day = (
        shop.daily_series_trends(spark, data_dir)
        .filter("order_date = '2024-03-09'")
        .first()
    )
    assert (last_day.sum_7_days, last_day.moving_avg_3) == (
        2700,
        pytest.approx(3700 / 3),
    )


def test_category_paths_exclude_disconnected_cycle(spark, store):
    parent_ids = {"Pens": 3, "All": None, "Office": 2, "Yin": 5, "Yang": 4}
    rows = [
        {"category_name": name, "parent_category_id": parent_id}
        for name, parent_id in parent_ids.items()
    ]
    assert collect_sorted_rows(
        analytics.category_paths(spark, store("categories", rows)),
        "level",
        "parent_name",
        "path",
    ) == [
        (1, None, "All"),
        (2, "All", "All > Office"),
        (3, "Office", "All > Office > Pens"),
    ]


def test_domestic_orders_match_country_ignoring_case_and_whitespace(spark, store):
    customer_countries = {
        "C1": " usa",
        "C2": "GERMANY",
        "C3": "",
        "C4": None,
        "C5": "New\xa0 Zealand",
    }
    store(
        "customer_profiles",
        [
            {"customer_id": key, "country": country, "salary": 3650.0}
            for key, country in customer_countries.items()
        ],
    )
    order_countries = [
        ("C1", "USA"),
        ("C2", "Germany "),
        ("C1", "UK"),
        ("C3", ""),
        ("C4", None),
        ("C5", "new zealand"),
    ]
    feed = orders(
        *[{"customer_id": key, "country": country} for key, country in order_countries]
    )
    data_dir = store("order_feed", [*feed, {**feed[0], "amount": 10.0}])
    domestic_orders = collect_sorted_rows(
        shop.order_large_domestic(spark, data_dir),
        "record_id",
        "country",
        "daily_income",
    )
    assert domestic_orders == [
        (1, "USA", 10),
        (2, "Germany ", 10),
        (6, "new zealand", 10),
    ]


@pytest.mark.parametrize(("rows", "salary"), [(21, 50000.0), (20, 50000.1)])
def test_constant_column_across_files_has_zero_stddev(spark, tmp_path, rows, salary):
    profiles_df = create_literal_table(
        spark, [{"salary": salary}] * rows, SCHEMAS["customer_profiles"]
    ).coalesce(1)
    for _ in range(3):
        profiles_df.write.parquet(
            table_path(str(tmp_path), "customer_profiles"), "append"
        )
    assert (
        collect_sorted_rows(
            cleaning.clean_outliers(spark, str(tmp_path)), "kept_zscore"
        )
        == [(False,)] * 3 * rows
    )
    report_df = quality.validate_distributions(spark, str(tmp_path)).filter(
        "column_name = 'salary'"
    )
    assert collect_sorted_rows(
        report_df, "mean_value", "stddev_value", "zscore_outliers"
    ) == [(salary, 0, 0)]


def test_feed_outliers_are_capped_at_reported_iqr_fences(spark, store, tmp_path):
    amounts = [-90.0, 2.0, 3.0, 4.0, 5.0, 6.0, 99.0, float("inf"), None]
    data_dir = store(
        "order_feed", orders(*[{"amount": amount, "quantity": 2} for amount in amounts])
    )
    assert collect_sorted_rows(
        cleaning.clean_feed_estimated_fences(spark, data_dir, output_dir=data_dir)
    ) == [
        ("amount", 7, 2, 6, -4, 12, 1, 1, 4, 9),
        ("price", 0, None, None, None, None, 0, 0, None, 9),
        ("quantity", 9, 2, 2, 2, 2, 0, 0, 2, 9),
    ]
    capped_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "capped_order_feed")), "record_id", "amount"
    )
    assert [amount for _, amount in capped_rows] == [-4, 2, 3, 4, 5, 6, 12, None, None]
    exact_fences_df = cleaning.clean_feed_estimated_fences(
        spark, data_dir, columns=["amount"], exact=True
    )
    assert collect_sorted_rows(exact_fences_df, "q1", "q3") == [(2.5, 5.5)]


def test_sales_report_handles_ties_nulls_and_dirty_strings(spark, store):
    overrides = [
        {"product_id": "P2", "quantity": 1, "amount": 10.005},
        {
            "product_id": "P2",
            "quantity": 2,
            "amount": 9.99,
            "country": "uk",
            "order_date": "2024-02-30",
        },
        {"product_id": "P1", "customer_id": "C2", "amount": 20.0},
        {"product_id": None, "customer_id": None, "amount": None, "country": None},
    ]
    assert collect_sorted_rows(
        shop.sales_report(spark, store("order_feed", orders(*overrides)), top=1)
    ) == [
        ("category", "Books", 4, 2, 2, 3, 40, 40 / 3, 100),
        ("channel", None, 4, 2, 2, 3, 40, 40 / 3, 100),
        ("country", None, 1, 0, 0, 0, 0, None, 0),
        ("country", "UK", 2, 2, 2, 1, Decimal("30.01"), 15.005, Decimal("75.03")),
        ("country", "uk", 1, 1, 1, 2, Decimal("9.99"), 9.99, Decimal("24.98")),
        ("order_date", None, 1, 1, 1, 2, Decimal("9.99"), 9.99, Decimal("24.98")),
        (
            "order_date",
            "2024-03-01",
            3,
            2,
            2,
            1,
            Decimal("30.01"),
            15.005,
            Decimal("75.03"),
        ),
        ("summary", "all", 4, 2, 2, 3, 40, 40 / 3, 100),
        ("top_customer", "C1", 2, 1, 1, 3, 20, 10, 50),
        ("top_product", "P1", 1, 1, 1, 0, 20, 20, 50),
    ]


def test_invalid_orders_are_listed_with_violated_rules(spark, store):
    overrides = [
        {},
        {"order_date": "2025-01-01"},
        {"order_date": "2019-12-31", "amount": 0.0},
        {"order_date": "1/3/24"},
    ]
    data_dir = store("order_feed", orders(*overrides))
    assert collect_sorted_rows(
        quality.order_rule_violations(spark, data_dir), "record_id", "violations"
    ) == [
        (2, ["not_in_future", "placed_before_received"]),
        (3, ["not_too_old", "completed_is_paid"]),
        (4, ["readable_date"]),
    ]
