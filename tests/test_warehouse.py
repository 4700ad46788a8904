from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import skew
from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.warehouse import audits, jobs, raw, runner, staging
from tallyhouse.warehouse.health import build_health_report
from tallyhouse.warehouse.model import PROD, RAW, STAGING, Settings
from tallyhouse.warehouse.store import Staging, Warehouse
from tests.landing_area import (
    FIRST,
    SECOND,
    THIRD,
    make_customer,
    write_landing_file,
    make_order_item,
    order,
    create_valid_landing_area,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    return create_valid_landing_area(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    """A fully built warehouse shared by read-only tests."""
    base_dir = tmp_path_factory.mktemp("built")
    built_warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    runner.run_layers(
        built_warehouse, str(create_valid_landing_area(base_dir / "landing"))
    ).report_or_raise()
    return built_warehouse


def collect_raw_orders(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.raw("orders"), "_partition_date", "order_id")


def test_incremental_load_adds_only_new_partitions_including_late_arrivals(
    warehouse, landing
):
    assert raw.ingest_new_dates(warehouse, str(landing), "orders") == raw.LoadResult(
        {SECOND, THIRD}, 3
    )
    assert raw.ingest_new_dates(warehouse, str(landing), "orders") == raw.LoadResult()
    write_landing_file(landing, "orders", FIRST, [order(3)])
    write_landing_file(landing, "orders", THIRD, [order(4)])
    assert raw.ingest_new_dates(warehouse, str(landing), "orders") == raw.LoadResult(
        {FIRST}, 1
    )
    assert collect_raw_orders(warehouse) == [
        (FIRST, 3),
        (SECOND, 1),
        (SECOND, 1),
        (THIRD, 2),
    ]


def test_incremental_load_ignores_empty_files_and_unrecognized_paths(
    warehouse, landing
):
    write_landing_file(landing, "customers", SECOND, [])
    for dir_name in (str(THIRD), "2025-02-30", "archive"):
        (landing / "customers" / dir_name).mkdir()
        (landing / "customers" / dir_name / "readme.txt").write_text("not a delivery")
    assert raw.ingest_new_dates(warehouse, str(landing), "customers") == raw.LoadResult(
        {FIRST}, 2
    )
    assert (
        raw.ingest_new_dates(warehouse, str(landing), "customers") == raw.LoadResult()
    )
    write_landing_file(landing, "customers", SECOND, [make_customer(3)])
    assert raw.ingest_new_dates(warehouse, str(landing), "customers") == raw.LoadResult(
        {SECOND}, 1
    )


def test_partially_written_partition_is_reloaded_after_failure(
    spark, warehouse, landing
):
    (landing / "orders" / str(THIRD) / "data.parquet").write_text("cut off in transfer")
    with pytest.raises(Py4JJavaError):
        raw.ingest_new_dates(warehouse, str(landing), "orders")
    partial_df = raw.read_landing(spark, str(landing), "orders", [SECOND]).limit(1)
    partial_df.write.parquet(
        warehouse.folder(RAW, "orders").path, "append", "_partition_date"
    )

    write_landing_file(landing, "orders", THIRD, [order(2)])
    raw.ingest_new_dates(warehouse, str(landing), "orders")
    assert collect_raw_orders(warehouse) == [(SECOND, 1), (SECOND, 1), (THIRD, 2)]


def test_reload_overwrites_only_its_range_and_clears_partitions_with_empty_source(
    warehouse, landing
):
    write_landing_file(landing, "orders", FIRST, [order(5)])
    raw.ingest_new_dates(warehouse, str(landing), "orders")
    for partition_date, rows in (
        (FIRST, []),
        (SECOND, [order(6)]),
        (THIRD, [order(7)]),
    ):
        write_landing_file(landing, "orders", partition_date, rows)
    for _ in range(2):
        raw.reload_range(warehouse, str(landing), "orders", FIRST, SECOND)
        assert collect_raw_orders(warehouse) == [(SECOND, 6), (THIRD, 2)]
    with pytest.raises(ValueError, match="after its end"):
        raw.reload_range(warehouse, str(landing), "orders", SECOND, FIRST)


def test_refresh_replaces_one_entity_and_rejects_missing_landing_dir(
    warehouse, landing
):
    for entity in ("orders", "customers"):
        raw.ingest_new_dates(warehouse, str(landing), entity)
    write_landing_file(landing, "orders", SECOND, [])
    write_landing_file(landing, "customers", FIRST, [])
    with pytest.raises(FileNotFoundError):
        raw.refresh(warehouse, str(landing / "typo"), "orders")
    assert len(collect_raw_orders(warehouse)) == 3
    raw.refresh(warehouse, str(landing), "orders")
    assert (collect_raw_orders(warehouse), warehouse.raw("customers").count()) == (
        [(THIRD, 2)],
        2,
    )


def test_failed_refresh_preserves_existing_rows(warehouse, landing):
    raw.ingest_new_dates(warehouse, str(landing), "orders")
    with pytest.raises(FileNotFoundError):
        raw.refresh(warehouse, str(landing / "orders"), "orders")
    with pytest.raises(FileNotFoundError):
        raw.reload_range(warehouse, str(landing / "orders"), "orders", FIRST, THIRD)
    (landing / "orders" / str(THIRD) / "data.parquet").write_text("cut off in transfer")
    with pytest.raises(Py4JJavaError):
        raw.refresh(warehouse, str(landing), "orders")
    assert collect_raw_orders(warehouse) == [(SECOND, 1), (SECOND, 1), (THIRD, 2)]


def test_refresh_from_empty_landing_dir_truncates_table(warehouse, landing, tmp_path):
    raw.ingest_new_dates(warehouse, str(landing), "orders")
    (tmp_path / "nothing" / "orders").mkdir(parents=True)
    assert (
        raw.refresh(warehouse, str(tmp_path / "nothing"), "orders") == raw.LoadResult()
    )
    assert collect_raw_orders(warehouse) == []
    assert raw.ingest_new_dates(warehouse, str(landing), "orders") == raw.LoadResult(
        {SECOND, THIRD}, 3
    )


def test_tables_include_lineage_and_audit_timestamps(built):
    assert (
        built.raw("products")
        .first()["_source_file"]
        .endswith("/products/2025-01-01/data.parquet")
    )
    assert built.read(STAGING, "orders").columns[-2:] == ["created_at", "updated_at"]
    assert built.read(PROD, "daily_product_metrics").columns[-2:] == [
        "unique_customers",
        "created_at",
    ]


def test_date_filter_prunes_raw_partitions(built):
    plan = get_physical_plan(
        built.raw("orders").filter(col("_partition_date") == THIRD)
    )
    assert "= 2025-01-05)" in plan.partition("PartitionFilters:")[2].splitlines()[0]


def test_invalid_first_duplicate_drops_customer_and_their_orders(warehouse, landing):
    write_landing_file(
        landing,
        "customers",
        SECOND,
        [make_customer(3, "broken"), make_customer(4, "c1@mail.example")],
    )
    write_landing_file(landing, "customers", THIRD, [make_customer(3)])
    write_landing_file(
        landing, "orders", FIRST, [order(8, customer_id=3), order(9, customer_id=4)]
    )
    runner.run_layers(warehouse, str(landing), [RAW, STAGING]).report_or_raise()
    staged = warehouse.staging()
    assert collect_sorted_rows(staged.customers, "customer_name", "country") == [
        (f"Customer {n}", "Unknown") for n in (1, 2)
    ]
    assert collect_sorted_rows(staged.orders, "order_id") == [(1,), (2,)]


def test_order_items_with_null_discount_are_dropped_unless_default_is_set(spark, built):
    null_discount_df = built.raw("order_items").withColumn(
        "discount_percent", lit(None).cast("decimal(5,2)")
    )

    def read_raw(entity: str):
        return null_discount_df if entity == "order_items" else built.raw(entity)

    assert staging.derive_on_demand(spark, read_raw).order_items.isEmpty()
    defaulted_df = staging.derive_on_demand(
        spark, read_raw, Settings(default_discount=Decimal(10))
    ).order_items
    assert collect_sorted_rows(defaulted_df, "line_total") == [(9,), (9,)]


def test_mart_build_detects_hot_keys_once_per_join_key(
    spark, awkward_dir, as_if_large, monkeypatch
):
    profiled_keys = []
    original_hot_keys = skew.hot_keys
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda df, keys: profiled_keys.extend(keys) or original_hot_keys(df, keys),
    )
    jobs.mart_daily_category(spark, awkward_dir)
    assert sorted(profiled_keys) == ["customer_id", "order_id", "product_id"]


def test_marts_contain_expected_metrics(built):
    daily_sales_df = built.read(PROD, "daily_sales").drop("created_at", "updated_at")
    assert collect_sorted_rows(daily_sales_df) == [
        (SECOND, 2, 2, Decimal("15.00"), 1, Decimal("7.50"))
    ]
    customer_metrics_df = built.read(PROD, "customer_metrics")
    assert collect_sorted_rows(
        customer_metrics_df, "customer_id", "total_revenue", "days_since_last_order"
    ) == [(1, 15, 363), (2, 0, None)]


def test_run_stops_at_first_failed_layer_and_logs_errors(spark, warehouse):
    result = runner.run_layers(warehouse, layers=[PROD, STAGING])
    assert set(collect_sorted_rows(result.report, "layer", "status")) == {
        (STAGING, runner.FAILED)
    }
    assert not warehouse.folder(PROD).exists()
    run_log_df = spark.read.parquet(warehouse.folder(runner.RUN_LOG).path)
    assert run_log_df.filter("error LIKE '%PATH_NOT_FOUND%'").count() == 4
    with pytest.raises(type(result.error)):
        result.report_or_raise()


def test_run_can_build_single_table(warehouse, landing):
    report_df = runner.run_layers(
        warehouse, str(landing), table="customers"
    ).report_or_raise()
    assert collect_sorted_rows(report_df, "layer", "table_name", "row_count") == [
        (RAW, "customers", 2),
        (STAGING, "customers", 2),
    ]
    with pytest.raises(ValueError, match="No chosen layer"):
        runner.run_layers(warehouse, str(landing), [RAW], table="daily_sales")


def test_backfill_propagates_to_marts_even_when_result_is_empty(warehouse, landing):
    runner.run_layers(warehouse, str(landing)).report_or_raise()
    write_landing_file(
        landing, "order_items", THIRD, [make_order_item(1, order_id=404)]
    )
    runner.backfill_range(warehouse, str(landing), THIRD, THIRD).report_or_raise()
    assert warehouse.read(PROD, "daily_sales").isEmpty()


def test_lineage_report_flags_missing_dates_and_row_count_mismatches(
    warehouse, landing
):
    runner.run_layers(warehouse, str(landing), [RAW]).report_or_raise()
    write_landing_file(landing, "orders", THIRD, [order(3)], "late.parquet")
    lineage_df = audits.build_lineage_report(warehouse, str(landing)).filter(
        "entity = 'orders'"
    )
    assert collect_sorted_rows(
        lineage_df,
        "partition_date",
        "file_rows",
        "raw_rows",
        "missing_lineage",
        "status",
    ) == [
        (SECOND, 2, 2, 0, "ok"),
        (date(2025, 1, 3), 0, 0, 0, "no_delivery"),
        (date(2025, 1, 4), 0, 0, 0, "no_delivery"),
        (THIRD, 2, 1, 0, "mismatch"),
    ]
    assert lineage_df.filter(
        col("first_ingested").isNull() != (col("raw_rows") == 0)
    ).isEmpty()


def test_every_staging_rule_detects_injected_violation(spark, built):
    invalid_overrides = {
        "customers": [
            {"signup_date": date(2030, 1, 1), "customer_segment": "VIP"},
            {"email": None},
            {"email": "a@b"},
        ],
        "products": [{"price": -1}, {"price": 0, "category": "Ink"}],
        "orders": [
            {"customer_id": 404, "order_date": date(2030, 1, 1)},
            {"order_status": "lost", "order_date": date(2019, 1, 1)},
        ],
        "order_items": [{"order_id": 404, "product_id": 404, "discount_percent": 101}],
    }

    def read_with_invalid_rows(entity: str):
        df = valid_df = built.staging().table(entity)
        for override in invalid_overrides[entity]:
            df = df.union(
                valid_df.limit(1).withColumns(
                    {name: lit(value) for name, value in override.items()}
                )
            )
        return df

    violations_df = audits.count_staging_rule_violations(
        Staging(spark, read_with_invalid_rows), WAREHOUSE_AS_OF
    )
    assert collect_sorted_rows(
        violations_df.filter("violations > 0 AND NOT passed"), "rule_no"
    ) == [(n,) for n in range(1, 20)]


def test_revenue_reconciles_with_mart_within_tolerance(spark, built):
    assert collect_sorted_rows(
        jobs.audit_revenue(spark, built.root), "lines_match"
    ) == [(True,), (True,)]
    mart_df = built.read(PROD, "daily_sales")
    off_by_one_cent_df = mart_df.withColumn(
        "total_revenue", col("total_revenue") + Decimal("0.01")
    )

    def reconcile(daily_sales_df, tolerance: str) -> list[tuple]:
        report_df = audits.reconcile_revenue(
            built.staging(), daily_sales_df, Decimal(tolerance)
        )
        return [
            row[1:]
            for row in collect_sorted_rows(report_df, "scope", "in_mart", "lines_match")
        ]

    assert reconcile(off_by_one_cent_df, "0.01") == [(True, True), (True, False)]
    assert reconcile(off_by_one_cent_df, "0.02") == [(True, True), (True, True)]
    assert reconcile(mart_df.limit(0), "0.01") == [(False, False), (False, False)]


def test_valid_warehouse_passes_all_health_checks(built):
    report_df = build_health_report(built)
    assert collect_sorted_rows(report_df, "check_no", "passed") == [
        (check_no, True) for check_no in range(1, 42)
    ]
    last_check_by_section = dict(
        collect_sorted_rows(report_df.groupBy("section").agg(F.max("check_no")))
    )
    assert last_check_by_section == {
        "schema": 3,
        "table": 16,
        "flow": 23,
        "quality": 34,
        "business": 38,
        "metadata": 41,
    }


def test_health_checks_that_cannot_run_fail_without_blocking_others(warehouse, landing):
    runner.run_layers(warehouse, str(landing), table="customers").report_or_raise()
    report_df = build_health_report(warehouse)
    passed_checks = [
        check_no
        for (check_no,) in collect_sorted_rows(report_df.filter("passed"), "check_no")
    ]
    assert passed_checks == [1, 2, 4, 8, 17, 19, 23, 24, 25, 26, 27, 37, 39, 40, 41]
    assert report_df.filter("check_no = 36").first().details.startswith("cannot run")
