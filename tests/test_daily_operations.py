"""Tests for incremental updates, publishing, retention and reporting on stored tables. All data is synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.quality import publication
from tallyhouse.shop import layers
from tallyhouse.shop.retention import expire_orders
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.warehouse import jobs, runner, store
from tallyhouse.warehouse.model import (
    ENTITIES,
    MARTS,
    PROD,
    RAW,
    STAGING,
    Settings,
    get_publication_rules,
)
from tallyhouse.warehouse.store import AUDIT_TIMESTAMP_COLUMNS, Warehouse
from tallyhouse.warehouse.update import update_warehouse
from tests.landing_area import (
    FIRST,
    SECOND,
    make_customer,
    write_landing_file,
    make_order_item,
    order,
    create_valid_landing_area,
)
from tests.support import assert_same_rows, collect_sorted_rows

FEBRUARY = date(2025, 2, 3)
MARCH = date(2025, 3, 3)
APRIL = date(2025, 4, 3)


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    return create_valid_landing_area(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def crash(*arguments, **options):
    raise RuntimeError("the machine went down")


def test_update_rewrites_only_affected_month_partitions_even_after_crash(
    spark, warehouse, landing, tmp_path, monkeypatch
):
    def write_orders(day: date, *order_customer_pairs: tuple[int, int]) -> None:
        write_landing_file(
            landing,
            "orders",
            day,
            [
                (order_id, customer_id, day, "completed", Decimal(10))
                for order_id, customer_id in order_customer_pairs
            ],
        )
        write_landing_file(
            landing,
            "order_items",
            day,
            [
                make_order_item(order_id, order_id)
                for order_id, _ in order_customer_pairs
            ],
        )

    def run_update() -> list[tuple]:
        return collect_sorted_rows(
            update_warehouse(warehouse, str(landing)),
            "order_date",
            "change_kind",
            "total_revenue",
        )

    def list_january_files() -> list[Path]:
        return sorted(
            tmp_path.glob("warehouse/prod/daily_*/order_month=2025-01-01/*.parquet")
        )

    write_orders(FEBRUARY, (3, 1), (4, 7))
    write_orders(MARCH, (5, 2))
    assert run_update() == [
        (SECOND, "added", 15),
        (FEBRUARY, "added", 10),
        (MARCH, "added", 10),
    ]
    january_files = list_january_files()

    # Late-arriving customer 7 resolves an orphaned order. Customer 0 duplicates the email of customer 2, whose order is dropped.
    write_landing_file(
        landing,
        "customers",
        APRIL,
        [make_customer(7), make_customer(0, "c2@mail.example")],
    )
    write_orders(APRIL, (6, 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="went down"):
        patch.setattr(store, "overwrite_dates", crash)
        run_update()
    assert warehouse.read(PROD, "daily_sales").count() == 3
    expected_changes = [
        (SECOND, "unchanged", 15),
        (FEBRUARY, "restated", 20),
        (MARCH, "removed", None),
        (APRIL, "added", 10),
    ]
    assert run_update() == expected_changes
    assert [change_kind for _, change_kind, _ in run_update()] == ["unchanged"] * 3
    assert (list_january_files(), len(january_files)) == (january_files, 3)
    assert collect_sorted_rows(
        warehouse.read(PROD, "daily_sales", order_month=date(2025, 2, 1)), "order_date"
    ) == [(FEBRUARY,)]

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    runner.run_layers(rebuilt_warehouse, str(landing)).report_or_raise()
    for mart in MARTS:
        assert_same_rows(
            *(
                source.read(PROD, mart).drop(*AUDIT_TIMESTAMP_COLUMNS)
                for source in (warehouse, rebuilt_warehouse)
            )
        )


def test_staging_settings_can_be_previewed_and_applied(
    spark, warehouse, landing, tmp_path
):
    write_landing_file(
        landing,
        "orders",
        FIRST,
        [order(3, status="returned"), order(4, status="returned")],
    )
    # Order item 5 is duplicated within one day. The discounted row ranks first regardless of the default discount.
    order_items = [
        make_order_item(3, 3),
        make_order_item(4, 1, "2.50", None),
        make_order_item(5, 2, discount=None),
        make_order_item(5, 2, discount="10"),
    ]
    write_landing_file(landing, "order_items", FIRST, order_items)
    runner.run_layers(warehouse, str(landing), [RAW, STAGING]).report_or_raise()
    assert collect_sorted_rows(
        jobs.compare_staging_settings(spark, warehouse.root)
    ) == [
        (1, "lines_added", "completed", 1, 2, Decimal("10.00"), Decimal("12.50")),
        (3, "dropped", "returned", 1, 0, Decimal("10.00"), 0),
        (4, "dropped", "returned", 0, 0, 0, 0),
    ]
    assert jobs.compare_staging_settings(
        spark, warehouse.root, proposed=Settings()
    ).isEmpty()

    strict_settings = Settings(
        statuses=["completed"], segments=["Premium"], categories=["Toys"]
    )
    failed_rules_df = jobs.audit_staging_rules(
        spark, warehouse.root, settings=strict_settings
    ).filter("NOT passed")
    assert collect_sorted_rows(failed_rules_df, "rule_name", "violations") == [
        ("bad_category", 1),
        ("bad_segment", 2),
        ("bad_status", 2),
    ]

    (tmp_path / "settings.json").write_text(
        json.dumps({"statuses": ["completed"], "default_discount": 0})
    )
    assert (
        main(
            [
                "run",
                warehouse.root,
                "--layers",
                "staging",
                "--settings",
                str(tmp_path / "settings.json"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(warehouse.staging().order_items, "order_item_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_related_tables_are_published_atomically(
    spark, warehouse, landing, tmp_path, monkeypatch
):
    write_landing_file(landing, "order_items", FIRST, [make_order_item(3, 404, "-1")])
    runner.run_layers(warehouse, str(landing), [RAW, STAGING]).report_or_raise()
    target_dir = tmp_path / "published"
    staging_dir = warehouse.folder(STAGING).path
    raw_dir = warehouse.folder(RAW).path

    assert (
        main(
            [
                "--save",
                str(tmp_path / "failed"),
                "publish",
                raw_dir,
                "--target-dir",
                str(target_dir),
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "failed")),
        "table_name",
        "rule_name",
        "published_rows",
    ) == [
        ("order_items", "referential_integrity_order_id", None),
        ("order_items", "value_range", None),
        ("orders", "primary_key", None),
    ]
    assert main(["publish", staging_dir, "--target-dir", str(target_dir)]) == 0
    published_files = sorted(target_dir.glob("*/*.parquet"))
    assert {file.parent.name for file in published_files} == set(ENTITIES)

    original_write_table = publication.write_table

    def fail_on_orders_write(table, folder, **options):
        (crash if folder.path.endswith("orders") else original_write_table)(
            table, folder, **options
        )

    monkeypatch.setattr(publication, "write_table", fail_on_orders_write)
    with pytest.raises(RuntimeError, match="went down"):
        publication.publish_if_valid(
            spark, staging_dir, get_publication_rules(), str(target_dir)
        )
    assert sorted(target_dir.glob("*/*.parquet")) == published_files


def test_rules_file_supports_foreign_key_to_parent_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "children"))
    spark.range(5).toDF("number").write.parquet(str(tmp_path / "many"))
    spark.range(2).toDF("number").write.parquet(str(tmp_path / "few"))
    for parent, exit_code in (("many", 0), ("few", 1), ("missing", 1)):
        rule = {
            "rule": "foreign_key",
            "column": "id",
            "parent": str(tmp_path / parent),
            "parent_column": "number",
        }
        (tmp_path / "rules.json").write_text(json.dumps([rule]))
        assert (
            main(
                [
                    "validate",
                    str(tmp_path / "children"),
                    "--rules",
                    str(tmp_path / "rules.json"),
                ]
            )
            == exit_code
        )


def test_expiry_applies_per_layer_retention_and_preserves_gold(
    spark, tmp_path, monkeypatch
):
    def create_orders_df(*order_dates: str | None, prefix: str = "O"):
        rows = [
            {"order_id": f"{prefix}{day}", "order_date": day, "amount": 2.005}
            for day in order_dates
        ]
        return create_literal_table(spark, rows, SCHEMAS["order_feed"])

    def apply_retention() -> dict[str, list]:
        report = collect_sorted_rows(
            expire_orders(database, bronze_dir, gold_dir, date(2024, 12, 31))
        )
        return {
            layer: [row[2:4] for row in report if row[0] == layer]
            for layer in ("bronze", "silver", "gold")
        }

    database = Database.open(spark)
    bronze_dir = str(tmp_path / "bronze")
    gold_dir = str(tmp_path / "gold")
    order_dates = (
        None,
        "2023-12-31",
        "2024-01-01",
        "2024-12-24",
        "2024-12-25",
        "2030-01-01",
    )
    layers.load_delivery(
        create_orders_df(*order_dates, "2024-12-25"), bronze_dir, database
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="went down"):
        patch.setattr(layers, "empty_dates", crash)
        apply_retention()
    assert apply_retention() == {
        "bronze": [(1, 1), (1, 0), (1, 0), (1, 0), (2, 2), (1, 1)],
        "silver": [(1, 1), (1, 0), (1, 1), (1, 1), (1, 1), (1, 1)],
        "gold": [(1, 1)] * 6,
    }
    assert list(tmp_path.glob("bronze/order_date=2024-12-24/*.parquet")) == []
    assert (
        len(
            list(
                tmp_path.glob(
                    "_versions/bronze/withdrawn-*/order_date=2024-12-24/*.parquet"
                )
            )
        )
        == 1
    )
    assert database.read(layers.SILVER_TABLE).count() == 5
    assert apply_retention() == {
        "bronze": [(1, 1), (2, 2), (1, 1)],
        "silver": [(1, 1)] * 5,
        "gold": [(1, 1)] * 6,
    }

    late_orders_df = create_orders_df("2023-12-31", "2024-01-01", prefix="P").union(
        create_orders_df("2023-12-31", prefix="Q")
    )
    layers.merge_into_silver(late_orders_df, database)
    revenue_by_date = dict(
        collect_sorted_rows(
            layers.rebuild_gold(database, gold_dir), "order_date", "revenue"
        )
    )
    assert (revenue_by_date[date(2023, 12, 31)], revenue_by_date[date(2024, 1, 1)]) == (
        Decimal("2.01"),
        Decimal("4.02"),
    )
