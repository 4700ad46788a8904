"""Warehouse jobs scale their task count with table size and avoid shuffling unnecessary data."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit

from tallyhouse.analytics import products
from tallyhouse.operators.joins import LOOKUP_JOIN_TYPES, lookup_join
from tallyhouse.operators.skew import HotKeyStats
from tallyhouse.plans import sizing
from tallyhouse.session import settings
from tallyhouse.sources.tables import SOURCE_SCHEMAS
from tallyhouse.streaming.raw_ingest import start_raw_ingest
from tallyhouse.warehouse import raw, store
from tallyhouse.warehouse.sales import get_line_sales
from tallyhouse.warehouse.store import Staging, Warehouse
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    get_shuffle_row_counts,
    write_parquet,
)

DAY = date(2025, 1, 1)
LINES, TASKS = 3000, 150


@pytest.fixture
def staging(spark, monkeypatch) -> Staging:
    """Five customers with two orders a day each for 100 days. Orders have two lines of product 0, one of product 1."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", LINES // TASKS)
    tables = {
        "products": spark.range(2).selectExpr(
            "id product_id",
            "'Pen' product_name",
            "'Home' category",
            "2.00 price",
            "1.00 cost",
        ),
        "orders": spark.range(LINES // 3)
        .withColumn("order_date", date_add(lit(DAY), (col("id") / 10).cast("int")))
        .selectExpr(
            "id order_id",
            "id % 5 customer_id",
            "order_date",
            "'completed' order_status",
        ),
        "order_items": spark.range(LINES).selectExpr(
            "id order_item_id",
            "id div 3 order_id",
            "id % 3 % 2 product_id",
            "1 quantity",
            "2.00 unit_price",
            "0.00 discount_percent",
        ),
    }
    return Staging(spark, tables.get)


def is_repartitioned_by_row_count(df, rows_per_line: int = 1) -> bool:
    return f", {TASKS * rows_per_line}), REPARTITION_BY_NUM" in get_executed_plan(df)


def test_best_sellers_repartitions_by_row_count(staging):
    best_sellers_df = products.get_best_sellers(staging, 10)
    assert is_repartitioned_by_row_count(best_sellers_df)
    assert collect_sorted_rows(
        best_sellers_df, "revenue_rank", "total_orders", "total_revenue"
    ) == [(1, 1000, 4000), (2, 1000, 2000)]


def test_category_sales_counts_distinct_customers_and_products_across_partitions(
    staging,
):
    summary_df = products.summarize_category_sales(staging)
    assert is_repartitioned_by_row_count(summary_df, rows_per_line=2)
    assert collect_sorted_rows(summary_df) == [
        ("Home", 2, 2.0, 1000, 5, 2, 3000, 6000, 50.0)
    ]


def test_line_sales_join_repartitions_by_row_count_and_shuffles_each_side_once(
    staging, as_if_large
):
    line_sales_df = get_line_sales(staging)
    assert is_repartitioned_by_row_count(line_sales_df)
    assert sorted(get_shuffle_row_counts(line_sales_df)) == [LINES // 3, LINES]


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_join_sized_from_key_stats_handles_hot_duplicate_and_null_keys(
    spark, monkeypatch, as_if_large, how
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", LINES // TASKS)
    fact_df = spark.range(LINES, numPartitions=2).selectExpr(
        "IF(id % 2 = 0, 0, NULLIF(id % 99, 7)) key", "id"
    )
    dimension_df = spark.range(60, numPartitions=2).selectExpr(
        "NULLIF(id % 50, 3) key", "id label"
    )
    joined_df = lookup_join(
        fact_df, dimension_df, "key", how, count_keys_in=HotKeyStats(fact_df)
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )
    assert is_repartitioned_by_row_count(joined_df) == (how != "anti")
    assert len(get_shuffle_row_counts(joined_df)) == 2


@pytest.fixture
def landing(spark, tmp_path, monkeypatch) -> Iterator[str]:
    """Three files for one date, each filling a small split. The session would otherwise read them in one task."""
    for index in range(3):
        path = tmp_path / "landing" / "orders" / str(DAY) / f"{index}.parquet"
        write_parquet(
            path, [(index, 1, DAY, "completed", None)], SOURCE_SCHEMAS["orders"]
        )
    monkeypatch.setitem(
        sizing.SMALL_SPLIT_SETTINGS,
        "spark.sql.files.maxPartitionBytes",
        path.stat().st_size + 100,
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(tmp_path / "landing")


def test_streaming_ingest_reads_landing_files_in_small_splits(spark, tmp_path, landing):
    warehouse = Warehouse(spark, str(tmp_path))
    start_raw_ingest(warehouse, landing, "orders").awaitTermination()
    assert collect_sorted_rows(warehouse.raw("orders"), "order_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(warehouse.raw("orders").inputFiles()) == 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_batch_ingest_reads_landing_files_in_small_splits(spark, tmp_path, landing):
    warehouse = Warehouse(spark, str(tmp_path))
    assert raw.ingest_new_dates(warehouse, landing, "orders") == raw.LoadResult(
        frozenset({DAY}), 3
    )
    assert len(warehouse.raw("orders").inputFiles()) == 3


def test_line_sales_selects_only_grouping_keys_and_measures(staging):
    assert get_line_sales(staging).columns == [
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "revenue",
    ]


def test_monthly_checksums_ignore_row_order_but_detect_null_position_and_duplicates(
    spark,
):
    def compute_checksums(*rows: tuple) -> dict:
        return store._compute_monthly_checksums(
            spark.createDataFrame(rows, "order_date date, orders long, items long")
        )

    first_row = (DAY, 1, None)
    second_row = (DAY, 2, 3)
    baseline = compute_checksums(first_row, second_row)
    assert compute_checksums(second_row, first_row) == baseline
    assert compute_checksums((DAY, None, 1), second_row) != baseline
    assert compute_checksums(first_row, second_row, second_row) != baseline
