"""Warehouse layer writes avoid unnecessary shuffles and produce compact output."""

from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.session import settings
from tallyhouse.warehouse import raw
from tallyhouse.warehouse.model import PROD, STAGING
from tallyhouse.warehouse.store import Warehouse
from tests.landing_area import create_valid_landing_area
from tests.support import collect_sorted_rows

PRODUCT_MART = "daily_product_metrics"
NO_MIN_PARTITION_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


def list_mart_files(root: Path) -> list[Path]:
    return list(root.glob(f"{PROD}/{PRODUCT_MART}/order_month=*/*.parquet"))


def test_large_product_mart_is_written_without_repartitioning(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(300, numPartitions=3).selectExpr(
        "DATE '2025-01-05' order_date", "id product_id"
    )
    with settings(spark, NO_MIN_PARTITION_SIZE_CONF):
        assert collect_sorted_rows(
            warehouse.replace(PROD, PRODUCT_MART, df)
        ) == collect_sorted_rows(df)
    assert [pq.read_metadata(file).num_rows for file in list_mart_files(tmp_path)] == [
        100
    ] * 3

    warehouse.replace(PROD, PRODUCT_MART, df)
    assert len(list_mart_files(tmp_path)) == 1


def test_ingested_and_replaced_tables_use_zstd_compression(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    raw.ingest_new_dates(
        warehouse, str(create_valid_landing_area(tmp_path / "landing")), "orders"
    )
    warehouse.replace(STAGING, "orders", warehouse.raw("orders"))
    files = tmp_path.glob("warehouse/**/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
