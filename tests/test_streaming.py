"""Streaming output is independent of micro-batch boundaries and restarts."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyhouse.periods import SHOP_AS_OF
from tallyhouse.quality.orders import pass_counts, with_quality_flags
from tallyhouse.sources.tables import SCHEMAS, read_table, table_path
from tallyhouse.streaming import daily_revenue, quality_monitor, timeliness
from tallyhouse.streaming.daily_table import DailyTable
from tallyhouse.streaming.pace import TriggerConfig, await_all
from tallyhouse.streaming.raw_ingest import start_raw_ingest
from tallyhouse.warehouse import raw
from tallyhouse.warehouse.store import Warehouse
from tests.landing_area import (
    FIRST,
    SECOND,
    THIRD,
    write_landing_file,
    order,
    create_valid_landing_area,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_parquet


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream the feed as three files, failing the second micro-batch after its writes but before its commit."""
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    orders = pq.read_table(table_path(awkward_dir, "order_feed"))
    original_update = DailyTable.update
    update_calls = []

    def update_then_crash(table, *args):
        original_update(table, *args)
        update_calls.append(table)
        if len(update_calls) == 2:
            raise RuntimeError("the machine went down")

    def run(start_query) -> str:
        def process_available_files():
            await_all(
                [
                    start_query(
                        spark,
                        str(feed_dir),
                        str(output_dir),
                        TriggerConfig(files_per_batch=1),
                    )
                ]
            )

        monkeypatch.setattr(DailyTable, "update", update_then_crash)
        feed_dir.mkdir()
        pq.write_table(orders[:300], feed_dir / "1.parquet")
        pq.write_table(orders[300:620], feed_dir / "2.parquet")
        with pytest.raises(StreamingQueryException, match="the machine went down"):
            process_available_files()
        pq.write_table(orders[620:], feed_dir / "3.parquet")
        process_available_files()
        assert len(update_calls) == 4
        return str(output_dir)

    return run


@pytest.fixture
def receive(spark, tmp_path):
    """Write otherwise valid orders from (order date, arrival time) pairs and run a stream to process them."""
    feed_dir, written_rows = tmp_path / "feed", []

    def write_and_process(start_query, *orders: tuple[str | None, str]) -> str:
        valid_fields = ("UK", "Books", 1, 5.0, 5.0, "Online", "completed", None)
        rows = [
            (
                n,
                f"O{n}",
                "C",
                "c@mail.example",
                "P",
                order_date,
                *valid_fields,
                datetime.fromisoformat(received_at),
            )
            for n, (order_date, received_at) in enumerate(orders, len(written_rows))
        ]
        written_rows.extend(rows)
        write_parquet(
            feed_dir / f"{len(written_rows)}.parquet", rows, SCHEMAS["order_feed"]
        )
        await_all([start_query(spark, str(feed_dir), str(tmp_path))])
        return str(tmp_path)

    return write_and_process


def test_batch_overwrites_only_affected_month_partitions(spark, receive, tmp_path):
    start_query = daily_revenue.start_daily_revenue
    received_at = "2024-03-01"
    receive(
        start_query,
        ("2024-01-10", received_at),
        ("2024-02-10", received_at),
        ("2024-02-11", received_at),
    )
    january_files = list(tmp_path.glob("daily_revenue/month=2024-01-01/*.parquet"))
    output_dir = receive(start_query, ("2024-02-10", received_at))
    assert (
        list(tmp_path.glob("daily_revenue/month=2024-01-01/*.parquet"))
        == january_files
        != []
    )
    assert collect_sorted_rows(
        daily_revenue.get_revenue_table(spark, output_dir).read(),
        "order_date",
        "revenue",
    ) == [
        (date(2024, 1, 10), 5),
        (date(2024, 2, 10), 10),
        (date(2024, 2, 11), 5),
    ]


def test_quality_monitor_uses_received_date_when_as_of_is_none(spark, receive):
    start_query = partial(quality_monitor.start_quality_monitor, as_of=None)
    output_dir = receive(
        start_query,
        ("2031-05-01", "2031-05-01 23:59"),
        ("2031-05-02", "2031-05-01 23:59"),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{quality_monitor.ACCEPTED}"), "order_date"
    ) == [("2031-05-01",)]


def test_freshness_metrics_accumulate_across_batches(spark, receive):
    receive(
        timeliness.start_timeliness,
        ("2024-03-01", "2024-03-04"),
        ("2024-03-05", "2024-03-04"),
    )
    second_batch = (
        ("2024-03-04", "2024-03-04"),
        ("2024-02-30", "2024-03-04"),
        (None, "2024-04-01"),
    )
    output_dir = receive(timeliness.start_timeliness, *second_batch)
    assert collect_sorted_rows(
        timeliness.get_freshness_table(spark, output_dir).read()
    ) == [
        (date(2024, 3, 4), 4, 1, 1, 2, 25.0, 1, 3, date(2024, 3, 4)),
        (date(2024, 4, 1), 1, 1, 0, 0, 0.0, 0, None, None),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/{timeliness.QUARANTINE}")
    assert collect_sorted_rows(quarantined_df, "record_id", "timeliness") == [
        (1, "future"),
        (3, "undated"),
        (4, "undated"),
    ]


def test_timeliness_counts_orders_exactly_once_after_crash(spark, run_with_a_crash):
    output_dir = run_with_a_crash(timeliness.start_timeliness)
    totals_df = (
        timeliness.get_freshness_table(spark, output_dir)
        .read()
        .agg(F.sum("total_rows"), F.sum("accepted_rows"))
    )
    assert collect_sorted_rows(totals_df) == [
        (700, spark.read.parquet(f"{output_dir}/{timeliness.ACCEPTED}").count())
    ]


@pytest.mark.parametrize("many_copies", [False, True])
def test_streaming_daily_revenue_matches_batch_result(
    spark, awkward_dir, run_with_a_crash, many_copies
):
    start_query = partial(daily_revenue.start_daily_revenue, many_copies=many_copies)
    stored_df = daily_revenue.get_revenue_table(
        spark, run_with_a_crash(start_query)
    ).read()
    assert_same_rows(
        stored_df,
        daily_revenue.aggregate_daily_revenue(
            read_table(spark, awkward_dir, "order_feed")
        ),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quality_monitor_writes_and_counts_orders_exactly_once(
    spark, awkward_dir, run_with_a_crash
):
    output_dir = run_with_a_crash(quality_monitor.start_quality_monitor)
    flagged_df = with_quality_flags(
        read_table(spark, awkward_dir, "order_feed"), SHOP_AS_OF
    )
    for table, should_pass in (
        (quality_monitor.ACCEPTED, True),
        (quality_monitor.QUARANTINE, False),
    ):
        stored_df = spark.read.parquet(f"{output_dir}/{table}").drop("batch_id")
        assert_same_rows(
            stored_df, flagged_df.filter(col("is_quality_pass") == should_pass)
        )
    expected_df = flagged_df.groupBy(to_date("received_at").alias("received_date")).agg(
        *pass_counts()
    )
    assert_same_rows(
        quality_monitor.get_score_table(spark, output_dir)
        .read()
        .select(expected_df.columns),
        expected_df,
    )


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    return create_valid_landing_area(tmp_path / "landing")


def test_late_file_for_loaded_partition_is_ingested_once(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def ingest_and_collect() -> list[tuple]:
        await_all(
            [
                start_raw_ingest(
                    warehouse, str(landing), "orders", TriggerConfig(files_per_batch=1)
                )
            ]
        )
        return collect_sorted_rows(
            warehouse.raw("orders").dropna(), "_partition_date", "order_id"
        )

    assert ingest_and_collect() == [(SECOND, 1), (SECOND, 1), (THIRD, 2)]
    write_landing_file(landing, "orders", SECOND, [order(3)], "late.parquet")
    write_landing_file(landing, "orders", FIRST, [order(4)])
    assert (
        ingest_and_collect()
        == ingest_and_collect()
        == [(FIRST, 4), (SECOND, 1), (SECOND, 1), (SECOND, 3), (THIRD, 2)]
    )


def test_stream_with_trigger_interval_keeps_running(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    query = start_raw_ingest(
        warehouse, str(landing), "orders", TriggerConfig(interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "orders", FIRST, [order(4)])
        (tmp_path / "orders" / str(FIRST)).rename(landing / "orders" / str(FIRST))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.raw("orders").count() == 4


def test_raw_table_rejects_mixed_batch_and_streaming_ingestion(
    spark, landing, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    raw.ingest_new_dates(warehouse, str(landing), "customers")
    with pytest.raises(RuntimeError, match="loaded in batches"):
        start_raw_ingest(warehouse, str(landing), "customers")
    await_all([start_raw_ingest(warehouse, str(landing), "orders")])
    for batch_load in (raw.ingest_new_dates, raw.refresh):
        with pytest.raises(RuntimeError, match="fed by a stream"):
            batch_load(warehouse, str(landing), "orders")
    assert warehouse.raw("orders").count() == 3
