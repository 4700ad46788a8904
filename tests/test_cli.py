import json
import re
from pathlib import Path

import pytest

from tallyhouse.cli import COMMANDS, build_parser, main
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.streaming.daily_revenue import aggregate_daily_revenue
from tests.landing_area import (
    THIRD,
    write_landing_file,
    order,
    create_valid_landing_area,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command and returns its exit code and saved result."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("saved") / "result")
        return main(["--save", result_path, *map(str, args)]), spark.read.parquet(
            result_path
        )

    return run_command


def test_help_and_job_docs_list_all_commands():
    job_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(COMMANDS)
    assert set(build_parser().format_help().split()) >= set(COMMANDS)


def test_warehouse_commands_end_to_end(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = create_valid_landing_area(tmp_path / "landing")
    assert run("run", warehouse_dir, "--layers", "staging")[0] == 1
    assert run("run", warehouse_dir, "--landing-dir", landing_dir)[0] == 0
    assert run("audit", warehouse_dir)[0] == 0

    write_landing_file(landing_dir, "orders", THIRD, [order(3)], "late.parquet")
    assert run("lineage", warehouse_dir, "--landing-dir", landing_dir)[0] == 1
    assert (
        run(
            "reload",
            warehouse_dir,
            "--landing-dir",
            landing_dir,
            "--start",
            THIRD,
            "--end",
            THIRD,
        )[0]
        == 0
    )
    assert run("lineage", warehouse_dir, "--landing-dir", landing_dir)[0] == 0

    exit_code, report_df = run("audit", warehouse_dir)
    assert (
        exit_code,
        collect_sorted_rows(report_df.filter("NOT passed"), "check_no"),
    ) == (1, [(35,), (36,)])
    _, loads_df = run(
        "ingest",
        warehouse_dir,
        "--landing-dir",
        landing_dir,
        "--entities",
        "orders",
        "--full",
    )
    assert collect_sorted_rows(loads_df) == [("orders", 2, 4)]
    _, scores_df = run("customer_rfm", warehouse_dir, "--as-of", "2025-01-12")
    assert collect_sorted_rows(scores_df, "recency_days", "frequency") == [(10, 3)]


def test_validates_table_against_rules_file(run, awkward_dir, tmp_path):
    rules_path = tmp_path / "rules.json"
    for column, expected_exit_code in (("employee_id", 0), ("salary", 1)):
        rules_path.write_text(json.dumps([{"rule": "not_null", "column": column}]))
        assert (
            run(
                "validate", table_path(awkward_dir, "employees"), "--rules", rules_path
            )[0]
            == expected_exit_code
        )


def test_loads_compacts_and_streams_order_feed(spark, run, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "order_feed")
    feed_dir = tmp_path / "feed"
    feed_df.repartition(6).write.parquet(str(feed_dir))
    _, silver_df = run(
        "load_orders",
        feed_dir,
        "--bronze-dir",
        tmp_path / "bronze",
        "--database",
        "shop",
    )
    assert silver_df.count() == feed_df.select("order_id").dropna().distinct().count()
    _, phases_df = run(
        "compact_orders",
        feed_dir,
        "--output-dir",
        tmp_path / "compact",
        "--max-files",
        2,
    )
    assert collect_sorted_rows(phases_df, "phase", "file_count", "row_count") == [
        ("after", 2, 700),
        ("before", 6, 700),
    ]
    _, scores_df = run("follow_quality", feed_dir, "--output-dir", tmp_path / "monitor")
    assert sum(row.total_rows for row in scores_df.collect()) == 700
    _, revenue_df = run(
        "follow_revenue",
        feed_dir,
        "--output-dir",
        tmp_path / "monitor",
        "--state-partitions",
        2,
    )
    assert_same_rows(revenue_df, aggregate_daily_revenue(feed_df))


def test_streamed_raw_layer_feeds_downstream_layers(run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = create_valid_landing_area(tmp_path / "landing")
    assert (
        main(["follow_landing", str(warehouse_dir), "--landing-dir", str(landing_dir)])
        == 0
    )
    exit_code, report_df = run("run", warehouse_dir, "--layers", "staging")
    assert (exit_code, collect_sorted_rows(report_df, "row_count")) == (
        0,
        [(1,), (2,), (2,), (2,)],
    )
