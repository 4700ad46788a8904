import math
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.expected import SqlStatementRegistry
from tallyhouse.operators.joins import JOIN_TYPES
from tallyhouse.operators.reshape import flatten
from tallyhouse.operators.statistics import QUARTILES_AND_P95
from tallyhouse.shop import jobs, layers
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.files import FORMATS
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_executed_plan,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return (
        get_sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def run_reference_sql(data_dir: str, query_name: str):
    return (
        create_duckdb_connection(data_dir)
        .sql(SqlStatementRegistry()[query_name])
        .to_arrow_table()
    )


def test_republishing_leaves_single_timestamped_copy(spark, data_dir, tmp_path):
    for _ in range(2):
        monthly_df = jobs.orders_publish(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        monthly_df.drop("write_timestamp"),
        run_reference_sql(data_dir, "published_month_totals"),
    )
    timestamps = {row.write_timestamp for row in monthly_df.collect()}
    assert None not in timestamps
    assert len(timestamps) <= 1
    files = list(
        tmp_path.glob("published_orders/order_year=*/order_month=*/*.snappy.parquet")
    )
    assert len(files) == (
        monthly_df.count() or 1
    )  # An empty table has one schema-only file.


def test_all_export_formats_match_feed_control_totals(spark, data_dir):
    export_totals = jobs.orders_export_formats(spark, data_dir).toArrow().to_pylist()
    [expected] = run_reference_sql(data_dir, "feed_control_totals").to_pylist()
    assert [row.pop("target") for row in export_totals] == list(FORMATS)
    assert all(
        row.pop("size_bytes") > 0 or not row["row_count"] for row in export_totals
    )
    assert export_totals == [expected] * len(FORMATS)


def create_received_orders_df(spark, *orders: tuple):
    """Build orders with a fixed order date from (record ID, order ID, day received) tuples."""
    rows = [
        {
            "record_id": record_id,
            "order_id": order_id,
            "order_date": "2024-01-05",
            "received_at": datetime(2024, 1, day),
        }
        for record_id, order_id, day in orders
    ]
    return create_literal_table(spark, rows, SCHEMAS["order_feed"])


def test_silver_merge_adds_no_duplicates_after_unregistered_partition_write(spark):
    database = Database.open(spark)
    orders_df = create_received_orders_df(spark, (1, "A", 5), (2, "B", 5))
    layers.merge_into_silver(orders_df.limit(0), database)
    [partition_dir] = {
        Path(file).parent
        for file in layers.merge_into_silver(
            orders_df, Database.open(spark)
        ).inputFiles()
    }
    table_dir = Path(
        spark.catalog.getDatabase(database.name).locationUri, layers.SILVER_TABLE
    )
    shutil.copytree(
        *(
            str(path).removeprefix("file:")
            for path in (partition_dir, table_dir / partition_dir.name)
        )
    )

    assert collect_sorted_rows(
        layers.merge_into_silver(orders_df, database), "order_id"
    ) == [("A",), ("B",)]
    assert database.read(layers.SILVER_TABLE).count() == 2


def test_silver_keeps_first_ingested_record_across_corrections_and_replays(
    spark, tmp_path
):
    database = Database.open(spark)
    bronze_path = str(tmp_path / "bronze")
    later_df = create_received_orders_df(spark, (5, "A", 1), (7, "B", 9), (6, "B", 9))
    for batch_df in (
        create_received_orders_df(spark, (1, "A", 6), (2, "A", 5), (3, None, 5)),
        later_df,
        later_df,
    ):
        silver_df = layers.load_delivery(batch_df, bronze_path, database)
    assert collect_sorted_rows(silver_df, "order_id", "record_id") == [
        ("A", 2),
        ("B", 6),
    ]
    assert spark.read.parquet(f"{bronze_path}/order_date=2024-01-05").count() == 9
    assert database.buckets_of(layers.SILVER_TABLE) == layers.SILVER_BUCKETS


def test_silver_keeps_explicit_bucket_count_and_rejects_mismatch(spark):
    database = Database.open(spark)
    orders_df = create_received_orders_df(spark, (1, "A", 5), (2, "B", 5), (3, "C", 5))
    layers.merge_into_silver(orders_df, database, buckets=50)
    layers.merge_into_silver(orders_df, database)
    assert database.buckets_of(layers.SILVER_TABLE) == 50
    with pytest.raises(ValueError, match="has 50 buckets"):
        layers.merge_into_silver(orders_df, database, buckets=8)


def test_bucketed_month_join_prunes_partitions_and_avoids_shuffle(
    spark, awkward_dir, as_if_large
):
    orders_df = jobs.bucketed_month_orders(spark, awkward_dir)
    assert (
        "= 2024)"
        in get_physical_plan(orders_df)
        .partition("PartitionFilters:")[2]
        .splitlines()[0]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(orders_df)


def test_unbucketed_city_ranking_matches_reference_sql(spark, awkward_dir, any_size):
    ranking_df = jobs.city_customer_ranking(spark, awkward_dir, use_buckets=False)
    assert_same_rows(
        ranking_df, run_reference_sql(awkward_dir, "city_customer_ranking")
    )


def test_city_total_is_computed_before_top_k_filter(spark, awkward_dir):
    top_df, all_df = (
        jobs.city_customer_ranking(spark, awkward_dir, use_buckets=False, top=k)
        for k in (1, 100)
    )
    assert top_df.count() < all_df.count()
    assert_same_rows(top_df, all_df.filter("rank_in_city = 1"))


def test_join_type_row_counts_are_consistent_with_full_outer_join(spark, awkward_dir):
    joined_dfs = {
        how: jobs.order_customer_match(spark, awkward_dir, how=how)
        for how in JOIN_TYPES
    }
    match_counts = Counter(row.match_kind for row in joined_dfs["full"].collect())
    order_count = read_table(spark, awkward_dir, "order_feed").count()
    assert {how: joined_df.count() for how, joined_df in joined_dfs.items()} == {
        "inner": match_counts["both"],
        "left": match_counts["both"] + match_counts["order_only"],
        "right": match_counts["both"] + match_counts["customer_only"],
        "full": match_counts.total(),
        "semi": order_count - match_counts["order_only"],
        "anti": match_counts["order_only"],
    }


def test_pivot_on_all_categories_counts_orders_with_non_null_category(
    spark, awkward_dir
):
    pivot_df = jobs.revenue_pivot(spark, awkward_dir, categories=[])
    order_count = pivot_df.agg(
        sum(F.sum(name) for name in pivot_df.columns if "_orders" in name)
    ).first()[0]
    assert (
        order_count
        == read_table(spark, awkward_dir, "order_feed")
        .dropna(subset="category")
        .count()
    )


def test_scalar_udfs_match_reference_sql(spark, awkward_dir):
    scalar_udf_df = jobs.order_user_functions(spark, awkward_dir, batch_wise=False)
    assert "BatchEvalPython" not in get_physical_plan(scalar_udf_df)
    assert_same_rows(
        scalar_udf_df, run_reference_sql(awkward_dir, "order_user_functions")
    )


def test_flattening_nested_records_restores_basket_orders(spark, awkward_dir):
    nested_df = jobs.basket_nested_records(spark, awkward_dir).select(
        "order_id", "customer", "order_details"
    )
    flat_df = flatten(nested_df, separator=None)
    assert_same_rows(
        flat_df, read_table(spark, awkward_dir, "basket_orders").select(flat_df.columns)
    )


def test_approx_distinct_customers_is_within_tolerance(spark, data_dir):
    feed_rows = collect_sorted_rows(
        read_table(spark, data_dir, "order_feed"), "country", "customer_id"
    )
    counts_df = jobs.approx_distinct_customers(spark, data_dir)
    assert counts_df.count() == len({country for country, _ in feed_rows}) + 1
    for scope, country, approx_count, exact_count in counts_df.collect():
        assert exact_count == len(
            {
                customer
                for row_country, customer in feed_rows
                if scope == "all" or row_country == country
            }
            - {None}
        )
        assert abs(approx_count - exact_count) <= max(0.1 * exact_count, 2)
    assert_same_rows(
        jobs.approx_distinct_customers(spark, data_dir, with_exact=False),
        counts_df.drop("exact_customers"),
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    feed_rows = (
        read_table(spark, data_dir, "order_feed").select("category", "amount").collect()
    )
    percentile_rows = jobs.approx_amount_percentiles(spark, data_dir).collect()
    assert len(percentile_rows) == len({category for category, _ in feed_rows}) + 1
    for row in percentile_rows:
        group_amounts = [
            amount
            for category, amount in feed_rows
            if row.scope == "all" or category == row.category
        ]
        amounts = sorted(
            amount
            for amount in group_amounts
            if amount is not None and math.isfinite(amount)
        )
        assert row.value_count == len(amounts)
        for name, probability in QUARTILES_AND_P95.items():
            if not amounts:
                assert row[name] is None
                continue
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(amounts)
                <= max_rank + tolerance
            )


def test_samples_are_deterministic_with_expected_size_per_country(spark):
    data_dir = get_sample_dir("sf0.01")
    sample_df = jobs.sample_orders(spark, data_dir)
    feed_df = read_table(spark, data_dir, "order_feed").select(sample_df.columns[1:])
    assert_same_rows(sample_df, jobs.sample_orders(spark, data_dir))
    assert sample_df.drop("sample_kind").subtract(feed_df).isEmpty()

    sample_sizes = Counter(collect_sorted_rows(sample_df, "sample_kind", "country"))
    for kind, fraction in (("without_replacement", 0.1), ("with_replacement", 0.2)):
        for country, order_count in collect_sorted_rows(
            feed_df.groupBy("country").count()
        ):
            assert (
                abs(sample_sizes[kind, country] - fraction * order_count)
                <= 5 * math.sqrt(fraction * order_count) + 3
            )
    duplicates_df = (
        sample_df.groupBy("sample_kind", "record_id").count().filter("count > 1")
    )
    assert set(collect_sorted_rows(duplicates_df, "sample_kind")) == {
        ("with_replacement",)
    }
