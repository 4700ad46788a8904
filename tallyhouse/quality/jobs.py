"""Data quality and profiling jobs."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, lit, size

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.reshape import union_with_labels, union_by_name
from tallyhouse.periods import SHOP_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import resolve_output_path
from tallyhouse.plans.sizing import get_shuffle_partitions
from tallyhouse.quality import customers, orders, profiles, suite
from tallyhouse.quality.distributions import build_distribution_report
from tallyhouse.quality.grades import pass_or_fail
from tallyhouse.quality.keys import count_orphans
from tallyhouse.quality.rules import rules_from_config
from tallyhouse.sources.catalog import Database, build_table_inventory
from tallyhouse.sources.literals import collect_to_literal_table
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

# (child table, foreign key column, parent table)
RELATIONSHIPS = (
    ("landing_orders", "customer_id", "landing_customers"),
    ("landing_order_items", "order_id", "landing_orders"),
    ("landing_order_items", "product_id", "landing_products"),
    ("order_feed", "customer_id", "customer_profiles"),
    ("order_feed", "product_id", "product_catalog"),
)

DATABASE_TABLES = {
    "retail": (
        "landing_customers",
        "landing_products",
        "landing_orders",
        "landing_order_items",
    ),
    "hr": ("employees", "employee_sales"),
}


def _run_validation(
    frame: DataFrame, rules: Sequence[Mapping], dataset_name: str
) -> DataFrame:
    report_df = suite.validate(frame, rules_from_config(rules))
    logger.info(
        "Quality of %s: %s", dataset_name, suite.summarize(report_df).first().asDict()
    )
    return report_df


def order_quality_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = SHOP_AS_OF
) -> DataFrame:
    """Add quality flags to every order and write the result partitioned by pass/fail, so no rows are dropped."""
    orders_df = read_table(spark, data_dir, "order_feed")
    path = resolve_output_path(spark, output_dir, "flagged_orders")
    flagged_df = replace_table(
        orders.with_quality_flags(orders_df, as_of), path, ["is_quality_pass"]
    )
    return flagged_df.select(
        "record_id",
        *[name for name in flagged_df.columns if name not in orders_df.columns]
    )


def order_quality_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Sequence[Mapping] = orders.RULES
) -> DataFrame:
    """Run the order rules and append their report to the quality history."""
    report_df = _run_validation(
        read_table(spark, data_dir, "order_feed"), rules, "the orders"
    )
    suite.append_to_history(
        report_df, resolve_output_path(spark, output_dir, "quality_history")
    )
    return report_df.drop("examples", "problem")


def order_quality_summary(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Mapping] = orders.RULES
) -> DataFrame:
    """Summarize the order rule results in one row, including the five rules with the most failed rows."""
    return suite.summarize(
        suite.validate(
            read_table(spark, data_dir, "order_feed"), rules_from_config(rules)
        )
    )


def order_rule_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = SHOP_AS_OF
) -> DataFrame:
    """List the orders with implausible dates or inconsistent fields, and the rules that each violates."""
    rules = rules_from_config(orders.build_business_rules(as_of))
    validated_df = suite.with_violations(
        read_table(spark, data_dir, "order_feed"), rules
    )
    return validated_df.filter(size("violations") > 0).select(
        "record_id", "order_id", "violations"
    )


def order_quality_score(
    spark: SparkSession, data_dir: str, *, as_of: date = SHOP_AS_OF
) -> DataFrame:
    """Compute the quality score and grade of the orders, with row counts per issue type."""
    return orders.score(
        orders.with_quality_flags(read_table(spark, data_dir, "order_feed"), as_of)
    )


def order_load_counters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the orders with reason codes for invalid rows, write the load totals and return the counters."""
    validated_df = orders.with_validation_result(
        read_table(spark, data_dir, "order_feed")
    )
    loaded_df = replace_table(
        validated_df, resolve_output_path(spark, output_dir, "loaded_orders")
    )
    counters_df = collect_to_literal_table(orders.compute_load_counters(loaded_df))
    replace_table(
        orders.load_totals(counters_df),
        resolve_output_path(spark, output_dir, "load_totals"),
    )
    return counters_df


def validate_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Sequence[Mapping] = customers.RULES
) -> DataFrame:
    """Validate the customer export. If ``output_dir`` is set, publish it there, or raise if a rule fails."""
    customers_df = read_table(spark, data_dir, "customer_profiles")
    report_df = _run_validation(customers_df, rules, "the customer export")
    if output_dir:
        suite.require_pass(report_df)
        replace_table(
            customers_df,
            resolve_output_path(spark, output_dir, "validated_customers"),
            verify=True,
        )
    return report_df.select(
        "rule_name", "status", col("failed").alias("failed_rows"), "examples"
    )


def validate_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check customer ages and salaries for outliers and for drift from the expected distributions."""
    return build_distribution_report(
        read_table(spark, data_dir, "customer_profiles"),
        customers.EXPECTED_DISTRIBUTIONS,
    )


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key relationship between the input tables."""
    orphan_counts_df = union_by_name(
        count_orphans(
            read_table(spark, data_dir, child_table),
            foreign_key,
            read_table(spark, data_dir, parent_table),
        ).select(
            lit(child_table).alias("child_table"),
            lit(foreign_key).alias("key_column"),
            "*",
        )
        for child_table, foreign_key, parent_table in RELATIONSHIPS
    )
    return orphan_counts_df.withColumn("status", pass_or_fail(col("orphan_rows") == 0))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the customer export: completeness, distinct values and ranges."""
    return profiles.build_column_profile(
        read_table(spark, data_dir, "customer_profiles"), identifiers=["row_id"]
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in the orders' categorical columns, to find unexpected values before writing rules."""
    orders_df = read_table(spark, data_dir, "order_feed")
    return profiles.value_counts(
        orders_df, ["country", "category", "channel", "status", "quantity"]
    )


def profile_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per product and per customer, to find hot keys before choosing a partitioning or join strategy."""
    tables_by_key = {
        "product_id": "landing_order_items",
        "customer_id": "landing_orders",
    }
    key_frequencies = run_concurrently(
        spark,
        tables_by_key,
        lambda key: profiles.compute_key_frequencies(
            read_table(spark, data_dir, tables_by_key[key]), key
        ),
    )
    return union_with_labels("key_name", key_frequencies)


def profile_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order item counts per partition under round-robin, hash (by product) and coalesced partitioning."""
    order_items_df = read_table(spark, data_dir, "landing_order_items")
    num_partitions = get_shuffle_partitions(spark)
    num_coalesced_partitions = max(num_partitions // 2, 1)
    round_robin_df = order_items_df.repartition(num_partitions)
    counts_by_layout = {
        "even": profiles.count_rows_per_partition(round_robin_df, num_partitions),
        "by_product_id": profiles.count_rows_per_partition(
            order_items_df.repartition(num_partitions, "product_id"), num_partitions
        ),
        "coalesced": profiles.count_rows_per_partition(
            round_robin_df.coalesce(num_coalesced_partitions), num_coalesced_partitions
        ),
    }
    layout_window = Window.partitionBy("layout")
    return union_with_labels("layout", counts_by_layout).withColumns(
        {
            "ratio_to_mean": safe_divide(
                "row_count", avg("row_count").over(layout_window)
            ),
            "empty_partitions": count_if("is_empty").over(layout_window),
        }
    )


def profile_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of the warehouse and shop customer tables."""
    return profiles.detect_schema_drift(
        read_table(spark, data_dir, "landing_customers"),
        read_table(spark, data_dir, "customer_profiles"),
    )


def profile_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the retail and HR tables in two databases and return the resulting catalog inventory."""
    databases = {db_name: Database.open(spark) for db_name in DATABASE_TABLES}
    for db_name, tables in DATABASE_TABLES.items():
        for table in tables:
            databases[db_name].register(table, table_path(data_dir, table))
    return build_table_inventory(spark, databases)
