"""Atomically publish a set of related tables if every configured rule passes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.quality.grades import FAIL
from tallyhouse.quality.rules import rules_from_config
from tallyhouse.quality.suite import validate
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.sinks import read_output_table, write_table
from tallyhouse.sources.versions import get_current_version, new_version


def publish_if_valid(
    spark: SparkSession, candidate_dir: str, rules: Sequence[Mapping], target_dir: str
) -> DataFrame:
    """Validate the candidate tables and, if no rule fails, atomically replace the target directory with them.

    Each rule is a ``rules_from_config`` entry with an extra ``table`` key naming a subdirectory of ``candidate_dir``.
    The returned report has one row per rule. Its ``published_rows`` column is the row count of the rule's published
    table after this call, or null if that table does not exist in the target.
    """
    configs_by_table: dict[str, list[dict]] = {}
    for rule in rules:
        configs_by_table.setdefault(rule["table"], []).append(
            {key: value for key, value in rule.items() if key != "table"}
        )
    candidate = Folder(spark, candidate_dir)
    target = Folder(spark, target_dir)
    tables = run_concurrently(
        spark,
        configs_by_table,
        lambda name: read_output_table(spark, candidate.child(name).path),
    )
    suites = {
        name: rules_from_config(configs_by_table[name], candidate_dir)
        for name in tables
    }
    reports = run_concurrently(
        spark, tables, lambda name: validate(tables[name], suites[name])
    )

    if all(
        report_df.filter(col("status") == FAIL).isEmpty()
        for report_df in reports.values()
    ):
        with new_version(target) as staging:
            run_concurrently(
                spark,
                tables,
                lambda name: write_table(
                    tables[name], staging.child(name), verify=True
                ),
            )

    def build_table_report(name: str) -> DataFrame:
        published = get_current_version(target).child(name)
        row_count = (
            spark.read.parquet(published.path).count() if published.exists() else None
        )
        result_columns = (
            col("failed").alias("failed_rows"),
            "status",
            lit(row_count).cast("bigint").alias("published_rows"),
        )
        return reports[name].select("rule_name", *result_columns, "problem")

    return union_with_labels(
        "table_name", run_concurrently(spark, tables, build_table_report)
    )
