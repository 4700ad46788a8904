"""Run a suite of rules, summarise its report, keep a history and stop a load on failure."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    current_timestamp,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.errors import summarize_error
from tallyhouse.functions.numbers import percentage, rounded_ratio, sum_or_zero
from tallyhouse.operators.reshape import aggregate_to_rows
from tallyhouse.quality.grades import FAIL, PASS, pass_or_fail
from tallyhouse.quality.rules import Outcome, Rule
from tallyhouse.sources.literals import collect_to_literal_table
from tallyhouse.sources.sinks import append_table

MAX_WORST_RULES = 5


class QualityError(ValueError):
    """Raised when a table fails validation. ``failed_rows`` maps failed rule names to their failed row counts."""

    def __init__(self, failed_rows: dict[str, int]):
        super().__init__(
            "Failed rules: "
            + ", ".join(f"{name} ({count} rows)" for name, count in failed_rows.items())
        )
        self.failed_rows = failed_rows


def _build_rule_result(df: DataFrame, rule: Rule) -> tuple[Outcome, str | None]:
    """Return the rule's result and None, or a failing result and an error message if the rule cannot run."""
    error_result = Outcome(lit(0), lit(False))
    if missing_columns := [name for name in rule.columns if name not in df.columns]:
        return error_result, f"missing column {', '.join(missing_columns)}"
    try:
        result = rule.evaluate(df)
        df.agg(result.failed_rows)  # Resolves the expression without running it.
    except AnalysisException as error:
        return error_result, summarize_error(error)
    return result, None


def _build_report_entry(df: DataFrame, rule: Rule) -> Column:
    result, error_message = _build_rule_result(df, rule)
    passes = result.failed_rows == 0 if result.holds is None else result.holds
    examples = array() if result.examples is None else result.examples
    return struct(
        lit(rule.name).alias("rule_name"),
        F.count("*").alias("total"),
        result.failed_rows.cast("bigint").alias("failed"),
        pass_or_fail(passes).alias("status"),
        examples.cast("array<string>").alias("examples"),
        lit(error_message).cast("string").alias("problem"),
    )


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Eagerly validate the DataFrame and return a report with one row per rule.

    A rule that cannot run, for example due to a missing column, fails with the reason in ``problem``.
    """
    if not rules:
        raise ValueError("A suite needs at least one rule.")
    passed_count = col("total") - col("failed")
    report_df = aggregate_to_rows(
        df, [_build_report_entry(df, rule) for rule in rules]
    ).select(
        "rule_name",
        "total",
        passed_count.alias("passed"),
        "failed",
        percentage(passed_count, "total").alias("pass_rate"),
        "status",
        "examples",
        "problem",
    )
    return collect_to_literal_table(report_df)


def summarize(report_df: DataFrame) -> DataFrame:
    """Return a single row with rule counts, pass rates, total failed rows and the rules with the most failures."""
    rules_passed = count_if(col("status") == PASS)
    failure_sort_key = when(col("failed") > 0, struct(-col("failed"), "rule_name"))
    return report_df.agg(
        F.count("*").alias("total_rules"),
        rules_passed.alias("rules_passed"),
        count_if(col("status") == FAIL).alias("rules_failed"),
        percentage(rules_passed, F.count("*")).alias("rule_pass_rate"),
        sum_or_zero("failed").alias("failed_rows"),
        rounded_ratio(F.sum("pass_rate"), F.count("pass_rate"), "decimal(5,2)").alias(
            "mean_pass_rate"
        ),
        F.slice(sort_array(collect_list(failure_sort_key)), 1, MAX_WORST_RULES)[
            "rule_name"
        ].alias("worst_rules"),
    )


def append_to_history(report_df: DataFrame, path: str) -> None:
    """Append the report, with the current timestamp, to a history table partitioned by status."""
    append_table(
        report_df.withColumn("report_timestamp", current_timestamp()), path, ["status"]
    )


def require_pass(report_df: DataFrame) -> None:
    """Raise ``QualityError`` if any rule in the report failed. Use as a quality gate before publishing."""
    if (
        failed_rules := report_df.filter(col("status") == FAIL)
        .select("rule_name", "failed")
        .collect()
    ):
        raise QualityError(dict(failed_rules))


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``violations`` array with the names of the rules each row violates, in rule order."""
    if table_level_rules := [rule.name for rule in rules if rule.violated is None]:
        raise ValueError(
            f"These rules apply to a whole table, not to a row: {', '.join(table_level_rules)}."
        )
    violation_exprs = [when(rule.violated(df), rule.name) for rule in rules]
    return df.withColumn("violations", array_compact(array(*violation_exprs)))
