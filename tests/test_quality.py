from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.quality import jobs, rules, suite
from tallyhouse.quality.grades import with_score
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import read_table
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture
def accounts(spark):
    # Synthetic test accounts.
    rows = [
        (
            1,
            "a@mail.example",
            "+1 555 010 0000",
            30,
            "active",
            "2024-01-05",
            date(2024, 1, 5),
        ),
        (2, "broken", "12345", -5, "frozen", "2024-02-30", date(2024, 3, 1)),
        (2, None, None, 200, None, "2024-06-01", date(2024, 5, 31)),
        (None, "b@mail.example", "(555) 010-0001", 35, "active", None, None),
        (None, "b@mail.example", "5550100002", None, "closed", "2031-01-01", None),
        (
            3,
            "c@mail.example",
            "5550100003",
            40,
            "active",
            "2019-12-31",
            date(2024, 1, 1),
        ),
    ]
    schema = "id int, email string, phone string, age int, status string, opened string, seen date"
    return create_literal_table(spark, rows, schema)


def collect_rule_results(df, suite_rules) -> dict[str, tuple[int, str]]:
    return {
        row.rule_name: (row.failed, row.status)
        for row in suite.validate(df, suite_rules).collect()
    }


def test_each_rule_type_reports_failure_count_and_status(spark, accounts):
    parent_df = create_literal_table(spark, [(1,), (1,), (2,)], "account int")
    cases = [
        (rules.not_null("id"), 2, "FAIL"),
        (rules.completeness("age", 5 / 6), 1, "PASS"),
        (rules.completeness("id", 0.7), 2, "FAIL"),
        (rules.unique("id"), 2, "FAIL"),
        (rules.unique(["id", "email"]), 1, "FAIL"),
        (rules.data_type("age", "integer"), 0, "PASS"),
        (rules.data_type("age", "string"), 0, "FAIL"),
        (rules.value_range("age", 30, 40), 2, "FAIL"),
        (rules.value_range("age", low=-5), 0, "PASS"),
        (rules.value_range("age", high=200, nulls_pass=False), 1, "FAIL"),
        (rules.allowed_values("status", ["active"]), 3, "FAIL"),
        (rules.matches("status", "act", nulls_pass=True), 5, "FAIL"),
        (rules.email_format("email"), 2, "FAIL"),
        (rules.phone_format("phone"), 2, "FAIL"),
        (rules.date_format("opened"), 2, "FAIL"),
        (rules.timeliness("opened", "2020-01-01", date(2024, 6, 1)), 2, "FAIL"),
        (rules.date_order("opened", "seen"), 1, "FAIL"),
        (rules.condition("status <> 'active' OR age >= 35"), 1, "FAIL"),
        (rules.condition(col("age") > -10, nulls_pass=False), 1, "FAIL"),
        (rules.foreign_key("id", parent_df, "account"), 3, "FAIL"),
        (rules.outliers("age"), 2, "PASS"),
        (rules.outliers("age", "zscore", 1.5), 1, "PASS"),
        (rules.distribution("age", mean=55), 0, "PASS"),
        (rules.distribution("age", mean=55, deviation=10), 0, "FAIL"),
    ]
    named_rules = [
        rule.named(f"{index} {rule.name}") for index, (rule, *_) in enumerate(cases)
    ]
    assert collect_rule_results(accounts, named_rules) == {
        rule.name: case[1:] for rule, case in zip(named_rules, cases, strict=True)
    }


def test_distribution_rule_passes_at_mean_tolerance_boundary(spark):
    ages_df = create_literal_table(spark, [(46,)] * 4 + [(47,)], "age int")
    assert collect_rule_results(ages_df, [rules.distribution("age", mean=42)]) == {
        "distribution_age": (0, "PASS")
    }


def test_invalid_rule_fails_without_affecting_other_rules(accounts):
    report_df = suite.validate(
        accounts,
        [rules.not_null("absent"), rules.condition("age >"), rules.not_null("seen")],
    )
    missing_column, syntax_error, valid_rule = report_df.collect()
    assert (missing_column.status, missing_column.failed, missing_column.problem) == (
        "FAIL",
        0,
        "missing column absent",
    )
    assert (syntax_error.status, "PARSE_SYNTAX_ERROR" in syntax_error.problem) == (
        "FAIL",
        True,
    )
    assert (valid_rule.failed, valid_rule.problem) == (2, None)


def test_builds_rules_from_config(accounts):
    config = [
        {
            "rule": "allowed_values",
            "column": "status",
            "values": ["active"],
            "name": "known_status",
        }
    ]
    [row] = suite.validate(accounts, rules.rules_from_config(config)).collect()
    assert (row.rule_name, row.pass_rate, row.examples) == (
        "known_status",
        50,
        ["closed", "frozen"],
    )
    with pytest.raises(ValueError, match="Unknown rule"):
        rules.rules_from_config([{"rule": "is_pretty"}])


def test_summary_lists_top_failing_rules(accounts):
    report_df = suite.validate(
        accounts,
        [rules.not_null("age"), rules.not_null("id"), rules.value_range("id", 0)],
    )
    top_failing_rules = ["no_nulls_id", "no_nulls_age"]
    assert collect_sorted_rows(suite.summarize(report_df)) == [
        (3, 1, 2, Decimal("33.33"), 3, Decimal("83.33"), top_failing_rules)
    ]


def test_with_violations_accepts_only_row_level_rules(accounts):
    flagged_df = suite.with_violations(
        accounts, [rules.email_format("email"), rules.not_null("status")]
    )
    assert flagged_df.filter("age = 200").first().violations == [
        "email_format",
        "no_nulls_status",
    ]
    with pytest.raises(ValueError, match="whole table"):
        suite.with_violations(accounts, [rules.unique("id")])


def test_grade_lower_bounds_are_inclusive(spark):
    rows = [(passed, 1000) for passed in (599, 600, 700, 800, 949, 950)]
    counts_df = create_literal_table(spark, rows, "passed_rows int, total_rows int")
    assert [row.grade for row in with_score(counts_df).collect()] == [
        "F",
        "D",
        "C",
        "B",
        "A",
        "A+",
    ]


def test_each_run_appends_to_quality_history(spark, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.order_quality_rules(spark, awkward_dir, output_dir=str(tmp_path))
    history_df = spark.read.parquet(str(tmp_path / "quality_history"))
    assert [
        count
        for _, count in collect_sorted_rows(
            history_df.groupBy("report_timestamp").count()
        )
    ] == [12, 12]
    assert len(list(tmp_path.glob("quality_history/status_folder=fail-*"))) == 1


def test_orders_are_partitioned_by_quality_flag_without_row_loss(
    spark, awkward_dir, tmp_path
):
    jobs.order_quality_flags(spark, awkward_dir, output_dir=str(tmp_path))
    passed_count, failed_count = (
        spark.read.parquet(
            str(tmp_path / "flagged_orders" / f"is_quality_pass={flag}")
        ).count()
        for flag in ("true", "false")
    )
    assert passed_count > 0
    assert (
        passed_count + failed_count
        == read_table(spark, awkward_dir, "order_feed").count()
    )


def test_load_totals_count_rows_per_error_code(spark, awkward_dir, tmp_path):
    jobs.order_load_counters(spark, awkward_dir, output_dir=str(tmp_path))
    totals = dict(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "load_totals")))
    )
    feed_df = read_table(spark, awkward_dir, "order_feed")
    assert totals["row_count"] == feed_df.count()
    assert (
        totals["INVALID_QUANTITY"]
        == feed_df.filter("quantity IS NULL OR quantity <= 0").count()
    )


def test_quality_gate_blocks_publishing_on_rule_failure(spark, awkward_dir, tmp_path):
    with pytest.raises(suite.QualityError) as exc_info:
        jobs.validate_customer_profiles(spark, awkward_dir, output_dir=str(tmp_path))
    assert exc_info.value.failed_rows["no_nulls_nickname"] == 0
    assert not any(tmp_path.iterdir())

    lenient_rules = [{"rule": "unique", "columns": "row_id"}]
    jobs.validate_customer_profiles(
        spark, awkward_dir, output_dir=str(tmp_path), rules=lenient_rules
    )
    assert spark.read.parquet(str(tmp_path / "validated_customers")).count() == 150


def test_layouts_preserve_row_count_and_only_key_partitioning_is_skewed(spark):
    data_dir = get_sample_dir("sf0.001")
    by_layout = jobs.profile_partition_balance(spark, data_dir).groupBy("layout")
    stats = {
        row[0]: row[1:]
        for row in by_layout.agg(
            F.count("*"), F.sum("row_count"), F.max("ratio_to_mean")
        ).collect()
    }
    row_count = read_table(spark, data_dir, "landing_order_items").count()
    assert stats["even"] == (8, row_count, pytest.approx(1, abs=0.01))
    assert stats["coalesced"] == (4, row_count, pytest.approx(1, abs=0.01))
    assert stats["by_product_id"][:2] == (8, row_count)
    assert stats["by_product_id"][2] > 1.2


def test_empty_partitions_are_reported(spark, empty_dir):
    balance_df = (
        jobs.profile_partition_balance(spark, empty_dir)
        .select("layout", "empty_partitions")
        .distinct()
    )
    assert collect_sorted_rows(balance_df) == [
        ("by_product_id", 8),
        ("coalesced", 4),
        ("even", 8),
    ]
