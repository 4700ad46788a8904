"""Data quality checks for shop orders: row-level flags, quality score, rule suites and load counters."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    split,
    when,
)

from tallyhouse.functions.columns import all_of, all_not_null
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import nan_as_null, coalesce_zero, sum_or_zero
from tallyhouse.functions.text import is_email, is_null_or_empty
from tallyhouse.periods import FIRST_TRADING_DAY
from tallyhouse.quality.grades import with_score

# Required order columns and accepted values.
REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "email",
    "amount",
    "order_date",
    "status",
    "country",
)
ACCEPTED_STATUSES = ("pending", "completed", "cancelled")
ACCEPTED_COUNTRIES = ("USA", "UK", "Canada")
MAX_AMOUNT = 100_000

# Load counters track orders with these statuses and orders above the high-value threshold.
COUNTED_STATUSES = ("completed", "failed", "cancelled")
HIGH_VALUE_AMOUNT = 500
VALID = "VALID"

RULES = (
    *(
        {"name": f"{column}_not_null", "rule": "not_null", "column": column}
        for column in REQUIRED_COLUMNS
    ),
    {"name": "email_regex", "rule": "email_format", "column": "email"},
    {
        "name": "amount_range",
        "rule": "value_range",
        "column": "amount",
        "low": 0,
        "high": MAX_AMOUNT,
        "nulls_pass": False,
    },
    {
        "name": "status_allowed",
        "rule": "allowed_values",
        "column": "status",
        "values": ACCEPTED_STATUSES,
    },
    {
        "name": "country_allowed",
        "rule": "allowed_values",
        "column": "country",
        "values": ACCEPTED_COUNTRIES,
    },
    {"name": "order_id_unique", "rule": "unique", "columns": "order_id"},
)

_FLAG_TO_ISSUE = {
    "is_valid_email": "invalid_emails",
    "is_valid_amount": "invalid_amounts",
    "is_valid_status": "invalid_statuses",
    "is_valid_country": "invalid_countries",
    "is_valid_date": "invalid_dates",
}


def build_business_rules(as_of: date) -> list[dict]:
    """Return rule configs for date validity and cross-field consistency."""
    return [
        {"name": "readable_date", "rule": "date_format", "column": "order_date"},
        {
            "name": "not_in_future",
            "rule": "timeliness",
            "column": "order_date",
            "latest": as_of,
        },
        {
            "name": "not_too_old",
            "rule": "timeliness",
            "column": "order_date",
            "earliest": FIRST_TRADING_DAY,
        },
        {
            "name": "placed_before_received",
            "rule": "date_order",
            "start": "order_date",
            "end": "received_at",
        },
        {
            "name": "completed_is_paid",
            "rule": "condition",
            "expression": "status <> 'completed' OR amount > 0",
        },
    ]


def with_quality_flags(orders_df: DataFrame, as_of: date | Column) -> DataFrame:
    """Add one flag column per check, plus ``is_quality_pass``.

    Checking a null value yields a null flag. Supports streaming DataFrames.
    """
    order_date = parse_date("order_date")
    is_unpaid = (col("status") == "completed") & (col("amount") <= 0)
    flagged_df = orders_df.withColumns(
        {
            "has_null": ~all_not_null(REQUIRED_COLUMNS),
            "is_valid_email": is_email("email"),
            "is_valid_amount": col("amount").between(0, MAX_AMOUNT),
            "is_valid_status": col("status").isin(*ACCEPTED_STATUSES),
            "is_valid_country": col("country").isin(*ACCEPTED_COUNTRIES),
            "is_valid_date": order_date.isNotNull(),
            "is_future_date": order_date > as_of,
            "is_consistent": ~coalesce(is_unpaid, lit(False)),
        }
    )
    # A null flag implies has_null or an invalid date, so the conjunction itself is never null.
    passes_all_checks = all_of(
        [~col("has_null"), ~col("is_future_date"), *_FLAG_TO_ISSUE]
    )
    return flagged_df.withColumn("is_quality_pass", passes_all_checks)


def pass_counts() -> list[Column]:
    """Return the ``total_rows``, ``passed_rows`` and ``failed_rows`` aggregate expressions for flagged orders."""
    return [
        count("*").alias("total_rows"),
        count_if("is_quality_pass").alias("passed_rows"),
        count_if(~col("is_quality_pass")).alias("failed_rows"),
    ]


def score(flagged_df: DataFrame) -> DataFrame:
    """Return a single row with the order pass rate, its grade and the row count per issue type."""
    counts_df = flagged_df.agg(
        *pass_counts(),
        count_if("has_null").alias("null_rows"),
        *[count_if(~col(flag)).alias(issue) for flag, issue in _FLAG_TO_ISSUE.items()],
        count_if("is_future_date").alias("future_dates"),
    )
    return with_score(counts_df)


def _reason_code_conditions() -> dict[str, Column]:
    return {
        "NULL_CUSTOMER": is_null_or_empty("customer_id"),
        "NULL_PRODUCT": is_null_or_empty("product_id"),
        "INVALID_AMOUNT": coalesce_zero(nan_as_null("amount")) <= 0,
        "INVALID_QUANTITY": coalesce_zero("quantity") <= 0,
    }


def with_validation_result(orders_df: DataFrame) -> DataFrame:
    """Add ``validation_result`` with each order's comma-separated failure reason codes, or ``VALID``."""
    reason_codes = concat_ws(
        ",",
        *[
            when(condition, code)
            for code, condition in _reason_code_conditions().items()
        ],
    )
    return orders_df.withColumn(
        "validation_result", when(reason_codes == "", VALID).otherwise(reason_codes)
    )


def compute_load_counters(loaded_df: DataFrame) -> DataFrame:
    """Count total, per-status and high-value rows for each validation result.

    Counts come from the loaded table because accumulators would double-count rows on task retries.
    """
    return loaded_df.groupBy("validation_result").agg(
        count("*").alias("row_count"),
        *[
            count_if(col("status") == status).alias(f"{status}_rows")
            for status in COUNTED_STATUSES
        ],
        count_if(nan_as_null("amount") > HIGH_VALUE_AMOUNT).alias("high_value_rows"),
    )


def load_totals(counters_df: DataFrame) -> DataFrame:
    """Total each ``compute_load_counters`` metric and each reason code, returning one row per ``counter``."""
    reason_codes = split("validation_result", ",")
    totals_df = counters_df.agg(
        *[
            sum_or_zero(name).alias(name)
            for name in counters_df.columns
            if name != "validation_result"
        ],
        *[
            sum_or_zero(
                when(array_contains(reason_codes, code), col("row_count"))
            ).alias(code)
            for code in _reason_code_conditions()
        ],
    )
    return totals_df.unpivot([], None, "counter", "total")
