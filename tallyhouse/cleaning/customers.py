"""Cleaning pipelines for the customer account export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, initcap, lower, trim, upper

from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.cleaning.missing import (
    FillMethod,
    count_non_missing,
    handle_missing,
    non_finite_as_null,
    meets_non_missing_threshold,
)
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.duplicates import deduplicate_by_key, count_duplicates
from tallyhouse.operators.ordered import fill_nulls_in_order
from tallyhouse.plans.scratch import materialize

ACCOUNT_COLUMNS = (
    "customer_id",
    "name",
    "email",
    "age",
    "salary",
    "registration_date",
    "country",
)

# Placeholders for missing values, and the valid age range.
UNKNOWN_NAME = "Unknown"
PLACEHOLDER_EMAIL = "no-email@example.com"
AGE_RANGE = (0, 120)


def clean_accounts(profiles_df: DataFrame, as_of: date) -> DataFrame:
    """Keep the first row per customer ID, standardize text, fill missing values, and clamp age and salary.

    Means are computed before clamping. Missing or unparseable registration dates default to ``as_of``.
    """
    deduplicated_df = deduplicate_by_key(profiles_df, "customer_id", ["row_id"]).select(
        *ACCOUNT_COLUMNS
    )
    standardized_df = non_finite_as_null(deduplicated_df).withColumns(
        {
            "name": initcap(trim("name")),
            "email": lower(trim("email")),
            "country": upper(trim("country")),
            "registration_date": parse_date("registration_date"),
        }
    )
    fill_strategy = {
        "name": UNKNOWN_NAME,
        "email": PLACEHOLDER_EMAIL,
        "age": FillMethod.MEAN,
        "salary": FillMethod.MEAN,
        "country": FillMethod.MODE,
        "registration_date": as_of,
    }
    return handle_missing(materialize(standardized_df), fill_strategy).withColumns(
        {
            "age": clamp(col("age").cast("int"), *AGE_RANGE),
            "salary": clamp("salary", low=0),
        }
    )


def _count_defects(accounts_df: DataFrame, count_column: str) -> DataFrame:
    counts_df = non_finite_as_null(accounts_df).agg(
        count("*").alias("rows"),
        *[
            count_if(col(name).isNull()).alias(f"null_{name}")
            for name in ACCOUNT_COLUMNS
        ],
        count_duplicates(accounts_df, "customer_id").scalar().alias("duplicate_ids"),
        count_if(~col("age").between(*AGE_RANGE)).alias("age_out_of_range"),
        count_if(col("salary") < 0).alias("negative_salary"),
    )
    return counts_df.unpivot([], None, "metric", count_column)


def compare_defects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows, nulls per column, duplicate IDs and out-of-range values before and after cleaning."""
    return _count_defects(before_df, "before_count").join(
        _count_defects(after_df, "after_count"), "metric"
    )


def build_mailing_list_cleaner(profiles_df: DataFrame) -> Cleaner:
    """Build the cleaning pipeline for the mailing list.

    It deduplicates by name and age, fills missing names and ages, standardizes names, and removes rows with
    invalid emails or salary outliers.
    """
    return (
        Cleaner(
            profiles_df.select("row_id", "name", "email", "age", "salary"),
            order=["row_id"],
        )
        .remove_duplicates(["name", "age"])
        .handle_missing({"name": UNKNOWN_NAME, "age": FillMethod.MEDIAN})
        .standardize_text("name")
        .validate_email("email", remove_invalid=True)
        .remove_outliers("salary")
    )


def compare_missing_value_strategies(profiles_df: DataFrame) -> DataFrame:
    """Flag the rows that each null-dropping rule would keep, and add forward- and backward-filled ages."""
    flagged_df = profiles_df.select(
        "row_id",
        "customer_id",
        "age",
        count_non_missing(profiles_df, ACCOUNT_COLUMNS).alias("filled_count"),
        meets_non_missing_threshold(profiles_df, ACCOUNT_COLUMNS).alias("kept_any"),
        meets_non_missing_threshold(profiles_df, ACCOUNT_COLUMNS, at_least=1).alias(
            "kept_all"
        ),
        meets_non_missing_threshold(profiles_df, ACCOUNT_COLUMNS, at_least=5).alias(
            "kept_thresh"
        ),
        meets_non_missing_threshold(profiles_df, ["customer_id", "email"]).alias(
            "kept_subset"
        ),
    )
    filled_df = fill_nulls_in_order(
        flagged_df,
        ["customer_id", "row_id"],
        forward={"age_forward": "age"},
        backward={"age_backward": "age"},
    )
    return filled_df.drop("customer_id", "age")
