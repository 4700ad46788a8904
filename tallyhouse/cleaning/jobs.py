"""Cleaning jobs for the customer export and the order feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.cleaning import customers
from tallyhouse.cleaning.cleaner import quick_clean
from tallyhouse.cleaning.conversion import FAILED_COLUMNS, convert_types
from tallyhouse.cleaning.outliers import (
    cap_outliers,
    build_capping_report,
    flag_outliers,
    compute_quartiles,
)
from tallyhouse.operators.duplicates import flag_duplicates
from tallyhouse.periods import SHOP_AS_OF
from tallyhouse.plans.scratch import resolve_output_path
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_table


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def clean_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = SHOP_AS_OF,
) -> DataFrame:
    """Deduplicate and clean the customer export, then write it partitioned by country."""
    cleaned_df = customers.clean_accounts(_read_profiles(spark, data_dir), as_of)
    return replace_table(
        cleaned_df,
        resolve_output_path(spark, output_dir, "clean_customers"),
        ["country"],
        verify=True,
    )


def clean_before_after(
    spark: SparkSession, data_dir: str, *, as_of: date = SHOP_AS_OF
) -> DataFrame:
    """Count data quality defects in the customer export before and after cleaning."""
    profiles_df = _read_profiles(spark, data_dir)
    return customers.compare_defects(
        profiles_df, customers.clean_accounts(profiles_df, as_of)
    )


def clean_chain(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the mailing list cleaning pipeline on customer profiles and write a per-step report."""
    cleaner = customers.build_mailing_list_cleaner(_read_profiles(spark, data_dir))
    replace_table(
        cleaner.report(), resolve_output_path(spark, output_dir, "cleaning_steps")
    )
    return cleaner.frame


def clean_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts after each step of the cleaning pipeline."""
    return customers.build_mailing_list_cleaner(
        _read_profiles(spark, data_dir)
    ).report()


def clean_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer profiles with the defaults: deduplicate, impute medians and modes, and lowercase text."""
    accounts_df = _read_profiles(spark, data_dir).select(
        "row_id", *customers.ACCOUNT_COLUMNS
    )
    return quick_clean(
        accounts_df, order=["row_id"], text_columns=["name", "email", "country"]
    ).frame


def clean_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate orders and mark the records that keep-first and keep-last deduplication would retain."""
    return flag_duplicates(
        read_table(spark, data_dir, "order_feed"),
        "order_id",
        ["received_at"],
        "record_id",
    )


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which customers each null-dropping rule would keep, with forward- and backward-filled ages."""
    return customers.compare_missing_value_strategies(_read_profiles(spark, data_dir))


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and cap salary outliers, and show which rows the IQR and z-score methods would keep."""
    return flag_outliers(
        _read_profiles(spark, data_dir).select("row_id", "salary"), "salary"
    ).drop("salary")


def clean_feed_estimated_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    columns: Sequence[str] = ("quantity", "price", "amount"),
    exact: bool = False,
) -> DataFrame:
    """Cap order feed outliers at the IQR fences (approximate by default), write the result and report changes."""
    feed_df = read_table(spark, data_dir, "order_feed")
    quartiles_by_column = compute_quartiles(feed_df, columns, exact=exact)
    capped_df = replace_table(
        cap_outliers(feed_df, quartiles_by_column),
        resolve_output_path(spark, output_dir, "capped_order_feed"),
    )
    return build_capping_report(feed_df, capped_df, quartiles_by_column)


def clean_convert_types(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Cast registration date, age and salary, listing failed conversions or raising on them in strict mode."""
    target_types = {"registration_date": "date", "age": "double", "salary": "int"}
    return convert_types(
        _read_profiles(spark, data_dir), target_types, strict=strict
    ).select(
        "row_id",
        "registration_date",
        col("registration_date").cast("timestamp_ntz").alias("registration_time"),
        "age",
        "salary",
        FAILED_COLUMNS,
    )
