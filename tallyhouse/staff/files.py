"""Ingest staff files sent by other offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, trunc

from tallyhouse.plans.scratch import resolve_output_path
from tallyhouse.sources import text_records
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.text_records import Dialect
from tallyhouse.staff.loads import load_valid_files

RECORD_SCHEMA = "id bigint, name string, email string, department string, salary int, age int, hire_date date"

CSV_DIALECT = Dialect()
PSV_DIALECT = Dialect(
    file_pattern="*.psv", separator="|", null_token="N/A", date_format="dd/MM/yyyy"
)


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Load CSV files, writing valid rows to a staging table and malformed lines to an error table.

    If ``strict``, a malformed line raises ``MalformedLineError`` before either table is written.
    """
    records_df = text_records.read_delimited(
        spark, data_dir, RECORD_SCHEMA, CSV_DIALECT
    )
    valid_df = (
        text_records.require_well_formed(records_df)
        if strict
        else text_records.get_valid_rows(records_df)
    )
    replace_table(valid_df, resolve_output_path(spark, output_dir, "staff_staging"))
    replace_table(
        text_records.get_malformed_lines(records_df),
        resolve_output_path(spark, output_dir, "staff_errors"),
    )
    return records_df


def load_whole_csv_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files, rejecting any file with a malformed line, and return a per-file load report."""
    records_df = text_records.read_delimited(
        spark, data_dir, RECORD_SCHEMA, CSV_DIALECT
    )
    files_df = text_records.list_matching_files(
        spark, data_dir, CSV_DIALECT.file_pattern
    )
    return load_valid_files(
        files_df, records_df, resolve_output_path(spark, output_dir, "staff_staging")
    )


def count_monthly_hires(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the hire count and average salary per month from pipe-separated files, dropping malformed lines."""
    monthly_hires_df = (
        text_records.get_valid_rows(
            text_records.read_delimited(spark, data_dir, RECORD_SCHEMA, PSV_DIALECT)
        )
        .groupBy(trunc("hire_date", "month").alias("hire_month"))
        .agg(count("*").alias("hires"), avg("salary").alias("avg_salary"))
    )
    return replace_table(
        monthly_hires_df, resolve_output_path(spark, output_dir, "monthly_hires")
    )


def load_json_files(
    spark: SparkSession, data_dir: str, *, infer_schema: bool = False
) -> DataFrame:
    """Read JSON Lines files into a typed DataFrame, keeping malformed lines in ``corrupt_record``."""
    return text_records.read_json_lines(
        spark, data_dir, None if infer_schema else RECORD_SCHEMA
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column from a full scan of the directory's CSV files."""
    return text_records.infer_types(
        text_records.read_as_text(spark, data_dir, CSV_DIALECT)
    )
