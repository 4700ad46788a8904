"""Load staff records, accepting or rejecting each file as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.text_records import (
    FILE_NAME,
    FILE_PATH,
    get_malformed_files,
    get_rows_from_valid_files,
)


def load_valid_files(
    files_df: DataFrame, records_df: DataFrame, path: str
) -> DataFrame:
    """Replace the table with the records from files with no malformed lines, and return a per-file load report."""
    loaded_df = replace_table(get_rows_from_valid_files(records_df), path)
    totals_df = loaded_df.groupBy(FILE_PATH).agg(
        count("*").alias("rows"), F.sum("salary").alias("salaries")
    )
    failed_files_df = get_malformed_files(records_df).withColumn(
        "status", lit("failed")
    )
    return (
        files_df.join(failed_files_df, FILE_PATH, "left")
        .join(totals_df, FILE_PATH, "left")
        .select(
            FILE_PATH,
            FILE_NAME,
            coalesce("status", lit("loaded")).alias("status"),
            coalesce_zero("rows").alias("rows_loaded"),
            coalesce_zero("salaries").alias("salary_sum"),
        )
    )
