"""Parse delimited and JSON Lines files that may contain malformed lines into typed DataFrames.

A *records* DataFrame has one row per line. It contains ``file_path`` (relative to the input directory and unique per
file), ``file_name`` (the base name), the parsed fields (null where parsing fails) and ``corrupt_record`` (the raw line,
if malformed). Directories are searched recursively.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    element_at,
    from_csv,
    from_json,
    json_array_length,
    least,
    lit,
    replace,
    size,
    spark_partition_id,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.functions.columns import all_of, as_column
from tallyhouse.functions.dates import ISO_DATE, ISO_TIMESTAMP, parse_date
from tallyhouse.functions.text import matches_fully
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import aggregate_to_rows, union_by_name
from tallyhouse.plans.scratch import materialize, materialize_unless_small
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literals import create_literal_table

FILE_PATH = "file_path"
FILE_NAME = "file_name"
CORRUPT_RECORD = "corrupt_record"

_BLANK_PATTERN = r"[\x00-\x20]+"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_FAMILY_TO_SPARK_TYPE = {
    "integer": "bigint",
    "fraction": "double",
    "date": "date",
    "string": "string",
}


class MalformedLineError(ValueError):
    """Raised when a strict read finds lines that do not match the schema."""


def _create_glob_reader(
    spark: SparkSession, pattern: str, file_format: str
) -> DataFrameReader:
    return spark.read.format(file_format).options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class Dialect:
    """Format settings for delimited files.

    Each file starts with a header. Whitespace is preserved, and the null token is read as null even when quoted.
    """

    file_pattern: str = "*.csv"
    separator: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_token: str = "NULL"
    date_format: str = ISO_DATE
    timestamp_format: str = ISO_TIMESTAMP

    def options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "nullValue": self.null_token,
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "enableDateTimeParsingFallback": "false",
        }


def _file_columns(spark: SparkSession, directory: str) -> list[Column]:
    """Return columns for the file's path, relative to the directory or a glob's fixed prefix, and its base name."""
    root = re.split(r"/[^/]*[*?\[{]", Folder(spark, directory).absolute_path())[0]
    # Spark returns a URI-encoded path. Escape "+" so that url_decode does not turn it into a space.
    segments = split(
        url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B"))), "/+"
    )
    start_index = least(lit(len(re.findall("[^/]+", root)) + 1), size(segments))
    relative_path = array_join(F.slice(segments, start_index, size(segments)), "/")
    return [relative_path.alias(FILE_PATH), element_at(segments, -1).alias(FILE_NAME)]


def list_matching_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return the ``file_path`` and ``file_name`` of every matching file, including those with no data lines."""
    return (
        _create_glob_reader(spark, pattern, "binaryFile")
        .load(directory)
        .select(_file_columns(spark, directory))
    )


def _read_blank_lines(
    spark: SparkSession, directory: str, dialect: Dialect
) -> DataFrame:
    """Read whitespace-only lines. They count as data, but the CSV parser skips them as if they were empty."""
    return (
        _create_glob_reader(spark, dialect.file_pattern, "text")
        .load(directory)
        .filter(matches_fully("value", _BLANK_PATTERN))
    )


def _read_data_lines(
    spark: SparkSession, directory: str, dialect: Dialect
) -> DataFrame:
    """Read raw lines, excluding headers. Only the CSV reader can identify the header in a file with multiple splits."""
    raw_line_options = {
        "header": True,
        "sep": "\x1f",
        "quote": "",
        "columnNameOfCorruptRecord": "several_fields",
    }
    lines_df = _create_glob_reader(spark, dialect.file_pattern, "csv").load(
        directory, schema="value string, several_fields string", **raw_line_options
    )
    file_columns = _file_columns(spark, directory)
    non_blank_df = lines_df.select(
        *file_columns, coalesce("several_fields", "value").alias("value")
    )
    return union_by_name(
        [
            non_blank_df,
            _read_blank_lines(spark, directory, dialect).select(*file_columns, "value"),
        ]
    )


def _parse_records(
    lines_df: DataFrame,
    schema_ddl: str,
    parse_line: Callable[[StructType], Column],
    date_format: str,
) -> DataFrame:
    """Parse each line's ``value``. Dates are read as strings first, as Spark's parsers accept signed or long years."""
    schema = StructType.fromDDL(schema_ddl)
    record = col("record")
    date_columns = [
        field.name for field in schema if isinstance(field.dataType, DateType)
    ]
    raw_fields = [
        StructField(field.name, StringType()) if field.name in date_columns else field
        for field in schema
    ]
    parsed_df = lines_df.withColumn(
        "record", parse_line(StructType(raw_fields).add(CORRUPT_RECORD, "string"))
    )

    values = {
        name: (
            parse_date(record[name], date_format)
            if name in date_columns
            else record[name]
        )
        for name in schema.names
    }
    date_checks = [
        record[name].isNull() | values[name].isNotNull() for name in date_columns
    ]
    is_valid = all_of(
        [record.isNotNull(), record[CORRUPT_RECORD].isNull(), *date_checks]
    )
    return parsed_df.select(
        FILE_PATH,
        FILE_NAME,
        *[value.alias(name) for name, value in values.items()],
        when(~is_valid, col("value")).alias(CORRUPT_RECORD),
    )


def read_delimited(
    spark: SparkSession, directory: str, schema_ddl: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read records from the directory's matching files. A line with too few or too many fields is malformed.

    The result is materialized so that lines are parsed only once, since a load reads them several times.
    """
    options = {**dialect.options(), "columnNameOfCorruptRecord": CORRUPT_RECORD}

    def parse_line(schema: StructType) -> Column:
        return from_csv("value", schema.toDDL(), options)

    return materialize(
        _parse_records(
            _read_data_lines(spark, directory, dialect),
            schema_ddl,
            parse_line,
            dialect.date_format,
        )
    )


def read_json_lines(
    spark: SparkSession,
    directory: str,
    schema_ddl: str | None = None,
    pattern: str = "*.jsonl",
) -> DataFrame:
    """Read records from the directory's JSON Lines files, inferring the schema from all lines if none is given.

    With a schema, each line must be exactly one object. Spark's JSON reader would expand an array into multiple
    rows and ignore trailing text after the object, so the lines are read as text and parsed here.
    """
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
        "allowSingleQuotes": "false",
    }
    file_columns = _file_columns(spark, directory)
    line = col("value")
    if schema_ddl is None:
        return (
            _create_glob_reader(spark, pattern, "json")
            .load(directory, **options)
            .select(*file_columns, "*")
        )

    is_single_object = line.rlike(r"\A\s*\{") & (
        json_array_length(concat(lit("["), line, lit("]"))) == 1
    )
    lines_df = (
        _create_glob_reader(spark, pattern, "text")
        .load(directory)
        .filter(line != "")
        .select(*file_columns, line)
    )
    return _parse_records(
        lines_df,
        schema_ddl,
        lambda schema: when(is_single_object, from_json(line, schema, options)),
        ISO_DATE,
    )


def get_valid_rows(records_df: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the ``corrupt_record`` column."""
    return records_df.filter(col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)


def get_malformed_lines(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col(CORRUPT_RECORD).isNotNull()).select(
        FILE_PATH, CORRUPT_RECORD
    )


def get_malformed_files(records_df: DataFrame) -> DataFrame:
    return get_malformed_lines(records_df).select(FILE_PATH).distinct()


def get_rows_from_valid_files(records_df: DataFrame) -> DataFrame:
    """Return the records from files with no malformed lines."""
    # Lines have no ID and may be duplicated, so salt by input partition to avoid skew from a large file.
    malformed_files_df = materialize_unless_small(get_malformed_files(records_df))
    return lookup_join(
        get_valid_rows(records_df),
        malformed_files_df,
        FILE_PATH,
        "anti",
        spread_by=spark_partition_id(),
    )


def require_well_formed(records_df: DataFrame) -> DataFrame:
    """Return all records, or raise ``MalformedLineError`` with an example if any line is malformed."""
    if example := get_malformed_lines(records_df).first():
        raise MalformedLineError(
            f"Malformed line in {example[FILE_PATH]}: {example[CORRUPT_RECORD]!r}"
        )
    return get_valid_rows(records_df)


def infer_types(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Infer the narrowest ``type_family`` that fits all values of each string column, in a single full scan."""

    def build_column_profile(position: int, name: str) -> Column:
        value = as_column(name)
        type_family = (
            when(bool_and(matches_fully(value, _INTEGER_PATTERN)), "integer")
            .when(bool_and(matches_fully(value, _DECIMAL_PATTERN)), "fraction")
            .when(
                (count(value) > 0)
                & (count(parse_date(value, date_format)) == count(value)),
                "date",
            )
            .otherwise("string")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            type_family.alias("type_family"),
            count(value).alias("non_null"),
        )

    if not raw_df.columns:
        schema_ddl = (
            "column_name string, column_no int, type_family string, non_null bigint"
        )
        return create_literal_table(raw_df.sparkSession, [], schema_ddl)
    return aggregate_to_rows(
        raw_df,
        [
            build_column_profile(position, name)
            for position, name in enumerate(raw_df.columns, start=1)
        ],
    )


def read_as_text(
    spark: SparkSession, directory: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read delimited files as string columns named by the header. The result has no columns if no file matches."""
    if list_matching_files(spark, directory, dialect.file_pattern).isEmpty():
        return spark.range(0).drop("id")
    parsed_df = _create_glob_reader(spark, dialect.file_pattern, "csv").load(
        directory, header=True, **dialect.options()
    )
    return union_by_name(
        [
            parsed_df,
            _read_blank_lines(spark, directory, dialect).toDF(parsed_df.columns[0]),
        ]
    )


def read_with_inferred_schema(
    spark: SparkSession, directory: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read delimited files and cast each column to the type inferred by ``infer_types``."""
    raw_df = read_as_text(spark, directory, dialect)

    def cast_column(name: str, type_family: str) -> Column:
        value = (
            parse_date(name, dialect.date_format)
            if type_family == "date"
            else as_column(name)
        )
        return value.cast(_FAMILY_TO_SPARK_TYPE[type_family]).alias(name)

    inferred_types = infer_types(raw_df, dialect.date_format).collect()
    return raw_df.select(
        [cast_column(row.column_name, row.type_family) for row in inferred_types]
    )
