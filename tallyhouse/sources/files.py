"""Export formats, write modes and compaction for file-based tables."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.plans.sizing import estimate_size_bytes, get_target_task_bytes
from tallyhouse.sources.folders import Folder

WRITTEN = "written"
SKIPPED = "skipped"
REFUSED = "refused"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed to round-trip data through it."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, mode: str = "overwrite") -> None:
        df.write.save(path, self.source, mode, **self.options)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return spark.read.load(path, self.source, schema, **self.options)


# Spark's text formats default to millisecond precision.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# These options round-trip every value except the string "NULL", which is read back as null.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": "\\",
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
    **_MICROSECOND_TIMESTAMP_OPTIONS,
}

FORMATS = {
    "csv": FileFormat("csv", _LOSSLESS_CSV_OPTIONS),
    "json": FileFormat("json", _MICROSECOND_TIMESTAMP_OPTIONS),
    "orc_snappy": FileFormat("orc", {"compression": "snappy"}),
    "parquet_none": FileFormat("parquet", {"compression": "none"}),
    "parquet_snappy": FileFormat("parquet", {"compression": "snappy"}),
    "parquet_gzip": FileFormat("parquet", {"compression": "gzip"}),
    "parquet_lz4": FileFormat("parquet", {"compression": "lz4"}),
}


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` and ``length`` of the directory's data files without reading their contents."""
    return spark.read.load(directory, "binaryFile", pathGlobFilter=pattern).select(
        "path", "length"
    )


def get_file_stats(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row with the ``file_count`` and total ``size_bytes`` of the directory's data files."""
    return list_files(spark, directory).agg(
        count("*").alias("file_count"), sum_or_zero("length").alias("size_bytes")
    )


def write_with_mode(df: DataFrame, path: str, mode: str) -> str:
    """Write Parquet in ``overwrite``, ``append``, ``ignore`` or ``error`` mode and return the write status."""
    is_skipped = mode == "ignore" and Folder(df.sparkSession, path).exists()
    try:
        df.write.parquet(path, mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return REFUSED
    return SKIPPED if is_skipped else WRITTEN


def compact(
    spark: SparkSession, source: str, target: str, max_files: int | None = None
) -> DataFrame:
    """Compact a Parquet table into a new directory and return the result. The source is left unchanged.

    By default, output files are about the target task size, which scales to any table. ``max_files``
    also caps write parallelism, so it is best suited to moderately sized tables or partitions.
    Neither option triggers a shuffle.
    """
    df = spark.read.parquet(source)
    num_files = max_files or math.ceil(
        estimate_size_bytes(df) / get_target_task_bytes(spark)
    )
    df.coalesce(
        min(num_files, get_file_stats(spark, source).first().file_count)
    ).write.parquet(target, "error")
    return spark.read.schema(df.schema).parquet(target)
