"""Path-based Parquet sinks that limit small files and spread skewed partitions across tasks."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    concat,
    count,
    crc32,
    format_string,
    lit,
    lower,
    regexp_replace,
    substring,
)
from pyspark.sql.types import BooleanType, StringType

from tallyhouse.errors import VerificationError
from tallyhouse.functions.columns import as_column, as_columns
from tallyhouse.plans.sizing import is_tiny
from tallyhouse.sources.folders import (
    Folder,
    parse_valid_dates,
    limit_listing_parallelism,
)
from tallyhouse.sources.versions import (
    get_current_version,
    new_version,
    archive_subfolders,
)

_CODEC = "snappy"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_KEY_SUFFIX = "_folder"
_KEY_PREFIX_LENGTH = 16


def cluster_for_write(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition or bucket.

    A rebalance lets Spark split a hot key across tasks. For a tiny table, file creation dominates the cost
    and a rebalance would leave one task writing every file, so it is repartitioned across the cores instead.
    Boolean columns need no shuffle, since they add only one or two files per task.
    """
    if all(isinstance(frame.schema[name].dataType, BooleanType) for name in columns):
        return frame
    if is_tiny(frame):
        return frame.repartition(
            frame.sparkSession.sparkContext.defaultParallelism, *columns
        )
    return frame.hint("rebalance", *columns)


def _encode_partition_key(value: Column) -> Column:
    """Encode a string as a short name that is safe on any file system: a sanitized prefix plus a checksum."""
    prefix = lower(
        regexp_replace(substring(value, 1, _KEY_PREFIX_LENGTH), "[^A-Za-z0-9]", "_")
    )
    return concat(prefix, format_string("-%08x", crc32(value.cast("binary"))))


def _prepare_partitioned_write(
    frame: DataFrame, partition_by: Sequence[str], regroup: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and its physical partition columns.

    String columns are stored unchanged in the data files, with an encoded ``<name>_folder`` as the partition column.
    """
    is_string = {
        name: isinstance(frame.schema[name].dataType, StringType)
        for name in partition_by
    }
    partition_columns = [
        name + _PARTITION_KEY_SUFFIX * is_string[name] for name in partition_by
    ]
    encoded_keys = {
        name + _PARTITION_KEY_SUFFIX: _encode_partition_key(as_column(name))
        for name in partition_by
        if is_string[name]
    }
    output_df = frame.withColumns(encoded_keys)
    return (
        cluster_for_write(output_df, partition_columns) if regroup else output_df
    ), partition_columns


def write_table(
    frame: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    *,
    verify: bool = False,
    regroup: bool = True,
    codec: str = _CODEC,
) -> None:
    """Write a table to an empty directory, ensuring its schema can be inferred even if it has no rows.

    With ``verify``, the row count observed during the write is compared with the count read back. Without
    ``regroup``, the shuffle is skipped and each task writes one file to every partition it has rows for.
    """
    output_df, partition_columns = _prepare_partitioned_write(
        frame, partition_by, regroup
    )
    observation = Observation()
    observed_df = (
        output_df.observe(observation, count("*").alias("rows"))
        if verify
        else output_df
    )
    observed_df.write.parquet(folder.path, "append", partition_columns, codec)
    if partition_columns and not folder.has_subfolder():
        null_partition = folder.child(
            "/".join(f"{name}={_NULL_PARTITION}" for name in partition_columns)
        )
        output_df.drop(*partition_columns).limit(0).write.parquet(
            null_partition.path, "append", compression=codec
        )

    limit_listing_parallelism(frame.sparkSession)
    if verify:
        actual_count = (
            frame.sparkSession.read.schema(output_df.schema)
            .parquet(folder.path)
            .count()
        )
        if actual_count != observation.get["rows"]:
            raise VerificationError(
                f"Wrote {observation.get['rows']} rows to {folder.path}, but read back {actual_count}."
            )


def replace_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    verify: bool = False,
    regroup: bool = True,
    codec: str = _CODEC,
) -> DataFrame:
    """Replace the table at ``path``, even if ``frame`` is empty, and return the stored table.

    The old table stays in place until the new one is written and verified, so ``frame`` can safely read from it.
    """
    spark = frame.sparkSession
    with new_version(Folder(spark, path)) as staging_dir:
        write_table(
            frame,
            staging_dir,
            partition_by,
            verify=verify,
            regroup=regroup,
            codec=codec,
        )
    return (
        spark.read.schema(frame.schema).parquet(path).select(as_columns(frame.columns))
    )


def append_table(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``, creating it if needed."""
    output_df, partition_columns = _prepare_partitioned_write(frame, partition_by)
    output_df.write.parquet(path, "append", partition_columns, _CODEC)


def read_output_table(spark: SparkSession, path: str, **filters: object) -> DataFrame:
    """Read a stored table with optional null-safe equality filters, pruning partitions where possible."""
    limit_listing_parallelism(spark)
    df = spark.read.parquet(get_current_version(Folder(spark, path)).path)
    encoded_keys = [
        name + _PARTITION_KEY_SUFFIX
        for name in df.columns
        if name + _PARTITION_KEY_SUFFIX in df.columns
    ]
    for name, value in filters.items():
        df = df.filter(as_column(name).eqNullSafe(value))
        if name + _PARTITION_KEY_SUFFIX in encoded_keys:
            df = df.filter(
                as_column(name + _PARTITION_KEY_SUFFIX).eqNullSafe(
                    _encode_partition_key(lit(value).cast("string"))
                )
            )
    return df.drop(*encoded_keys)


def list_partition_dates(table_dir: Folder, column: str) -> set[date]:
    """Return the dates that have a partition directory in a table partitioned by ``column``."""
    return parse_valid_dates(
        name.removeprefix(f"{column}=")
        for name in table_dir.names()
        if name.startswith(f"{column}=")
    )


def overwrite_dates(
    frame: DataFrame, table_dir: Folder, column: str, codec: str = _CODEC
) -> None:
    """Dynamically overwrite the date partitions in ``frame``. Spark swaps them only after all rows are written."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir.path, "overwrite", column, codec
    )


def empty_dates(table_dir: Folder, column: str, dates: Iterable[date]) -> None:
    """Empty the given date partitions, archiving their files in the table's versions directory."""
    archive_subfolders(table_dir, [f"{column}={day}" for day in dates])
