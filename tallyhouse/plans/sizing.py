"""Size checks for choosing between a plan optimized for small inputs and one that scales to any size."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 512 * 1024,
}


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and the columns read. Does not trigger a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(name)
    )


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the session's advisory post-shuffle partition size in bytes."""
    return _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def _estimate_input_bytes(frame: DataFrame) -> int:
    leaf_nodes = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_tiny(frame: DataFrame) -> bool:
    """Return whether the DataFrame fits in one task and AQE would leave cores idle after shuffling it.

    Spark estimates a join's size as the product of its sides, so the total input size is also checked.
    """
    spark = frame.sparkSession
    min_partition_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    threshold = min(
        get_target_task_bytes(spark),
        min_partition_bytes * spark.sparkContext.defaultParallelism,
    )
    return (
        estimate_size_bytes(frame) <= threshold
        or _estimate_input_bytes(frame) <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _compute_partition_count(spark: SparkSession, rows: int) -> int:
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def hash_repartition_bounded(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Hash partition a DataFrame of at most ``rows`` rows by ``keys``, scaling the partition count to bound task size.

    Intended for aggregations with nearly as many groups as rows. Spark sizes tasks by compressed bytes, but narrow rows
    take many times that space in a hash table. All aggregations whose grouping includes ``keys`` reuse this shuffle.
    """
    return frame.repartition(_compute_partition_count(frame.sparkSession, rows), *keys)


def range_repartition_bounded(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Range partition by ``keys``, sized like ``hash_repartition_bounded``. Sampling the bounds costs an extra scan."""
    return frame.repartitionByRange(
        _compute_partition_count(frame.sparkSession, rows), *keys
    )


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming file ``read`` with small input splits, for rows that expand in memory.

    Spark takes the split size from the session that opened the files. Reading in a copy of the session leaves
    the caller's configuration unchanged for concurrent jobs.
    """
    reader_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    for name, max_bytes in SMALL_SPLIT_SETTINGS.items():
        reader_session.conf.set(name, min(_get_conf_bytes(spark, name), max_bytes))
    view_name = f"files_{uuid.uuid4().hex}"
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
