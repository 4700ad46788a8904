"""Materialize intermediate results so that they survive executor loss.

Results are written as Parquet to the shared directory set by ``spark.checkpoint.dir``. Each application creates
its own subdirectory, which is removed when the application ends. If no directory is configured, the system temp
directory is used as a fallback, but only in local mode, where all tasks run on one machine.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sizing import fits_broadcast
from tallyhouse.session import is_local
from tallyhouse.sources.folders import Folder, TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], TemporaryFolder] = {}
_scratch_roots_lock = threading.Lock()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Data written there is kept for the application's lifetime."""
    with _scratch_roots_lock:
        shared_dir = _get_shared_dir(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _scratch_roots:
            _scratch_roots[key] = TemporaryFolder.make_in(
                Folder(spark, shared_dir), "tallyhouse"
            )
    return _scratch_roots[key].child(f"{prefix}-{uuid.uuid4().hex[:12]}").path


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Use it between jobs in a long-running application.

    Previously materialized DataFrames and dry-run output tables become unreadable.
    """
    with _scratch_roots_lock:
        if root := _scratch_roots.pop(
            (spark.sparkContext.applicationId, _get_shared_dir(spark)), None
        ):
            root.remove()


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or a scratch path for a dry run without one."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else new_scratch_path(spark, name)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch and read it back, truncating its lineage and giving Spark its actual size."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame for cheap reuse, unless it already fits the broadcast threshold.

    A DataFrame known to be small is faster to recompute than to write. For the rest, materializing also replaces the
    size estimate (for an aggregate, as large as its input) with the actual size, so Spark can broadcast small results.
    """
    return df if fits_broadcast(df) else materialize(df)
