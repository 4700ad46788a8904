"""Resolve a job's warehouse layers from either supported data directory layout.

A data directory is either a persisted warehouse or a set of four ``landing_<entity>`` tables, whose
``landing_date`` column records when each row was delivered.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.model import PARTITION_DATE, RAW, STAGING
from tallyhouse.warehouse.staging import derive_on_demand, rebuild_on_demand
from tallyhouse.warehouse.store import Staging, Warehouse


def get_target_warehouse(
    spark: SparkSession, output_dir: str | None = None
) -> Warehouse:
    """Return the warehouse a job writes to, using a scratch directory for dry runs without ``output_dir``."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))


def make_raw_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads an entity from the raw layer, or from its landing table if there is no raw layer."""

    def read_landing_table(entity: str) -> DataFrame:
        return read_table(spark, data_dir, f"landing_{entity}").withColumnRenamed(
            "landing_date", PARTITION_DATE
        )

    warehouse = Warehouse(spark, data_dir)
    return warehouse.raw if warehouse.folder(RAW).exists() else read_landing_table


def open_staging(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> Staging:
    """Return the existing staging tables. If there are none, build them on demand, in ``target`` if given."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.folder(STAGING).exists():
        return warehouse.staging()
    read_raw = make_raw_reader(spark, data_dir)
    return (
        rebuild_on_demand(target, read_raw)
        if target
        else derive_on_demand(spark, read_raw)
    )
