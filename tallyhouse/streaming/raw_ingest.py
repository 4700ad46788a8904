"""Ingest landing files into the raw layer incrementally, including new files for dates that are already loaded."""

from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.sizing import read_with_small_splits
from tallyhouse.sources.sinks import list_partition_dates
from tallyhouse.sources.tables import SOURCE_SCHEMAS
from tallyhouse.streaming.pace import TriggerConfig
from tallyhouse.warehouse import raw
from tallyhouse.warehouse.model import PARTITION_DATE, RAW
from tallyhouse.warehouse.store import Warehouse

_DATE_FOLDER_GLOB = "????-??-??"


def start_raw_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    entity: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that appends the entity's landing files to its raw table, with lineage columns.

    The file sink logs the files of each committed micro-batch and readers see only those, which gives exactly-once
    semantics. For the same reason, a raw table must be loaded by either streaming or batch jobs, not both.
    """
    table_folder = warehouse.folder(RAW, entity)
    if (
        list_partition_dates(table_folder, PARTITION_DATE)
        and not table_folder.child(raw.STREAM_METADATA_DIR).exists()
    ):
        raise RuntimeError(
            f"{table_folder.path} was loaded in batches; a stream would hide those rows from its readers."
        )
    landing_glob = raw.get_landing_folder(warehouse.spark, landing_dir, entity).child(
        _DATE_FOLDER_GLOB
    )
    landing_df = read_with_small_splits(
        warehouse.spark,
        lambda spark: raw.with_lineage(
            pace.read(spark, landing_glob.path, SOURCE_SCHEMAS[entity])
        ),
    )
    writer = (
        landing_df.writeStream.format("parquet")
        .partitionBy(PARTITION_DATE)
        .option("path", table_folder.path)
    )
    return pace.start(writer, table_folder.child("_checkpoint").path)
