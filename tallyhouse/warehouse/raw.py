"""Raw layer: unmodified source rows with lineage columns, partitioned by landing date.

Source data arrives as Parquet files in ``<landing>/<entity>/<yyyy-MM-dd>``. Loads overwrite whole date partitions, so
they are idempotent. Each file belongs to a single date, so loading needs no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    substring_index,
)

from tallyhouse.plans.sizing import read_with_small_splits
from tallyhouse.sources.folders import Folder, parse_valid_dates
from tallyhouse.sources.sinks import empty_dates, overwrite_dates, list_partition_dates
from tallyhouse.sources.tables import SOURCE_SCHEMAS
from tallyhouse.warehouse.model import INGESTED_AT, PARTITION_DATE, RAW, SOURCE_FILE
from tallyhouse.warehouse.store import CODEC, Warehouse

LANDING_FILE_GLOB = "*.parquet"
STREAM_METADATA_DIR = "_spark_metadata"

# Marker file in the table folder listing the date partitions that do not count as loaded. A load adds its
# dates before writing and removes them afterwards, because directory renames are not atomic
# on an object store.
_PENDING_DATES_FILE = "_dates_not_loaded"


@dataclass(frozen=True)
class LoadResult:
    """The dates for which rows were loaded, and the total row count."""

    dates: frozenset[date] = frozenset()
    rows: int = 0


def get_landing_folder(spark: SparkSession, landing_dir: str, entity: str) -> Folder:
    """Return the entity's landing folder. Raise ``FileNotFoundError`` if ``landing_dir`` does not exist."""
    landing_root = Folder(spark, landing_dir)
    if not landing_root.exists():
        raise FileNotFoundError(f"The landing folder {landing_dir} does not exist.")
    return landing_root.child(entity)


def list_landing_dates(spark: SparkSession, landing_dir: str, entity: str) -> set[date]:
    """Return the dates for which the entity has a landing folder."""
    return parse_valid_dates(get_landing_folder(spark, landing_dir, entity).names())


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ingestion time, source file and partition date columns to a batch or streaming read of landing files."""
    file_path = col("_metadata.file_path")
    folder_name = substring_index(substring_index(file_path, "/", -2), "/", 1)
    return df.withColumns(
        {
            INGESTED_AT: current_timestamp(),
            SOURCE_FILE: file_path,
            PARTITION_DATE: folder_name.try_cast("date"),
        }
    )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    entity: str,
    dates: Iterable[date] | None = None,
) -> DataFrame:
    """Read the landing files for the given dates (all by default) and add lineage columns.

    Input splits are kept small because each write task sorts its rows by date, and every row includes its file path.
    """
    folder = get_landing_folder(spark, landing_dir, entity)
    available_dates = parse_valid_dates(folder.names())
    selected_dates = (
        available_dates if dates is None else available_dates.intersection(dates)
    )
    paths = [folder.child(str(day)).path for day in sorted(selected_dates)]

    def read(session: SparkSession) -> DataFrame:
        reader = session.read.schema(SOURCE_SCHEMAS[entity]).option(
            "pathGlobFilter", LANDING_FILE_GLOB
        )
        return with_lineage(reader.parquet(*paths))

    return read_with_small_splits(spark, read)


def _read_pending_dates(table_folder: Folder) -> set[date]:
    return parse_valid_dates(table_folder.read_note(_PENDING_DATES_FILE).split())


def _write_pending_dates(table_folder: Folder, dates: set[date]) -> None:
    table_folder.write_note(
        _PENDING_DATES_FILE, "\n".join(str(day) for day in sorted(dates))
    )


def _overwrite_date_partitions(
    warehouse: Warehouse, landing_dir: str, entity: str, dates: set[date]
) -> LoadResult:
    """Overwrite only the given date partitions from the landing area, emptying those with no source rows."""
    table_folder = warehouse.folder(RAW, entity)
    if table_folder.child(STREAM_METADATA_DIR).exists():
        raise RuntimeError(
            f"{table_folder.path} is fed by a stream; its readers would not see a batch load."
        )
    table_folder.make()
    if not dates:
        return LoadResult()

    landing_df = read_landing(warehouse.spark, landing_dir, entity, dates)
    observation = Observation()
    other_pending_dates = _read_pending_dates(table_folder) - dates
    _write_pending_dates(table_folder, other_pending_dates | dates)
    observed_df = landing_df.observe(
        observation,
        collect_set(PARTITION_DATE).alias("dates"),
        count("*").alias("rows"),
    )
    overwrite_dates(observed_df, table_folder, PARTITION_DATE, CODEC)
    result = LoadResult(frozenset(observation.get["dates"]), observation.get["rows"])

    stale_dates = (dates - result.dates) & list_partition_dates(
        table_folder, PARTITION_DATE
    )
    empty_dates(table_folder, PARTITION_DATE, stale_dates)
    _write_pending_dates(table_folder, other_pending_dates | stale_dates)
    return result


def ingest_new_dates(warehouse: Warehouse, landing_dir: str, entity: str) -> LoadResult:
    """Incrementally load the landing dates missing from the raw table, including late-arriving ones."""
    table_folder = warehouse.folder(RAW, entity)
    loaded_dates = list_partition_dates(
        table_folder, PARTITION_DATE
    ) - _read_pending_dates(table_folder)
    return _overwrite_date_partitions(
        warehouse,
        landing_dir,
        entity,
        list_landing_dates(warehouse.spark, landing_dir, entity) - loaded_dates,
    )


def _get_dates_to_reload(
    warehouse: Warehouse, landing_dir: str, entity: str
) -> set[date]:
    """Return all landing and raw dates. The entity's landing folder must exist, so a bad path cannot empty the table."""
    folder = get_landing_folder(warehouse.spark, landing_dir, entity)
    if not folder.exists():
        raise FileNotFoundError(f"The landing folder {folder.path} does not exist.")
    return parse_valid_dates(folder.names()) | list_partition_dates(
        warehouse.folder(RAW, entity), PARTITION_DATE
    )


def reload_range(
    warehouse: Warehouse, landing_dir: str, entity: str, start: date, end: date
) -> LoadResult:
    """Overwrite the partitions from ``start`` to ``end`` (inclusive) with the current landing data."""
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}.")
    dates = {
        day
        for day in _get_dates_to_reload(warehouse, landing_dir, entity)
        if start <= day <= end
    }
    return _overwrite_date_partitions(warehouse, landing_dir, entity, dates)


def refresh(warehouse: Warehouse, landing_dir: str, entity: str) -> LoadResult:
    """Fully refresh the entity's raw table. Existing rows are removed only after all landing rows are written."""
    return _overwrite_date_partitions(
        warehouse,
        landing_dir,
        entity,
        _get_dates_to_reload(warehouse, landing_dir, entity),
    )
