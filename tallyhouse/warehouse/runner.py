"""Build the warehouse layers in order, each from the persisted output of the previous layer.

Raw loads overwrite whole date partitions and downstream layers overwrite whole tables, so an interrupted
run can always be recovered by rerunning it.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tallyhouse.errors import summarize_error
from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.sinks import append_table
from tallyhouse.warehouse import marts, raw, staging
from tallyhouse.warehouse.model import (
    ENTITIES,
    LAYER_TABLES,
    PROD,
    RAW,
    STAGING,
    Settings,
)
from tallyhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "success", "failed"
RUN_LOG = "run_log"

_REPORT_SCHEMA = "layer string, table_name string, row_count bigint, status string, seconds double, error string"


@dataclass(frozen=True)
class RunResult:
    """``report`` has one row per table of each attempted layer; ``error`` is the exception if the run failed."""

    report: DataFrame
    error: Exception | None = None

    def report_or_raise(self) -> DataFrame:
        if self.error is not None:
            raise self.error
        return self.report


def _build_layer(
    warehouse: Warehouse,
    layer: str,
    tables: Sequence[str],
    landing_dir: str | None,
    as_of: date,
    settings: Settings,
) -> dict[str, int]:
    """Build the given tables of a layer and return their row counts."""
    spark = warehouse.spark
    if layer == RAW:
        run_concurrently(
            spark,
            tables,
            lambda entity: raw.ingest_new_dates(warehouse, landing_dir, entity),
        )
        stored_dfs = run_concurrently(spark, tables, warehouse.raw)
    elif layer == STAGING:
        stored_dfs = run_concurrently(
            spark,
            tables,
            staging.rebuild_on_demand(warehouse, warehouse.raw, tables, settings).table,
        )
    else:
        stored_dfs = marts.rebuild(warehouse, warehouse.staging(), tables, as_of)
    return run_concurrently(spark, tables, lambda name: stored_dfs[name].count())


def _select_tables(layers: Sequence[str], table: str | None) -> dict[str, list[str]]:
    if unknown_layers := set(layers) - set(LAYER_TABLES):
        raise ValueError(f"Unknown layers: {', '.join(sorted(unknown_layers))}.")
    tables_by_layer = {
        layer: [name for name in names if table in (None, name)]
        for layer, names in LAYER_TABLES.items()
        if layer in layers and table in (None, *names)
    }
    if not tables_by_layer:
        raise ValueError(f"No chosen layer has a table {table!r}.")
    return tables_by_layer


def run_layers(
    warehouse: Warehouse,
    landing_dir: str | None = None,
    layers: Sequence[str] = tuple(LAYER_TABLES),
    table: str | None = None,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> RunResult:
    """Build the given layers, optionally limited to one table, and stop at the first layer that fails.

    The report contains the row counts of the stored tables and is appended to the warehouse's run log.
    """
    tables_by_layer = _select_tables(layers, table)
    if RAW in tables_by_layer and landing_dir is None:
        raise ValueError("The raw layer needs a landing folder.")

    report_rows, failure = [], None
    for layer, tables in tables_by_layer.items():
        start_time, row_counts = time.monotonic(), {}
        try:
            row_counts = _build_layer(
                warehouse, layer, tables, landing_dir, as_of, settings
            )
        except Exception as error:
            logger.exception("The %s layer failed.", layer)
            failure = error
        elapsed_seconds = round(time.monotonic() - start_time, 3)
        status, error_message = (
            (SUCCESS, None) if failure is None else (FAILED, summarize_error(failure))
        )
        logger.info(
            "Layer %s: %s after %.1f s, rows %s",
            layer,
            status,
            elapsed_seconds,
            row_counts,
        )
        report_rows += [
            (layer, name, row_counts.get(name), status, elapsed_seconds, error_message)
            for name in tables
        ]
        if failure is not None:
            break

    report = create_literal_table(warehouse.spark, report_rows, _REPORT_SCHEMA)
    append_table(
        report.withColumn("finished_at", current_timestamp()),
        warehouse.folder(RUN_LOG).path,
        ["layer"],
    )
    return RunResult(report, failure)


def backfill_range(
    warehouse: Warehouse,
    landing_dir: str,
    start: date,
    end: date,
    as_of: date = WAREHOUSE_AS_OF,
    settings: Settings = Settings(),
) -> RunResult:
    """Reload a range of landing dates for all entities, then rebuild staging and the marts from raw."""
    run_concurrently(
        warehouse.spark,
        ENTITIES,
        lambda entity: raw.reload_range(warehouse, landing_dir, entity, start, end),
    )
    return run_layers(warehouse, layers=[STAGING, PROD], as_of=as_of, settings=settings)
