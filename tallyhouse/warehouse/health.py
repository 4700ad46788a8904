"""Health report for a persisted warehouse: numbered existence, data flow, data quality and metadata checks.

Measurements run first, concurrently and once each. The checks then only evaluate the results, so a failed
measurement fails only the checks that depend on it.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tallyhouse.errors import attempt, summarize_error
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.periods import WAREHOUSE_AS_OF
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.warehouse import audits
from tallyhouse.warehouse.model import (
    ENTITIES,
    LAYER_TABLES,
    PARTITION_DATE,
    PROD,
    RAW,
    STAGING,
    Settings,
    filter_completed_orders,
)
from tallyhouse.warehouse.store import AUDIT_TIMESTAMP_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

Measurement = Callable[[], object]

_REQUIRED_NON_EMPTY_TABLES = (
    (RAW, "customers"),
    (RAW, "orders"),
    (STAGING, "customers"),
    (STAGING, "orders"),
    (PROD, "customer_metrics"),
    (PROD, "daily_sales"),
)
_QUALITY_RULES = audits.STAGING_RULES[:11]
_BUSINESS_RULES = ("bad_segment", "bad_status")


@dataclass(frozen=True)
class Check:
    """A health check. The ``holds`` predicate takes each measurement's result, indexed by ``entry`` if that is set."""

    section: str
    name: str
    measurements: tuple[Measurement, ...]
    holds: Callable[..., bool]
    entry: str | None = None


def _is_positive(count: int) -> bool:
    return count > 0


def _is_zero(count: int | str) -> bool:
    return count == 0


def _build_existence_checks(warehouse: Warehouse) -> Iterator[Check]:
    for layer in LAYER_TABLES:
        yield Check(
            "schema", f"{layer} exists", (warehouse.folder(layer).exists,), bool
        )
    for layer, tables in LAYER_TABLES.items():
        for table in tables:
            yield Check(
                "table",
                f"{layer}.{table} exists",
                (warehouse.folder(layer, table).exists,),
                bool,
            )


def _build_data_flow_checks(warehouse: Warehouse) -> Iterator[Check]:
    def count_rows(layer: str, table: str) -> int:
        return warehouse.read(layer, table).count()

    measurements = {
        (layer, table): partial(count_rows, layer, table)
        for layer, table in _REQUIRED_NON_EMPTY_TABLES
    }
    for (layer, table), measurement in measurements.items():
        yield Check("flow", f"{layer}.{table} has rows", (measurement,), _is_positive)
    customer_measurements = (
        measurements[RAW, "customers"],
        measurements[STAGING, "customers"],
    )
    yield Check(
        "flow",
        "staging keeps most raw customers",
        customer_measurements,
        audits.is_acceptable_loss,
    )


def _build_content_checks(
    warehouse: Warehouse, as_of: date, settings: Settings
) -> Iterator[Check]:
    staging = warehouse.staging()

    def count_violations(entity: str) -> dict[str, int | str]:
        report = audits.build_entity_quality_report(
            staging, entity, as_of, settings
        ).collect()
        return {row.rule_name: row.problem or row.failed for row in report}

    def sum_staging_revenue() -> Decimal:
        return (
            filter_completed_orders(staging.orders)
            .agg(sum_or_zero("total_amount"))
            .first()[0]
        )

    def sum_mart_revenue() -> Decimal:
        return (
            warehouse.read(PROD, "daily_sales")
            .agg(sum_or_zero("total_revenue"))
            .first()[0]
        )

    def count_mismatched_orders() -> int:
        return audits.find_order_total_mismatches(staging).count()

    measurements_by_entity = {
        entity: partial(count_violations, entity) for entity in ENTITIES
    }
    suites = audits.build_rules_by_entity(staging, as_of, settings)
    measurements_by_rule = {
        rule: measurements_by_entity[entity]
        for entity, suite in suites.items()
        for rule in suite
    }

    for rule in _QUALITY_RULES:
        yield Check(
            "quality", f"no {rule}", (measurements_by_rule[rule],), _is_zero, rule
        )
    yield Check(
        "business",
        "completed orders add up to the daily sales",
        (sum_staging_revenue, sum_mart_revenue),
        lambda staging_revenue, mart_revenue: abs(staging_revenue - mart_revenue)
        < audits.TOLERANCE,
    )
    yield Check(
        "business",
        "order amounts match their lines",
        (count_mismatched_orders,),
        _is_zero,
    )
    for rule in _BUSINESS_RULES:
        yield Check(
            "business", f"no {rule}", (measurements_by_rule[rule],), _is_zero, rule
        )


def _build_metadata_checks(warehouse: Warehouse) -> Iterator[Check]:
    def count_partition_dates() -> int:
        return warehouse.raw("customers").agg(count_distinct(PARTITION_DATE)).first()[0]

    def count_nulls(column: str) -> int:
        return warehouse.read(STAGING, "customers").filter(col(column).isNull()).count()

    yield Check(
        "metadata",
        "raw customers have partition dates",
        (count_partition_dates,),
        _is_positive,
    )
    for column in AUDIT_TIMESTAMP_COLUMNS:
        yield Check(
            "metadata",
            f"no staged customer lacks {column}",
            (partial(count_nulls, column),),
            _is_zero,
        )


def _evaluate_check(check: Check, results: list) -> tuple[bool, str]:
    for result in results:
        if isinstance(result, Exception):
            return False, f"cannot run: {summarize_error(result)}"
    if check.entry is not None:
        results = [result[check.entry] for result in results]
    return check.holds(*results), "found " + " and ".join(
        str(result) for result in results
    )


def build_health_report(
    warehouse: Warehouse, as_of: date = WAREHOUSE_AS_OF, settings: Settings = Settings()
) -> DataFrame:
    """Run all health checks and return one result row per check. Also log each failure and the overall pass rate."""
    checks = [
        *_build_existence_checks(warehouse),
        *_build_data_flow_checks(warehouse),
        *_build_content_checks(warehouse, as_of, settings),
        *_build_metadata_checks(warehouse),
    ]
    measurements = dict.fromkeys(
        measurement for check in checks for measurement in check.measurements
    )
    results = run_concurrently(warehouse.spark, measurements, attempt)

    rows, passed_count = [], 0
    for check_no, check in enumerate(checks, start=1):
        passed, details = _evaluate_check(
            check, [results[measurement] for measurement in check.measurements]
        )
        rows.append((check_no, check.section, check.name, passed, details))
        passed_count += passed
        if not passed:
            logger.warning("Check %d failed: %s (%s)", check_no, check.name, details)
    logger.info(
        "%d of %d checks passed (%.1f%%).",
        passed_count,
        len(checks),
        100 * passed_count / len(checks),
    )
    return create_literal_table(
        warehouse.spark,
        rows,
        "check_no int, section string, check_name string, passed boolean, details string",
    )
