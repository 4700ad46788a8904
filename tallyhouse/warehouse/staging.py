"""Staging layer: one valid row per primary key, with referential integrity enforced.

Deduplication keeps the earliest record and runs before validation, so a key whose earliest record is invalid is dropped
even if later ones are valid. Customers are also deduplicated by email, keeping the lowest ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.text import is_email, tidy_name
from tallyhouse.operators.duplicates import (
    deduplicate,
    deduplicate_mostly_unique,
    deduplicate_by_key,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize_unless_small
from tallyhouse.warehouse.model import (
    ENTITIES,
    INGESTED_AT,
    PRIMARY_KEYS,
    PARENT_ENTITIES,
    PARTITION_DATE,
    SOURCE_FILE,
    STAGING,
    Settings,
    round_to_cents,
    line_revenue,
)
from tallyhouse.warehouse.store import Staging, Warehouse

# The only nullable source columns, and their default values.
CUSTOMER_DEFAULTS = {"country": "Unknown", "customer_segment": "Standard"}

# Facts are events and are rarely resent. Dimensions such as products arrive as full snapshots.
_FACT_ENTITIES = ("orders", "order_items")


def _get_value_check(entity: str, settings: Settings) -> tuple[str, Column]:
    """Return the entity's rejection reason and the condition that valid rows must satisfy."""
    match entity:
        case "customers":
            return "invalid_email", is_email("email")
        case "products":
            return "invalid_value", (col("price") >= 0) & (col("cost") >= 0)
        case "orders":
            return "invalid_value", col("order_status").isin(*settings.statuses) & (
                col("total_amount") >= 0
            )
        case "order_items":
            has_valid_pricing = (col("unit_price") >= 0) & col(
                "discount_percent"
            ).between(0, 100)
            return "invalid_value", (col("quantity") > 0) & has_valid_pricing
    raise ValueError(f"Unknown entity {entity!r}.")


def _deduplicate_keep_earliest(
    raw_df: DataFrame, entity: str, settings: Settings
) -> DataFrame:
    """Keep each key's earliest record by landing date, breaking ties by smallest values. Defaults apply afterwards."""
    source_df = raw_df.drop(INGESTED_AT, SOURCE_FILE)
    dedup_fn = deduplicate_mostly_unique if entity in _FACT_ENTITIES else deduplicate
    deduped_df = dedup_fn(source_df, PRIMARY_KEYS[entity], order=[PARTITION_DATE]).drop(
        PARTITION_DATE
    )
    if entity != "order_items" or settings.default_discount is None:
        return deduped_df
    default_discount = lit(settings.default_discount).cast(
        raw_df.schema["discount_percent"].dataType
    )
    return deduped_df.withColumn(
        "discount_percent", coalesce("discount_percent", default_discount)
    )


def _has_required_values(df: DataFrame) -> Column:
    return all_not_null(name for name in df.columns if name not in CUSTOMER_DEFAULTS)


def _build_staging_table(
    entity: str, raw_df: DataFrame, staging: Staging, settings: Settings
) -> DataFrame:
    """Deduplicate and validate raw rows, drop orphans, normalize names and add derived columns."""
    deduped_df = _deduplicate_keep_earliest(raw_df, entity, settings)
    _, has_valid_values = _get_value_check(entity, settings)
    valid_df = deduped_df.filter(_has_required_values(deduped_df) & has_valid_values)
    hot_key_stats = staging.census(entity, raw_df)
    for parent, parent_df in run_concurrently(
        staging.spark, PARENT_ENTITIES[entity], staging.table
    ).items():
        valid_df = lookup_join(
            valid_df,
            parent_df.select(PRIMARY_KEYS[parent]),
            PRIMARY_KEYS[parent],
            "semi",
            count_keys_in=hot_key_stats,
        )
    valid_df = valid_df.select(deduped_df.columns)
    match entity:
        case "customers":
            unique_customers_df = deduplicate_by_key(valid_df, "email", ["customer_id"])
            return unique_customers_df.withColumn(
                "customer_name", tidy_name("customer_name")
            ).fillna(CUSTOMER_DEFAULTS)
        case "products":
            return valid_df.withColumn("product_name", tidy_name("product_name"))
        case "order_items":
            return valid_df.withColumn("line_total", round_to_cents(line_revenue()))
    return valid_df


def rebuild_on_demand(
    warehouse: Warehouse,
    read_raw: Callable[[str], DataFrame],
    entities: Sequence[str] = ENTITIES,
    settings: Settings = Settings(),
) -> Staging:
    """Return the warehouse's staging tables, rebuilding each of ``entities`` on first access, after its parents."""

    def open_table(entity: str) -> DataFrame:
        if entity not in entities:
            return warehouse.staging().table(entity)
        return warehouse.replace(
            STAGING,
            entity,
            _build_staging_table(entity, read_raw(entity), staging, settings),
        )

    staging = Staging(warehouse.spark, open_table)
    return staging


def derive_on_demand(
    spark: SparkSession,
    read_raw: Callable[[str], DataFrame],
    settings: Settings = Settings(),
    like: Staging | None = None,
) -> Staging:
    """Lazily build staging tables for a single read-only job, without writing them to a warehouse.

    Customers and products do not depend on the settings, so they are reused from ``like`` if it is given.
    """

    def open_table(entity: str) -> DataFrame:
        if like and not PARENT_ENTITIES[entity]:
            return like.table(entity)
        return materialize_unless_small(
            _build_staging_table(entity, read_raw(entity), staging, settings)
        )

    staging = Staging(spark, open_table)
    return staging


def count_rows_by_outcome(
    entity: str,
    raw_df: DataFrame,
    staged_df: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Count raw rows by ``outcome``: either ``staged`` or the first rejection reason that applies.

    The last reason is counted as valid rows minus staged rows, since only one step follows validation: email
    deduplication for customers, and orphan removal for the other entities.
    """
    deduped_df = _deduplicate_keep_earliest(raw_df, entity, settings)
    is_complete = _has_required_values(deduped_df)
    rejection_reason, has_valid_values = _get_value_check(entity, settings)
    raw_count, staged_count = (
        df.agg(count("*")).scalar() for df in (raw_df, staged_df)
    )
    final_rejection_reason = "duplicate_email" if entity == "customers" else "orphan"
    counts_df = deduped_df.agg(
        (raw_count - count("*")).alias("duplicate"),
        count_if(~is_complete).alias("missing_value"),
        count_if(is_complete & ~has_valid_values).alias(rejection_reason),
        (count_if(is_complete & has_valid_values) - staged_count).alias(
            final_rejection_reason
        ),
        staged_count.alias("staged"),
    )
    return counts_df.unpivot([], None, "outcome", "row_count").filter(
        col("row_count") > 0
    )
