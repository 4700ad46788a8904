"""Data quality audits within and across warehouse layers, covering the constraints that Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import coalesce_zero, percentage, sum_or_zero
from tallyhouse.functions.text import is_all_lowercase, is_email
from tallyhouse.operators.reshape import union_with_labels, union_by_name
from tallyhouse.periods import FIRST_TRADING_DAY
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize
from tallyhouse.quality import rules
from tallyhouse.quality.grades import PASS
from tallyhouse.quality.suite import validate
from tallyhouse.warehouse.model import (
    ENTITIES,
    EXACT_REVENUE_TYPE,
    INGESTED_AT,
    PRIMARY_KEYS,
    PARTITION_DATE,
    SOURCE_FILE,
    Settings,
    round_to_cents,
    line_revenue,
)
from tallyhouse.warehouse.raw import read_landing
from tallyhouse.warehouse.sales import get_order_sales, with_customer, with_line_totals
from tallyhouse.warehouse.store import Staging, Warehouse

# Amounts within the tolerance are considered equal, and staging should drop less than this percentage of customers.
TOLERANCE = Decimal("0.01")
MAX_CUSTOMER_LOSS_PCT = 20

# Order matters: a rule's number is its 1-based position in this tuple.
STAGING_RULES = (
    "duplicate_customer_id",
    "duplicate_email",
    "null_email",
    "malformed_email",
    "negative_price",
    "zero_price",
    "order_without_customer",
    "item_without_order",
    "item_without_product",
    "future_order",
    "bad_discount",
    "bad_segment",
    "bad_status",
    "bad_category",
    "future_signup",
    "old_order",
    "duplicate_product_id",
    "duplicate_order_id",
    "missing_required",
)


def build_rules_by_entity(
    staging: Staging, as_of: date, settings: Settings
) -> dict[str, dict[str, rules.Rule]]:
    """Return each staging table's validation rules by name, including those that staging should already guarantee."""

    def foreign_key_rule(parent: str) -> rules.Rule:
        """Build a foreign key rule that reads its parent lazily, so a missing parent table fails only this rule."""
        key = PRIMARY_KEYS[parent]
        return rules.Rule(
            parent,
            [key],
            lambda df: rules.foreign_key(key, staging.table(parent)).evaluate(df),
        )

    def accepted_values_rule(column: str, values: Sequence[str]) -> rules.Rule:
        return rules.condition(col(column).isin(*values))

    return {
        "customers": {
            "duplicate_customer_id": rules.unique("customer_id"),
            "duplicate_email": rules.unique("email"),
            "null_email": rules.not_null("email"),
            "malformed_email": rules.condition("email LIKE '%@%.%'"),
            "bad_segment": accepted_values_rule("customer_segment", settings.segments),
            "future_signup": rules.timeliness("signup_date", latest=as_of),
        },
        "products": {
            "duplicate_product_id": rules.unique("product_id"),
            "negative_price": rules.value_range("price", low=0),
            "zero_price": rules.condition("price <> 0"),
            "bad_category": accepted_values_rule("category", settings.categories),
        },
        "orders": {
            "duplicate_order_id": rules.unique("order_id"),
            "order_without_customer": foreign_key_rule("customers"),
            "bad_status": accepted_values_rule("order_status", settings.statuses),
            "future_order": rules.timeliness("order_date", latest=as_of),
            "old_order": rules.timeliness("order_date", earliest=FIRST_TRADING_DAY),
        },
        "order_items": {
            "item_without_order": foreign_key_rule("orders"),
            "item_without_product": foreign_key_rule("products"),
            "bad_discount": rules.value_range("discount_percent", 0, 100),
        },
    }


def build_entity_quality_report(
    staging: Staging, entity: str, as_of: date, settings: Settings
) -> DataFrame:
    """Validate one staging table against its rules and a not-null check on all columns, and return the report."""
    table = staging.table(entity)
    suite = build_rules_by_entity(staging, as_of, settings)[entity]
    suite["missing_required"] = rules.condition(all_not_null(table.columns))
    return validate(table, [rule.named(name) for name, rule in suite.items()])


def count_staging_rule_violations(
    staging: Staging, as_of: date, settings: Settings = Settings()
) -> DataFrame:
    """Count the rows that violate each numbered rule, across all four staging tables."""
    reports = run_concurrently(
        staging.spark,
        ENTITIES,
        lambda entity: build_entity_quality_report(staging, entity, as_of, settings),
    )
    rule_no = array_position(lit(list(STAGING_RULES)), col("rule_name")).cast("int")
    return (
        union_by_name(reports.values())
        .groupBy(rule_no.alias("rule_no"), "rule_name")
        .agg(
            F.sum("failed").alias("violations"),
            bool_and(col("status") == PASS).alias("passed"),
        )
    )


def is_acceptable_loss(
    raw_rows: Column | int, staged_rows: Column | int
) -> Column | bool:
    """Return whether staging dropped less than ``MAX_CUSTOMER_LOSS_PCT`` of the rows. False if raw is empty."""
    return (raw_rows - staged_rows) * 100 < raw_rows * MAX_CUSTOMER_LOSS_PCT


def count_rows_by_layer(
    read_raw: Callable[[str], DataFrame],
    staging: Staging,
    marts: Mapping[str, DataFrame],
) -> DataFrame:
    """Count rows per entity and layer, with the percentage dropped in staging. ``marts`` is keyed by entity."""
    tables = {
        "raw_count": {entity: read_raw(entity) for entity in ENTITIES},
        "staging_count": {entity: staging.table(entity) for entity in ENTITIES},
        "prod_count": marts,
    }
    counts = union_by_name(
        table.agg(lit(entity).alias("entity"), count("*").alias(layer))
        for layer, tables_by_entity in tables.items()
        for entity, table in tables_by_entity.items()
    )
    totals = counts.groupBy("entity").agg(
        *[sum_or_zero(layer).alias(layer) for layer in tables]
    )
    raw_count = col("raw_count")
    staging_count = col("staging_count")
    return totals.withColumns(
        {
            "loss_pct": percentage(raw_count - staging_count, raw_count),
            "has_data": (raw_count > 0) & (staging_count > 0),
            "loss_ok": when(
                col("entity") == "customers",
                is_acceptable_loss(raw_count, staging_count),
            ),
        }
    )


def count_customer_issues(customers: DataFrame) -> DataFrame:
    """Return one row counting the duplicate, null and malformed values in a customers table from any layer."""

    def count_duplicates(column: str) -> Column:
        has_null = count("*") > count(column)
        return count("*") - count_distinct(column) - has_null.cast("int")

    return customers.agg(
        count("*").alias("total_rows"),
        count_distinct("customer_id").alias("unique_ids"),
        count_distinct("email").alias("unique_emails"),
        count_duplicates("customer_id").alias("duplicate_ids"),
        count_duplicates("email").alias("duplicate_emails"),
        count_if(col("customer_name").isNull()).alias("null_names"),
        count_if(col("country").isNull()).alias("null_countries"),
        (count("*") - count_if(col("email").contains("@"))).alias("emails_without_at"),
        (count("*") - count_if(is_email("email"))).alias("invalid_emails"),
        count_if(is_all_lowercase("customer_name")).alias("lowercase_names"),
    )


def find_order_total_mismatches(
    staging: Staging, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return orders whose total amount differs from their line item revenue by more than ``tolerance``."""
    items_total = coalesce_zero("revenue")
    return (
        with_line_totals(staging.orders, staging.order_items)
        .select(
            "order_id",
            col("total_amount").alias("order_total"),
            items_total.cast(EXACT_REVENUE_TYPE).alias("items_total"),
            (col("total_amount") - items_total)
            .cast(EXACT_REVENUE_TYPE)
            .alias("difference"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_orders_before_signup(staging: Staging) -> DataFrame:
    """Return orders dated before the customer's signup date, with the difference in days."""
    orders = with_customer(
        staging.orders.select("order_id", "customer_id", "order_date"),
        staging,
        "signup_date",
    )
    days_early = datediff("signup_date", "order_date")
    return orders.filter(days_early > 0).select(
        "order_id",
        "customer_id",
        "order_date",
        "signup_date",
        days_early.alias("days_early"),
    )


def find_changed_orders(before: Staging, after: Staging) -> DataFrame:
    """Return orders that differ between two staging builds of the same input, with line count and revenue in each."""

    def summarize_orders(version: str) -> DataFrame:
        staging = before if version == "before" else after
        line_totals = staging.order_items.groupBy("order_id").agg(
            count("*").alias(f"lines_{version}"),
            F.sum(line_revenue()).alias(f"revenue_{version}"),
        )
        orders = staging.orders.select(
            "order_id", col("order_status").alias(f"status_{version}")
        )
        return orders.join(line_totals, "order_id", "left")

    summaries = run_concurrently(before.spark, ("before", "after"), summarize_orders)
    change_kind = (
        when(col("status_after").isNull(), "dropped")
        .when(col("status_before").isNull(), "added")
        .when(
            coalesce_zero("lines_after") > coalesce_zero("lines_before"), "lines_added"
        )
        .when(
            coalesce_zero("lines_after") < coalesce_zero("lines_before"),
            "lines_dropped",
        )
        .when(col("revenue_after") != col("revenue_before"), "repriced")
    )
    diff_df = (
        summaries["before"]
        .join(summaries["after"], "order_id", "full")
        .select(
            "order_id",
            change_kind.alias("change_kind"),
            coalesce("status_before", "status_after").alias("order_status"),
            *[
                coalesce_zero(f"lines_{version}").alias(f"lines_{version}")
                for version in summaries
            ],
            *[
                round_to_cents(coalesce_zero(f"revenue_{version}")).alias(
                    f"revenue_{version}"
                )
                for version in summaries
            ],
        )
    )
    return diff_df.dropna(subset="change_kind")


def reconcile_revenue(
    staging: Staging, daily_sales: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile completed-order revenue across order totals, line items and the mart, per date and in ``total``.

    A daily difference may be at most ``tolerance``; the total difference must be strictly less.
    """
    order_sales = get_order_sales(staging).select(
        "order_date", "total_amount", "revenue"
    )
    daily_totals = materialize(
        union_by_name([order_sales, daily_sales.select("order_date", "total_revenue")])
        .groupBy("order_date")
        .agg(
            sum_or_zero("total_amount").alias("by_orders"),
            sum_or_zero("revenue").alias("by_lines"),
            sum_or_zero("total_revenue").alias("by_mart"),
            (count("total_revenue") > 0).alias("in_mart"),
        )
        .withColumn("scope", col("order_date").cast("string"))
    )
    grand_total = daily_totals.agg(
        lit("total").alias("scope"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("by_orders", "by_lines", "by_mart")
        ],
        (count_if(~col("in_mart")) == 0).alias("in_mart"),
    )

    def matches_mart(column: str) -> Column:
        abs_diff = F.abs(col(column).cast(EXACT_REVENUE_TYPE) - col("by_mart"))
        return when(col("scope") == "total", abs_diff < tolerance).otherwise(
            abs_diff <= tolerance
        )

    return union_by_name([daily_totals, grand_total]).select(
        "scope",
        round_to_cents("by_orders").alias("order_revenue"),
        col("by_lines").cast(EXACT_REVENUE_TYPE).alias("line_revenue"),
        round_to_cents("by_mart").alias("mart_revenue"),
        "in_mart",
        matches_mart("by_orders").alias("orders_match"),
        matches_mart("by_lines").alias("lines_match"),
    )


def build_lineage_report(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Compare landing and raw row counts for each entity and every calendar day in its date range."""

    def count_rows_by_partition(entity: str) -> DataFrame:
        landing_df = read_landing(warehouse.spark, landing_dir, entity)
        raw_df = warehouse.raw(entity)
        landing_counts = landing_df.groupBy(PARTITION_DATE).agg(
            count("*").alias("file_rows")
        )
        raw_counts = raw_df.groupBy(PARTITION_DATE).agg(
            count("*").alias("raw_rows"),
            count_if(~all_not_null([INGESTED_AT, SOURCE_FILE])).alias(
                "missing_lineage"
            ),
            F.min(INGESTED_AT).alias("first_ingested"),
            F.max(INGESTED_AT).alias("last_ingested"),
        )
        return landing_counts.join(
            raw_counts, PARTITION_DATE, "full"
        ).withColumnRenamed(PARTITION_DATE, "partition_date")

    row_counts = materialize(
        union_with_labels(
            "entity",
            run_concurrently(warehouse.spark, ENTITIES, count_rows_by_partition),
        )
    )
    date_range = sequence(F.min("partition_date"), F.max("partition_date"))
    date_spine = row_counts.groupBy("entity").agg(
        explode(date_range).alias("partition_date")
    )
    daily_counts = date_spine.join(
        row_counts, ["entity", "partition_date"], "left"
    ).fillna(0)
    status = (
        when(col("file_rows") != col("raw_rows"), "mismatch")
        .when(col("raw_rows") == 0, "no_delivery")
        .otherwise("ok")
    )
    return daily_counts.select(
        *daily_counts.columns[:-2],
        status.alias("status"),
        "first_ingested",
        "last_ingested",
    )
