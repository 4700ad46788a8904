"""Retail data model: customers, products, orders and order items."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import ColumnLike, as_column

RAW, STAGING, PROD = "raw", "staging", "prod"

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}
# Join order items to orders last, so a shuffle join leaves them partitioned by order for the mart aggregations.
PARENT_ENTITIES = {
    "customers": (),
    "products": (),
    "orders": ("customers",),
    "order_items": ("products", "orders"),
}
ENTITIES = tuple(PRIMARY_KEYS)
MARTS = (
    "daily_sales",
    "monthly_sales",
    "daily_category_metrics",
    "daily_product_metrics",
    "customer_metrics",
)
DAILY_MARTS = ("daily_sales", "daily_category_metrics", "daily_product_metrics")
LAYER_TABLES = {RAW: ENTITIES, STAGING: ENTITIES, PROD: MARTS}

# Lineage columns added in the raw layer.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
PARTITION_DATE = "_partition_date"

# Known values of the categorical columns.
ORDER_STATUSES = ("completed", "pending", "cancelled", "returned")
CUSTOMER_SEGMENTS = ("Premium", "Standard", "Basic")
PRODUCT_CATEGORIES = (
    "Electronics",
    "Clothing",
    "Food",
    "Books",
    "Home",
    "Sports",
    "Toys",
)

REVENUE_TYPE = "decimal(20,2)"
EXACT_REVENUE_TYPE = "decimal(28,6)"


@dataclass(frozen=True)
class Settings:
    """Validation settings for staging and the audits.

    Staging drops orders with an unlisted status, and order items with a null discount unless a default is set. Rows
    with an unlisted segment or category are staged, and reported by the audits.
    """

    statuses: Sequence[str] = ORDER_STATUSES
    segments: Sequence[str] = CUSTOMER_SEGMENTS
    categories: Sequence[str] = PRODUCT_CATEGORIES
    default_discount: Decimal | float | None = None


def get_publication_rules() -> list[dict]:
    """Load the key, not-null, range and foreign key rules that the four tables must pass to be published."""
    return json.loads(
        files(__package__)
        .joinpath("publication_rules.json")
        .read_text(encoding="utf-8")
    )


def line_revenue() -> Column:
    """Return quantity times unit price, net of discount, exact to six decimal places."""
    return (
        col("unit_price")
        * (100 - col("discount_percent"))
        * col("quantity")
        * Decimal("0.01")
    )


def round_to_cents(amount: ColumnLike) -> Column:
    """Round an exact amount half-up to cents. Sums should be rounded once, after aggregation."""
    return as_column(amount).cast(REVENUE_TYPE)


def is_completed() -> Column:
    return col("order_status") == "completed"


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_completed())
