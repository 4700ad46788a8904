"""Synthetic landing data, small enough to compute the expected results by hand."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from tallyhouse.sources.tables import SOURCE_SCHEMAS
from tests.support import write_parquet

FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)
THIRD = date(2025, 1, 5)


def make_customer(customer_id: int, email: str | None = None) -> tuple:
    return (
        customer_id,
        f"customer {customer_id}",
        email or f"c{customer_id}@mail.example",
        None,
        FIRST,
        "Basic",
    )


def order(
    order_id: int,
    customer_id: int = 1,
    amount: str = "10.00",
    status: str = "completed",
) -> tuple:
    return order_id, customer_id, SECOND, status, Decimal(amount)


def make_order_item(
    order_item_id: int, order_id: int, price: str = "10.00", discount: str | None = "0"
) -> tuple:
    return order_item_id, order_id, 1, 1, Decimal(price), discount and Decimal(discount)


def write_landing_file(
    landing_dir: Path,
    entity: str,
    day: date,
    rows: list[tuple],
    file_name: str = "data.parquet",
) -> None:
    write_parquet(
        landing_dir / entity / str(day) / file_name, rows, SOURCE_SCHEMAS[entity]
    )


def create_valid_landing_area(landing_dir: Path) -> Path:
    """Write landing files that pass every health check."""
    write_landing_file(
        landing_dir, "customers", FIRST, [make_customer(1), make_customer(2)]
    )
    write_landing_file(
        landing_dir,
        "products",
        FIRST,
        [(1, "pen", "Books", Decimal("10.00"), Decimal("4.00"))],
    )
    write_landing_file(landing_dir, "orders", SECOND, [order(1), order(1)])
    write_landing_file(landing_dir, "orders", THIRD, [order(2, amount="5.00")])
    write_landing_file(
        landing_dir,
        "order_items",
        THIRD,
        [make_order_item(1, 1), make_order_item(2, 2, discount="50")],
    )
    return landing_dir
