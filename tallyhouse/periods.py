"""Default reporting dates. Results never depend on the system clock; pass ``as_of`` to report on another date."""

from calendar import monthrange
from datetime import date

WAREHOUSE_AS_OF = date(2025, 12, 31)
SHOP_AS_OF = date(2024, 12, 31)

# Earliest valid order date: orders cannot predate the start of the business.
FIRST_TRADING_DAY = date(2020, 1, 1)


def subtract_months(base_date: date, months: int) -> date:
    """Subtract months from a date, clamping the day to the end of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    return date(year, month + 1, min(base_date.day, monthrange(year, month + 1)[1]))
