"""Shared expressions and transformations for the order feed and the customer export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import MONEY_TOTAL, money, safe_divide, sum_or_zero
from tallyhouse.operators.duplicates import deduplicate_by_key

ORDER_MONTH_COLUMNS = ("order_year", "order_month")


def is_completed() -> Column:
    """Return a null-safe predicate for completed orders; a null status evaluates to false."""
    return col("status").eqNullSafe("completed")


def cast_feed_types(feed: DataFrame) -> DataFrame:
    """Parse the order date and cast amount and price to decimal; invalid values become null."""
    return feed.withColumns(
        {
            "order_date": parse_date("order_date"),
            "amount": money("amount"),
            "price": money("price"),
        }
    )


def with_order_month(feed: DataFrame) -> DataFrame:
    """Add the year and month of the order date, leaving the source columns unchanged."""
    order_date = parse_date("order_date")
    return feed.withColumns(
        {"order_year": year(order_date), "order_month": month(order_date)}
    )


def total(amount: ColumnLike = "amount") -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def mean(amount: ColumnLike = "amount") -> Column:
    """Return the unrounded mean of a monetary column. ``avg`` on a decimal would round it to six places."""
    return safe_divide(F.sum(amount), count(amount))


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by customer id, keeping the first row in the export and dropping null ids."""
    return deduplicate_by_key(
        profiles.filter(col("customer_id").isNotNull()), "customer_id", ["row_id"]
    )
