"""Search orders and paginate the results."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.ranking import paginate
from tallyhouse.shop.feed import is_completed

RESULT_COLUMNS = (
    "record_id",
    "order_id",
    "customer_id",
    "order_date",
    "country",
    "quantity",
    "amount",
)


def is_mid_priced_sale(year: int) -> Column:
    """Match the year's completed or in-store USA and UK orders with an amount of 100 to 500.

    The email must also contain ``mail`` or end with ``.example``.
    """
    return all_of(
        [
            is_completed() | (col("channel") == "Store"),
            col("country").isin("USA", "UK"),
            col("email").contains("mail") | col("email").like("%.example"),
            col("amount").between(100, 500),
            (col("order_date") >= date(year, 1, 1))
            & (col("order_date") < date(year + 1, 1, 1)),
        ]
    )


def get_result_page(
    feed: DataFrame, condition: Column, page_no: int, page_size: int
) -> DataFrame:
    """Return one page of matching orders, sorted by quantity and amount descending. ``page_no`` is 1-based."""
    if page_no < 1:
        raise ValueError("Pages are counted from 1.")
    matches = (
        feed.withColumn("order_date", parse_date("order_date"))
        .filter(condition)
        .select(*RESULT_COLUMNS)
    )
    sort_keys = [desc_nulls_last("quantity"), desc("amount"), "record_id"]
    return paginate(
        matches, sort_keys, (page_no - 1) * page_size, page_size, "result_no"
    )
