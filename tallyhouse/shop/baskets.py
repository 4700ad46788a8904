"""Features of basket orders, which store products and prices as parallel arrays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    exists,
    forall,
    get,
    hour,
    initcap,
    lag,
    length,
    lit,
    lower,
    lpad,
    minute,
    month,
    months_between,
    posexplode,
    quarter,
    regexp_replace,
    reverse,
    second,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    trunc,
    upper,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.arrays import money_total, coalesce_empty, drop_null_elements
from tallyhouse.functions.dates import (
    clock_text,
    epoch_seconds,
    hour_start,
    parse_timestamp,
)
from tallyhouse.functions.numbers import bucketize, money, nan_as_null, safe_divide
from tallyhouse.functions.text import email_domain, is_email, mask_email_domain
from tallyhouse.operators.ordered import with_bounded_window_columns
from tallyhouse.shop.amounts import TAX_FACTOR
from tallyhouse.shop.pricing import AMOUNT_BANDS, TOP_BAND

# Prices above the first threshold appear in expensive_prices; any price above the second sets has_expensive.
EXPENSIVE_PRICE, VERY_EXPENSIVE_PRICE = 150, 200
DELIVERY_DAYS, PREPARATION_DAYS = 7, 3
PADDED_ID_LENGTH = 10


def derive_order_features(baskets_df: DataFrame) -> DataFrame:
    """Derive each basket's totals, price range, amount band and date fields."""
    totals_df = baskets_df.withColumn("prices", transform("prices", money)).withColumns(
        {
            "total_amount": money_total("prices"),
            "order_datetime": parse_timestamp("order_timestamp"),
        }
    )
    return totals_df.select(
        "order_id",
        "total_amount",
        array_min("prices").alias("min_price"),
        array_max("prices").alias("max_price"),
        array_size("products").alias("num_products"),
        safe_divide("total_amount", array_size("products")).alias("avg_price"),
        bucketize("total_amount", AMOUNT_BANDS, TOP_BAND).alias("amount_category"),
        "order_datetime",
        col("order_datetime").cast("date").alias("order_date"),
        year("order_datetime").alias("order_year"),
        month("order_datetime").alias("order_month"),
    )


def explode_lines(baskets_df: DataFrame) -> DataFrame:
    """Explode baskets into one row per line item, numbered from 0.

    The shorter array is padded with nulls, and a null array produces no rows.
    """
    line_items = arrays_zip(
        col("products").alias("product"), col("prices").alias("price")
    )
    exploded_df = baskets_df.select(
        "order_id", posexplode(line_items).alias("line_no", "line"), "customer_id"
    )
    return exploded_df.select("order_id", "line_no", "customer_id", "line.*")


def derive_array_fields(baskets_df: DataFrame) -> DataFrame:
    """Derive array features for each basket and compare its products with the customer's previous basket."""
    cleaned_df = baskets_df.select(
        "order_id",
        "customer_id",
        drop_null_elements("products").alias("products"),
        drop_null_elements(transform("prices", nan_as_null)).alias("prices"),
    )
    lagged_df = with_bounded_window_columns(
        cleaned_df,
        ["order_id"],
        lambda window: {"lag": lag("products").over(window)},
        ["customer_id"],
        before=1,
    )
    previous_products = coalesce_empty(when(col("customer_id").isNotNull(), col("lag")))
    first_product = get("products", 0)
    return lagged_df.select(
        "order_id",
        first_product.alias("first_product"),
        array_distinct("products").alias("products_unique"),
        reverse("products").alias("products_reversed"),
        transform("prices", lambda price: price * float(TAX_FACTOR)).alias(
            "prices_with_tax"
        ),
        F.filter("prices", lambda price: price > EXPENSIVE_PRICE).alias(
            "expensive_prices"
        ),
        exists("prices", lambda price: price > VERY_EXPENSIVE_PRICE).alias(
            "has_expensive"
        ),
        forall("prices", lambda price: price > 0).alias("all_positive"),
        sort_array(array_union("products", previous_products)).alias("either_products"),
        sort_array(array_intersect("products", previous_products)).alias(
            "both_products"
        ),
        sort_array(array_except("products", previous_products)).alias("new_products"),
        coalesce(array_contains(previous_products, first_product), lit(False)).alias(
            "first_bought_before"
        ),
    )


def build_nested_records(baskets_df: DataFrame) -> DataFrame:
    """Build a ``customer`` struct with a nested ``contact``, and an ``order_details`` struct, for each basket."""
    nested_df = baskets_df.select(
        "order_id",
        struct(
            "customer_id", "customer_name", struct("email", "country").alias("contact")
        ).alias("customer"),
        struct("products", "prices", "status").alias("order_details"),
    )
    return nested_df.withColumns(
        {
            "contact_email": col("customer.contact.email"),
            "contact_country": col("customer.contact.country"),
            "order_status": col("order_details.status"),
        }
    )


def derive_text_fields(baskets_df: DataFrame) -> DataFrame:
    """Derive case variants and parts of the customer name, plus the email domain and a masked email."""
    name = col("customer_name")
    name_parts = split(name, " ")
    return baskets_df.select(
        "order_id",
        upper(name).alias("name_upper"),
        lower(name).alias("name_lower"),
        initcap(name).alias("name_title"),
        length(name).alias("name_length"),
        substring(name, 1, 4).alias("first_4_chars"),
        trim(name).alias("name_trimmed"),
        regexp_replace(name, r"[^a-zA-Z\s]", "").alias("name_letters"),
        get(name_parts, 0).alias("first_name"),
        get(name_parts, 1).alias("second_name"),
        concat_ws(" | ", name, "country").alias("name_country"),
        email_domain("email").alias("email_domain"),
        mask_email_domain("email").alias("email_masked"),
        is_email("email").alias("is_valid_email"),
        lpad("order_id", PADDED_ID_LENGTH, "0").alias("order_id_padded"),
    )


def derive_calendar_fields(baskets_df: DataFrame, as_of: date) -> DataFrame:
    """Derive date and time parts, period starts, date offsets and formatted strings from order timestamps, in UTC."""
    order_ts = col("moment")
    order_date = order_ts.cast("date")
    return baskets_df.withColumn("moment", parse_timestamp("order_timestamp")).select(
        "order_id",
        year(order_date).alias("year"),
        quarter(order_date).alias("quarter"),
        month(order_date).alias("month"),
        dayofmonth(order_date).alias("day"),
        dayofyear(order_date).alias("day_of_year"),
        dayofweek(order_date).alias("day_of_week"),
        weekofyear(order_date).alias("week_of_year"),
        hour(order_ts).alias("hour"),
        minute(order_ts).alias("minute"),
        second(order_ts).alias("second"),
        epoch_seconds(order_ts).alias("epoch_seconds"),
        trunc(order_date, "year").alias("year_start"),
        trunc(order_date, "month").alias("month_start"),
        trunc(order_date, "week").alias("week_start"),
        hour_start(order_ts).alias("hour_start"),
        date_add(order_date, DELIVERY_DAYS).alias("delivery_date"),
        date_sub(order_date, PREPARATION_DAYS).alias("preparation_date"),
        add_months(order_date, 1).alias("next_month"),
        datediff(lit(as_of), order_date).alias("days_since_order"),
        months_between(lit(as_of), order_date, roundOff=False).alias(
            "months_since_order"
        ),
        date_format(order_date, "dd/MM/yyyy").alias("date_eu"),
        date_format(order_date, "MM/dd/yyyy").alias("date_us"),
        clock_text(order_ts).alias("time_only"),
        date_format(order_date, "EEEE, MMMM dd, yyyy").alias("date_full"),
    )
