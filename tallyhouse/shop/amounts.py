"""Columns derived from order amounts using built-in functions and the sales team's UDFs."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    exp,
    floor,
    lit,
    log,
    log10,
    nullif,
    sqrt,
    when,
)

from tallyhouse.functions.numbers import MONEY, clamp, money, coalesce_zero, safe_divide
from tallyhouse.functions.user import (
    batch_function,
    register_sql_udf,
    register_pickle_by_value,
    value_function,
)
from tallyhouse.shop import pricing

TAX_FACTOR = Decimal("1.1")
CLAMP_RANGE = (200, 400)
DECAY_SCALE = 100_000

# SQL function name -> (row-at-a-time function, vectorized function, shared return type).
_PRICING_FUNCTIONS = {
    "amount_band": (pricing.amount_band, pricing.amount_bands, "string"),
    "order_discount": (pricing.discount, pricing.discounts, "double"),
    "split_email": (
        pricing.email_parts,
        pricing.emails_parts,
        "struct<username:string,domain:string>",
    ),
}


def derive_numeric_fields(feed_df: DataFrame) -> DataFrame:
    """Derive tax, rounding, clamping, root and logarithm columns from each amount. Undefined results are null."""
    amount = col("amount")
    amount_double = col("amount").cast("double")
    return feed_df.withColumn("amount", money("amount")).select(
        "record_id",
        coalesce_zero(amount).cast(MONEY).alias("amount_or_zero"),
        (amount * TAX_FACTOR).cast("decimal(21,3)").alias("with_tax"),
        (amount % 100).cast(MONEY).alias("remainder_100"),
        safe_divide(amount, "quantity").alias("per_unit"),
        F.round(amount).cast("bigint").alias("rounded"),
        bround(amount).cast("bigint").alias("rounded_even"),
        ceil(amount).cast("bigint").alias("rounded_up"),
        floor(amount).cast("bigint").alias("rounded_down"),
        clamp(amount, *CLAMP_RANGE).cast(MONEY).alias("clamped"),
        nullif(amount, lit(0)).alias("non_zero"),
        F.abs(amount).alias("magnitude"),
        F.pow(amount_double, 2).alias("squared"),
        when(amount_double >= 0, sqrt(amount_double)).alias("square_root"),
        log(amount_double).alias("natural_log"),
        log10(amount_double).alias("log_base_10"),
        exp(-F.abs(amount_double) / DECAY_SCALE).alias("decay"),
    )


def derive_pricing_fields(feed_df: DataFrame, *, batch_wise: bool = True) -> DataFrame:
    """Apply the ``pricing`` UDFs to every order. They remain registered as SQL functions in the session."""
    for name, (scalar_func, vectorized_func, return_type) in _PRICING_FUNCTIONS.items():
        udf_factory, func = (
            (batch_function, vectorized_func)
            if batch_wise
            else (value_function, scalar_func)
        )
        register_sql_udf(
            feed_df.sparkSession,
            name,
            udf_factory(register_pickle_by_value(func), return_type),
        )
    return feed_df.selectExpr(
        "record_id",
        "amount_band(amount) AS amount_category",
        "order_discount(amount, country, status) AS discount_amount",
        "split_email(email) AS email_parts",
    )
