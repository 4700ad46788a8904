"""Expire old orders from bronze and silver while retaining the full revenue history in gold."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.operators.reshape import union_with_labels, union_by_name
from tallyhouse.periods import subtract_months
from tallyhouse.plans.scratch import materialize
from tallyhouse.shop import layers
from tallyhouse.shop.feed import total
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.folders import Folder

BRONZE_RETENTION_DAYS = 7
SILVER_RETENTION_MONTHS = 12


def _read_layer_amounts(
    database: Database, bronze_path: str, gold: DataFrame
) -> DataFrame:
    bronze = database.spark.read.schema("amount double, order_date date").parquet(
        bronze_path
    )
    amount = money("amount").alias("amount")
    return union_with_labels(
        "layer",
        {
            "bronze": bronze.select("order_date", amount),
            "silver": layers.read_silver(database).select("order_date", amount),
            "gold": gold.select("order_date", col("revenue").alias("amount")),
        },
    )


def expire_orders(
    database: Database,
    bronze_path: str,
    gold_path: str,
    as_of: date,
    bronze_days: int = BRONZE_RETENTION_DAYS,
    silver_months: int = SILVER_RETENTION_MONTHS,
) -> DataFrame:
    """Apply retention periods ending on ``as_of``, and report row counts before and after per layer and order date.

    Gold is refreshed first, so it includes the revenue of every order about to expire. Each step is idempotent, so an
    interrupted run can be completed by rerunning it.
    """
    if min(bronze_days, silver_months) < 1:
        raise ValueError("A layer must keep at least one day or month.")
    gold = layers.rebuild_gold(database, gold_path)
    grouped = _read_layer_amounts(database, bronze_path, gold).groupBy(
        "layer", "order_date"
    )
    counts_before = materialize(grouped.agg(count("*").alias("rows_before")))

    layers.expire_before(
        Folder(database.spark, bronze_path), as_of - timedelta(days=bronze_days - 1)
    )
    layers.expire_before(
        database.folder(layers.SILVER_TABLE),
        subtract_months(as_of, silver_months) + timedelta(days=1),
    )
    database.refresh(layers.SILVER_TABLE)

    amounts_after = _read_layer_amounts(
        database, bronze_path, layers.rebuild_gold(database, gold_path)
    )
    return (
        union_by_name([counts_before, amounts_after])
        .groupBy("layer", "order_date")
        .agg(
            sum_or_zero("rows_before").alias("rows_before"),
            count_if(col("rows_before").isNull()).alias("rows_after"),
            total().alias("amount_after"),
        )
    )
