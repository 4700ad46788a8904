"""Approximate aggregations and sampling, which avoid a large shuffle when exact results are not required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, percentile_approx

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.operators.statistics import QUARTILES_AND_P95

# Relative standard deviation for distinct counts, and the inverse of the maximum rank error for percentiles.
APPROX_DISTINCT_RSD = 0.02
PERCENTILE_ACCURACY = 10_000


def _aggregate_with_grand_total(
    df: DataFrame, group_column: str, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate per group and overall. Unlike ``rollup``, this returns a grand total row even for empty input."""
    return union_with_labels(
        "scope",
        {
            group_column: df.groupBy(group_column).agg(*agg_exprs),
            "all": df.agg(*agg_exprs),
        },
    )


def estimate_distinct_customers(
    feed_df: DataFrame, *, with_exact: bool = False
) -> DataFrame:
    """Estimate distinct customers per country and overall. Only sketches are shuffled unless ``with_exact`` is set."""
    agg_exprs = [
        approx_count_distinct("customer_id", APPROX_DISTINCT_RSD).alias(
            "approx_customers"
        )
    ]
    if not with_exact:
        return _aggregate_with_grand_total(feed_df, "country", agg_exprs)
    # Deduplicate first: with count_distinct in the same aggregation, Spark would keep one sketch per customer.
    agg_exprs.append(count("customer_id").alias("exact_customers"))
    counts_by_scope = {
        "country": feed_df.select("country", "customer_id")
        .distinct()
        .groupBy("country")
        .agg(*agg_exprs),
        "all": feed_df.select("customer_id").distinct().agg(*agg_exprs),
    }
    return union_with_labels("scope", counts_by_scope)


def estimate_amount_percentiles(feed_df: DataFrame) -> DataFrame:
    """Estimate percentiles of finite amounts per category and overall, without interpolating between values."""
    amount = finite_or_null("amount")
    approx_percentiles = percentile_approx(
        amount, list(QUARTILES_AND_P95.values()), PERCENTILE_ACCURACY
    )
    estimates_df = _aggregate_with_grand_total(
        feed_df,
        "category",
        [count(amount).alias("value_count"), approx_percentiles.alias("found")],
    )
    percentile_columns = {
        name: col("found")[index] for index, name in enumerate(QUARTILES_AND_P95)
    }
    return estimates_df.withColumns(percentile_columns).drop("found")


def draw_samples(
    feed_df: DataFrame, fraction: float, mean_draws: float, seed: int
) -> DataFrame:
    """Draw two reproducible samples of orders, labelled by ``sample_kind``.

    Without replacement, each row is selected with probability ``fraction``. With replacement, each row is
    drawn ``mean_draws`` times on average.
    """
    orders_df = feed_df.select("record_id", "order_id", "country", "amount")
    samples = {
        "without_replacement": orders_df.sample(False, fraction, seed),
        "with_replacement": orders_df.sample(True, mean_draws, seed),
    }
    return union_with_labels("sample_kind", samples)
