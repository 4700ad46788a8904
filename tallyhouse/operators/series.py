"""Trend and change metrics for daily time series of monetary values.

A series has at most one row per day, so its date range bounds the window size. Missing days are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    lag,
    last,
    lead,
    unix_date,
    when,
)

from tallyhouse.functions.numbers import (
    MONEY_TOTAL,
    growth_percentage,
    coalesce_zero,
    percentage,
    safe_divide,
)


def _build_windows(
    series_cols: Sequence[str], date_col: str
) -> tuple[WindowSpec, WindowSpec, WindowSpec]:
    """Return the date-ordered, running and full-series windows. They share one shuffle and one sort."""
    ordered_window = Window.partitionBy(*series_cols).orderBy(date_col)
    return (
        ordered_window,
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    )


def with_trends(
    df: DataFrame, series_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add running aggregates, 3-row moving averages, a 7-calendar-day rolling sum and the cumulative percentage."""
    ordered_window, running_window, full_window = _build_windows(series_cols, date_col)

    def sum_over(window: WindowSpec) -> Column:
        return F.sum(value_col).over(window).cast(MONEY_TOTAL)

    def avg_over(window: WindowSpec) -> Column:
        return safe_divide(F.sum(value_col).over(window), count(value_col).over(window))

    trend_exprs = {
        "running_total": sum_over(running_window),
        "running_avg": avg_over(running_window),
        "running_count": count("*").over(running_window),
        "moving_avg_3": avg_over(ordered_window.rowsBetween(-2, 0)),
        "centered_avg_3": avg_over(ordered_window.rowsBetween(-1, 1)),
        "forward_avg_3": avg_over(ordered_window.rowsBetween(0, 2)),
        "sum_7_days": sum_over(
            Window.partitionBy(*series_cols)
            .orderBy(unix_date(date_col))
            .rangeBetween(-6, 0)
        ),
        "series_total": sum_over(full_window),
    }
    return df.withColumns(trend_exprs).withColumn(
        "cumulative_pct", percentage("running_total", "series_total", MONEY_TOTAL)
    )


def with_changes(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    value_col: str,
    streak_threshold: float,
) -> DataFrame:
    """Add lag and lead values, date gaps, growth rates, running min/max and the streak length above a threshold."""
    ordered_window, running_window, full_window = _build_windows(series_cols, date_col)
    windowed_df = df.withColumns(
        {
            f"prev_{value_col}": lag(value_col).over(ordered_window),
            f"next_{value_col}": lead(value_col).over(ordered_window),
            "days_since_last": datediff(date_col, lag(date_col).over(ordered_window)),
            f"first_{value_col}": first(value_col).over(full_window),
            f"last_{value_col}": last(value_col).over(full_window),
            "_position": count("*").over(running_window),
        }
    )
    last_reset_position = F.max(
        when(col(value_col) <= streak_threshold, col("_position"))
    ).over(running_window)
    return windowed_df.withColumns(
        {
            "change_pct": growth_percentage(value_col, f"prev_{value_col}"),
            "growth_from_first": growth_percentage(value_col, f"first_{value_col}"),
            "min_so_far": F.min(value_col).over(running_window),
            "max_so_far": F.max(value_col).over(running_window),
            "is_new_high": col(value_col) == F.max(value_col).over(running_window),
            "streak_length": col("_position") - coalesce_zero(last_reset_position),
        }
    ).drop("_position")
