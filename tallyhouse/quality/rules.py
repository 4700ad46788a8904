"""Data quality rules.

Each rule builds aggregate expressions for a DataFrame, so a whole suite runs as a single aggregation:
row-level rules share one scan, and rules that need a shuffle run as scalar subqueries.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    isnan,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.cleaning.missing import known_value
from tallyhouse.cleaning.outliers import (
    mean_and_stddev,
    compute_iqr_fences,
    compute_column_stats,
    resolve_threshold,
)
from tallyhouse.functions.columns import Names, all_not_null, as_column, as_names
from tallyhouse.functions.dates import ISO_DATE, parse_date
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import EMAIL_PATTERN, PHONE_PATTERN, matches_fully
from tallyhouse.operators.duplicates import count_duplicates
from tallyhouse.quality.distributions import DRIFT_TOLERANCE, is_within_tolerance
from tallyhouse.quality.keys import count_orphans
from tallyhouse.sources.sinks import read_output_table

MAX_EXAMPLES = 5

TYPE_FAMILIES = {
    "integer": IntegralType,
    "fraction": FractionalType,
    "string": StringType,
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class Outcome:
    """Aggregate expressions over the validated table. If ``holds`` is None, the rule passes when no rows fail."""

    failed_rows: Column
    holds: Column | None = None
    examples: Column | None = None


@dataclass(frozen=True)
class Rule:
    """A named data quality check on a set of columns. ``violated`` is set only for row-level rules."""

    name: str
    columns: Sequence[str]
    evaluate: Callable[[DataFrame], Outcome]
    violated: Callable[[DataFrame], Column] | None = None

    def named(self, name: str) -> "Rule":
        return replace(self, name=name)


def _build_row_rule(
    name: str,
    columns: Sequence[str],
    is_valid: Callable[[DataFrame], Column],
    nulls_pass: bool,
) -> Rule:
    def is_violated(df: DataFrame) -> Column:
        return ~coalesce(is_valid(df), lit(nulls_pass))

    return Rule(
        name, columns, lambda df: Outcome(count_if(is_violated(df))), is_violated
    )


def _to_temporal(df: DataFrame, column: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd; return date and timestamp columns unchanged."""
    return (
        parse_date(column)
        if isinstance(df.schema[column].dataType, StringType)
        else as_column(column)
    )


def _is_in_range(value: Column, low: object, high: object) -> Column:
    """Check a value against inclusive bounds, either of which may be None. A null value yields null."""
    return value.between(value if low is None else low, value if high is None else high)


def not_null(column: Names) -> Rule:
    """Require the given column or columns to be non-null."""
    column_names = as_names(column)
    return _build_row_rule(
        f"no_nulls_{'_'.join(column_names)}",
        column_names,
        lambda _: all_not_null(column_names),
        False,
    )


def completeness(column: str, threshold: float = 0.95) -> Rule:
    """Require a non-missing fraction of at least ``threshold``. Missing values always count as failed rows."""

    def evaluate(df: DataFrame) -> Outcome:
        non_missing_count = count(known_value(df, column))
        meets_threshold = coalesce(
            safe_divide(non_missing_count, count("*")) >= threshold, lit(True)
        )
        return Outcome(count("*") - non_missing_count, meets_threshold)

    return Rule(f"completeness_{column}", [column], evaluate)


def unique(columns: Names) -> Rule:
    """Require a unique single or composite key. Every row after the first per key fails, and nulls compare equal."""
    key_columns = as_names(columns)
    return Rule(
        f"unique_{'_'.join(key_columns)}",
        key_columns,
        lambda df: Outcome(count_duplicates(df, key_columns).scalar()),
    )


def data_type(column: str, family: str) -> Rule:
    """Require the column's data type to belong to the given family in ``TYPE_FAMILIES``."""
    expected_type = TYPE_FAMILIES[family]

    def evaluate(df: DataFrame) -> Outcome:
        return Outcome(
            lit(0), lit(isinstance(df.schema[column].dataType, expected_type))
        )

    return Rule(f"data_type_{column}", [column], evaluate)


def value_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    nulls_pass: bool = True,
) -> Rule:
    """Require numbers to be within the inclusive bounds, either of which may be omitted. NaN always fails."""

    def is_valid(_: DataFrame) -> Column:
        return _is_in_range(as_column(column), low, high) & ~isnan(as_column(column))

    return _build_row_rule(f"value_range_{column}", [column], is_valid, nulls_pass)


def allowed_values(column: str, values: Sequence, nulls_pass: bool = False) -> Rule:
    """Require each value to be in ``values``. The report lists the ``MAX_EXAMPLES`` smallest invalid values."""
    rule = _build_row_rule(
        f"allowed_values_{column}",
        [column],
        lambda _: as_column(column).isin(*values),
        nulls_pass,
    )

    def evaluate(df: DataFrame) -> Outcome:
        invalid_df = (
            df.filter(rule.violated(df))
            .select(as_column(column).alias("value"))
            .dropna()
        )
        smallest_invalid_df = invalid_df.distinct().orderBy("value").limit(MAX_EXAMPLES)
        examples_df = smallest_invalid_df.agg(
            sort_array(collect_list("value")).cast("array<string>")
        )
        return replace(rule.evaluate(df), examples=examples_df.scalar())

    return replace(rule, evaluate=evaluate)


def matches(column: str, pattern: str, nulls_pass: bool = False) -> Rule:
    """Require the entire string to match the regular expression."""
    return _build_row_rule(
        f"pattern_{column}",
        [column],
        lambda _: matches_fully(column, pattern),
        nulls_pass,
    )


def email_format(column: str, nulls_pass: bool = False) -> Rule:
    return matches(column, EMAIL_PATTERN, nulls_pass).named(f"{column}_format")


def phone_format(column: str, nulls_pass: bool = False) -> Rule:
    return matches(column, PHONE_PATTERN, nulls_pass).named(f"{column}_format")


def date_format(column: str, pattern: str = ISO_DATE, nulls_pass: bool = False) -> Rule:
    """Require the string to be a valid date that exactly matches ``pattern``."""

    def is_valid(_: DataFrame) -> Column:
        return when(
            as_column(column).isNotNull(), parse_date(column, pattern).isNotNull()
        )

    return _build_row_rule(f"{column}_format", [column], is_valid, nulls_pass)


def timeliness(
    column: str, earliest: date | str | None = None, latest: date | str | None = None
) -> Rule:
    """Require the date to be within the inclusive bounds. Null and unparseable dates pass."""

    def is_valid(df: DataFrame) -> Column:
        return _is_in_range(_to_temporal(df, column).cast("date"), earliest, latest)

    return _build_row_rule(f"timeliness_{column}", [column], is_valid, True)


def date_order(start: str, end: str) -> Rule:
    """Require ``start`` to be no later than ``end``. Date strings are treated as midnight; nulls pass."""
    return _build_row_rule(
        "date_order",
        [start, end],
        lambda df: _to_temporal(df, start) <= _to_temporal(df, end),
        True,
    )


def condition(expression: Column | str, nulls_pass: bool = True) -> Rule:
    """Require each row to satisfy a predicate, given as a Column or a SQL expression string."""

    def is_valid(_: DataFrame) -> Column:
        return expr(expression) if isinstance(expression, str) else expression

    return _build_row_rule("condition", [], is_valid, nulls_pass)


def foreign_key(
    column: str, parent: DataFrame | str, parent_column: str | None = None
) -> Rule:
    """Require every key to exist in ``parent``, a DataFrame or path. Null keys pass only if the parent has one."""

    def evaluate(df: DataFrame) -> Outcome:
        parent_df = (
            read_output_table(df.sparkSession, parent)
            if isinstance(parent, str)
            else parent
        )
        return Outcome(
            count_orphans(df, column, parent_df, parent_column)
            .select("orphan_rows")
            .scalar()
        )

    return Rule(f"foreign_key_{column}", [column], evaluate)


def outliers(
    column: str, method: str = "iqr", threshold: float | None = None, exact: bool = True
) -> Rule:
    """Count outliers by exact or approximate IQR fences (``iqr``) or z-score (``zscore``). The rule always passes."""
    threshold = resolve_threshold(method, threshold)

    def evaluate(df: DataFrame) -> Outcome:
        if method == "iqr":
            is_outlier = compute_iqr_fences(
                df, column, threshold, exact=exact
            ).is_outlier(column)
        else:
            is_outlier = (
                compute_column_stats(df, column).deviations_away(column) > threshold
            )
        return Outcome(count_if(is_outlier), lit(True))

    return Rule(f"outliers_{column}", [column], evaluate)


def distribution(
    column: str,
    mean: float | None = None,
    deviation: float | None = None,
    tolerance: float = DRIFT_TOLERANCE,
) -> Rule:
    """Require the mean and sample standard deviation to be within a relative tolerance of any expected values."""

    def evaluate(_: DataFrame) -> Outcome:
        passes = lit(True)
        for actual, expected in zip(
            mean_and_stddev(column), (mean, deviation), strict=True
        ):
            if expected is not None:
                passes &= is_within_tolerance(actual, expected, tolerance)
        return Outcome(lit(0), passes)

    return Rule(f"distribution_{column}", [column], evaluate)


RULE_FACTORIES: dict[str, Callable[..., Rule]] = {
    factory.__name__: factory
    for factory in (
        not_null,
        completeness,
        unique,
        data_type,
        value_range,
        allowed_values,
        matches,
        email_format,
        phone_format,
        date_format,
        timeliness,
        date_order,
        condition,
        foreign_key,
        outliers,
        distribution,
    )
}


def rules_from_config(
    configs: Iterable[Mapping], base_dir: str | None = None
) -> list[Rule]:
    """Build rules from config dicts, such as parsed JSON.

    Each config contains ``rule`` (a key of ``RULE_FACTORIES``), that factory's arguments and an optional ``name``.
    The path of a ``parent`` table may be relative to ``base_dir``.
    """

    def build_rule(rule: str, name: str | None = None, **kwargs) -> Rule:
        if rule not in RULE_FACTORIES:
            raise ValueError(
                f"Unknown rule {rule!r}; choose from {', '.join(RULE_FACTORIES)}."
            )
        if (
            base_dir
            and isinstance(parent := kwargs.get("parent"), str)
            and not re.match(r"(\w+:)?/", parent)
        ):
            kwargs["parent"] = f"{base_dir.rstrip('/')}/{parent}"
        built_rule = RULE_FACTORIES[rule](**kwargs)
        return built_rule.named(name) if name else built_rule

    return [build_rule(**config) for config in configs]
