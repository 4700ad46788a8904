"""Cleaning steps that can be chained in any order, with a report of each step's result."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, format_string, lit
from pyspark.sql.types import NumericType, StringType

from tallyhouse.cleaning.conversion import FAILED_COLUMNS, convert_types
from tallyhouse.cleaning.missing import (
    FillMethod,
    handle_missing,
    non_finite_as_null,
    meets_non_missing_threshold,
)
from tallyhouse.cleaning.outliers import (
    IQR_MULTIPLIER,
    compute_iqr_fences,
    remove_outliers,
)
from tallyhouse.functions.columns import Names, as_column, as_names
from tallyhouse.functions.text import is_email, standardize
from tallyhouse.operators.duplicates import deduplicate
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.scratch import materialize


@dataclass(frozen=True)
class CleaningStep:
    """A cleaning operation and its output. ``details`` is a string or a string-valued aggregate over ``result``."""

    operation: str
    details: str | Column
    result: DataFrame


@dataclass(frozen=True)
class Cleaner:
    """An immutable cleaning pipeline. Each step returns a new ``Cleaner`` whose ``frame`` holds the current result.

    ``order`` lists the sort columns used for deduplication and for order-dependent fills such as forward fill.
    """

    frame: DataFrame
    order: Sequence[str] = ()
    steps: tuple[CleaningStep, ...] = ()

    def _then(
        self, operation: str, details: str | Column, result: DataFrame
    ) -> "Cleaner":
        return replace(
            self,
            frame=result,
            steps=(*self._history(), CleaningStep(operation, details, result)),
        )

    def _history(self) -> tuple[CleaningStep, ...]:
        return self.steps or (CleaningStep("start", "the table as given", self.frame),)

    def remove_duplicates(
        self, keys: Names | None = None, keep: str = "first"
    ) -> "Cleaner":
        """Deduplicate by ``keys``, which defaults to all columns not in ``order``.

        The result is materialized so that later statistics and the report do not repeat the shuffle.
        """
        keys = as_names(
            keys or [name for name in self.frame.columns if name not in self.order]
        )
        deduplicated_df = materialize(deduplicate(self.frame, keys, self.order, keep))
        return self._then(
            "remove_duplicates", f"keep {keep} by {', '.join(keys)}", deduplicated_df
        )

    def drop_missing(
        self, columns: Sequence[str] | None = None, at_least: int | None = None
    ) -> "Cleaner":
        """Drop rows with fewer than ``at_least`` non-missing values in ``columns``. By default, all are required."""
        columns = columns or self.frame.columns
        details = (
            f"need {'all' if at_least is None else at_least} of {', '.join(columns)}"
        )
        return self._then(
            "drop_missing",
            details,
            self.frame.filter(
                meets_non_missing_threshold(self.frame, columns, at_least)
            ),
        )

    def handle_missing(self, strategy: Mapping[str, object]) -> "Cleaner":
        """Fill each column's missing values using a ``FillMethod`` or a constant, or drop the affected rows.

        Unknown columns are skipped.
        """

        def describe_method(name: str, method: object) -> str:
            if name not in self.frame.columns:
                return f"{name}: no such column"
            return f"{name}: {method.value if isinstance(method, FillMethod) else repr(method)}"

        details = "; ".join(
            describe_method(name, method) for name, method in strategy.items()
        )
        return self._then(
            "handle_missing", details, handle_missing(self.frame, strategy, self.order)
        )

    def standardize_text(
        self,
        columns: Names,
        *,
        case: str | None = "lower",
        strip: bool = True,
        squeeze: bool = True,
    ) -> "Cleaner":
        """Normalize case and whitespace in text columns. Unknown columns are skipped."""
        names = [name for name in as_names(columns) if name in self.frame.columns]
        standardized_columns = {
            name: standardize(name, case=case, strip=strip, squeeze=squeeze)
            for name in names
        }
        return self._then(
            "standardize_text",
            ", ".join(names),
            self.frame.withColumns(standardized_columns),
        )

    def validate_email(self, column: str, *, remove_invalid: bool = False) -> "Cleaner":
        """Count null or malformed email addresses for the report, or drop those rows if ``remove_invalid`` is set."""
        if remove_invalid:
            return self._then(
                "validate_email",
                f"{column}: remove invalid",
                self.frame.filter(is_email(column)),
            )
        invalid_count = count("*") - count_if(is_email(column))
        return self._then(
            "validate_email",
            format_string("%s: %d invalid", lit(column), invalid_count),
            self.frame,
        )

    def remove_outliers(
        self,
        column: str,
        method: str = "iqr",
        threshold: float | None = None,
        *,
        exact: bool = True,
    ) -> "Cleaner":
        """Drop rows whose value is missing or outside the IQR fences (``iqr``) or z-score threshold (``zscore``)."""
        filtered_df = remove_outliers(
            self.frame, column, method, threshold, exact=exact
        )
        return self._then("remove_outliers", f"{column} by {method}", filtered_df)

    def cap_outliers(
        self, column: str, multiplier: float = IQR_MULTIPLIER, *, exact: bool = True
    ) -> "Cleaner":
        """Clip values to the IQR fences, computed from exact or approximate quartiles."""
        fences = compute_iqr_fences(self.frame, column, multiplier, exact=exact)
        capped_df = self.frame.withColumn(column, fences.capped(column))
        return self._then(
            "cap_outliers",
            f"{column} within {fences.lower} and {fences.upper}",
            capped_df,
        )

    def convert_types(
        self, target_types: Mapping[str, str], *, strict: bool = False
    ) -> "Cleaner":
        """Cast columns to the target types. Invalid values become null, or raise ``ConversionError`` if ``strict``."""
        converted_df = convert_types(self.frame, target_types, strict=strict).drop(
            FAILED_COLUMNS
        )
        return self._then(
            "convert_types",
            "; ".join(f"{name} to {dtype}" for name, dtype in target_types.items()),
            converted_df,
        )

    def apply(
        self,
        column: str,
        function: Callable[[Column], Column],
        new_column: str | None = None,
    ) -> "Cleaner":
        """Apply a column function, replacing ``column`` or writing to ``new_column``.

        Use ``functions.user`` to wrap plain Python functions.
        """
        target = new_column or column
        return self._then(
            "apply",
            f"{column} to {target}",
            self.frame.withColumn(target, function(as_column(column))),
        )

    def report(self) -> DataFrame:
        """Operation, details, rows and columns after each step; step 0 is the table as given."""
        return union_by_name(
            step.result.agg(
                lit(step_no).alias("step_no"),
                lit(step.operation).alias("operation"),
                lit(step.details).alias("details"),
                count("*").alias("row_count"),
                lit(len(step.result.columns)).alias("column_count"),
            )
            for step_no, step in enumerate(self._history())
        )


def quick_clean(
    df: DataFrame, order: Sequence[str] = (), text_columns: Names = ()
) -> Cleaner:
    """Deduplicate, impute numbers with the median and strings with the mode, then standardize ``text_columns``."""
    default_methods = {NumericType: FillMethod.MEDIAN, StringType: FillMethod.MODE}
    strategy = {
        field.name: method
        for field in df.schema
        for dtype, method in default_methods.items()
        if isinstance(field.dataType, dtype) and field.name not in order
    }
    cleaner = Cleaner(non_finite_as_null(df), order)
    return (
        cleaner.remove_duplicates()
        .handle_missing(strategy)
        .standardize_text(text_columns)
    )
