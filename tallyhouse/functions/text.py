"""Text normalization and pattern validation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    initcap,
    instr,
    lit,
    lower,
    regexp_replace,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column

# Accepted formats for email addresses and phone numbers.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE_PATTERN = r"\+?[0-9\s()-]{10,}"

_WHITE_SPACE = r"\p{IsWhite_Space}"


def matches_fully(text: ColumnLike, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``^...$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_email(text: ColumnLike) -> Column:
    return matches_fully(text, EMAIL_PATTERN)


def standardize(
    text: ColumnLike,
    *,
    case: str | None = "lower",
    strip: bool = True,
    squeeze: bool = True,
) -> Column:
    """Normalize Unicode whitespace and optionally convert to ``lower``, ``upper`` or ``title`` case.

    ``squeeze`` collapses consecutive whitespace to one space. ``strip`` trims leading and trailing whitespace.
    """
    result = as_column(text)
    if squeeze:
        result = regexp_replace(result, f"{_WHITE_SPACE}+", " ")
    if strip:
        trim_pattern = rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z"
        result = trim(result) if squeeze else regexp_replace(result, trim_pattern, "")
    if case is None:
        return result
    return {"lower": lower, "upper": upper, "title": initcap}[case](result)


def tidy_name(text: ColumnLike) -> Column:
    """Convert a name to title case and normalize its whitespace."""
    return standardize(text, case="title")


def is_all_lowercase(text: ColumnLike) -> Column:
    """Check whether the text has at least one lowercase letter and no uppercase letters, in any Unicode script."""
    text = as_column(text)
    return text.rlike(r"\p{Ll}") & ~text.rlike(r"\p{Lu}")


def is_null_or_empty(text: ColumnLike) -> Column:
    text = as_column(text)
    return text.isNull() | (text == "")


def email_domain(email: ColumnLike) -> Column:
    """Return the substring after the first ``@``, or an empty string if there is no ``@``."""
    at_position = instr(email, "@")
    return when(at_position == 0, "").otherwise(substr(email, at_position + 1))


def mask_email_domain(email: ColumnLike, mask: str = "masked.example") -> Column:
    """Replace the email domain with ``mask``, leaving addresses without a domain unchanged."""
    masked = concat(substring_index(email, "@", 1), lit(f"@{mask}"))
    return when(email_domain(email) != "", masked).otherwise(as_column(email))
