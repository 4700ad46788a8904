"""Strict date parsing and timestamp arithmetic, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    make_dt_interval,
    minute,
    second,
    substring,
    substring_index,
    try_to_date,
    unix_date,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.text import matches_fully

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def _matches_date_format(text: ColumnLike, pattern: str) -> Column:
    """Check that the text matches the pattern with one digit per pattern letter and a year other than 0000."""
    regex_template = re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
    return matches_fully(text, re.sub("[yMdHms]", "[0-9]", regex_template))


def parse_date(text: ColumnLike, pattern: str = ISO_DATE) -> Column:
    """Parse a date that exactly matches a numeric date pattern. Return null for invalid input."""
    text = as_column(text)
    parsed = (
        text.try_cast("date") if pattern == ISO_DATE else try_to_date(text, pattern)
    )
    return when(_matches_date_format(text, pattern), parsed)


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a ``timestamp_ntz`` that exactly matches yyyy-MM-dd HH:mm:ss. Return null for invalid input."""
    return when(
        _matches_date_format(text, ISO_TIMESTAMP),
        as_column(text).try_cast("timestamp_ntz"),
    )


def epoch_seconds(moment: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to seconds since the Unix epoch."""
    days = unix_date(as_column(moment).cast("date")).cast("bigint")
    return ((days * 24 + hour(moment)) * 60 + minute(moment)) * 60 + second(moment)


def hour_start(moment: ColumnLike) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def clock_text(moment: ColumnLike) -> Column:
    """Format the time component of a ``timestamp_ntz`` as HH:mm:ss."""
    return substring(substring_index(as_column(moment).cast("string"), " ", -1), 1, 8)
