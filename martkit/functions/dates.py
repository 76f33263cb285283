"""Date, ``timestamp_ntz`` and duration expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    to_date,
    to_timestamp_ntz,
    trim,
    trunc,
    try_to_timestamp,
    when,
)

from martkit.functions import ColumnOrName, as_column

# Accepted date formats: Y-M-D and M/D/Y, each with an optional 24-hour H:M:S.
YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}(?: \d{1,2}:\d{1,2}:\d{1,2})?\z"
MONTH_FIRST_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)"

MICROSECONDS_PER_SECOND = 1_000_000


def parse_timestamp(text: ColumnOrName, more_formats: Sequence[str] = ()) -> Column:
    """Parse the full trimmed text as a timestamp; unknown formats and invalid dates become null.

    Month-first dates are normalized to year-first and cast once, because trying each format in
    turn would throw and catch an exception on every mismatch. ``more_formats`` lists fallback
    Spark datetime patterns for values that remain unparsed.
    """
    trimmed = trim(text)
    year_first = regexp_replace(trimmed, MONTH_FIRST_PATTERN, "$3-$1-$2")
    parsed = regexp_extract(year_first, YEAR_FIRST_PATTERN, 0).try_cast("timestamp_ntz")
    return coalesce(
        parsed, *(_parse_with_format(trimmed, pattern) for pattern in more_formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
    return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal suitable for Parquet filter pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def start_of_day(moment: ColumnOrName) -> Column:
    """Truncate to the start of the day, returning a timestamp."""
    return to_date(moment).cast("timestamp_ntz")


def start_of_month(moment: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted string."""
    return trunc(to_date(moment), "month")


def year_month(moment: ColumnOrName) -> Column:
    """Format the year and month as a string such as ``2024-03``."""
    return date_format(to_date(moment), "yyyy-MM")


def shift_time(
    moment: ColumnOrName, days: int = 0, hours: int = 0, minutes: int = 0
) -> Column:
    """Add a wall-clock interval to a date or timestamp."""
    interval = make_dt_interval(lit(days), lit(hours), lit(minutes))
    return as_column(moment).cast("timestamp_ntz") + interval


def duration_seconds(microseconds: ColumnOrName) -> Column:
    """Convert microseconds to fractional seconds."""
    return as_column(microseconds) / MICROSECONDS_PER_SECOND


def interval_microseconds(interval: ColumnOrName) -> Column:
    """Convert a day-time interval (Spark's type for pandas timedeltas) to total microseconds."""
    return (as_column(interval).cast("decimal(19,6)") * MICROSECONDS_PER_SECOND).cast(
        "bigint"
    )
