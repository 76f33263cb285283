"""Expressions for manually entered text. Only U+0020 counts as a space; tabs do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim

from martkit.functions import ColumnOrName, as_column


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def folded_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label for use as a grouping key. Blank labels become null."""
    return lower(blank_to_null(text))


def isin_ignore_case(text: ColumnOrName, *values: str) -> Column:
    """Check whether the untrimmed text is in ``values``, ignoring case. Return false for null."""
    return as_column(text).isNotNull() & lower(text).isin(
        [value.lower() for value in values]
    )


def holds_space(text: ColumnOrName) -> Column:
    """Check whether the text contains a space."""
    return as_column(text).contains(" ")


def quote_sql_string(text: str) -> str:
    """Quote a Python string for use in Spark SQL."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
