"""Strict parsing of single-line CSV records.

Spark's CSV reader tolerates unescaped quotes, rounds extra decimal places and accepts scientific
notation. Use these expressions instead when a load must quarantine such records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from martkit.functions import ColumnOrName, as_column

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted formats for integers, amounts and dates.
INTEGER_PATTERN = r"\A-?\d+\z"
AMOUNT_PATTERN = r"\A-?\d+(?:\.\d{1,2})?\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": AMOUNT_PATTERN,
    "date": DATE_PATTERN,
}


def split_record(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    text = as_column(line)
    terminated = concat(text, lit(","))
    return when(~text.contains('"'), split(text, ",")).when(
        terminated.rlike(rf"\A(?:{FIELD_PATTERN},)*+\z"),
        regexp_extract_all(terminated, lit(f"({FIELD_PATTERN}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote a field from ``split_record``. Empty fields, quoted or not, become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return as_column(text)
    pattern = PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    return when(as_column(text).rlike(pattern), as_column(text).try_cast(data_type))
