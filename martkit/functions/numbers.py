"""Expressions for numeric parsing and exact monetary arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    try_divide,
    try_multiply,
    when,
)

from martkit.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(28,2)"
GROWTH_SCALE = 6
MAX_BIGINT = 2**63 - 1


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount from its ASCII digits, dots and minus signs, rounded to cents.

    ``$1,480.75`` becomes 1480.75. Parentheses are stripped like any other character, so they do not
    negate the amount. Values that are unparseable or overflow ``decimal(18,2)`` become null.
    """
    return regexp_replace(text, "[^0-9.-]+", "").try_cast("decimal(18,2)")


def parse_unsigned(text: ColumnOrName) -> Column:
    """Parse only the ASCII digits as a bigint, returning null if there are none.

    Values that overflow are capped at the maximum bigint so that range checks still catch them.
    """
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(digits != "", coalesce(digits.try_cast("bigint"), lit(MAX_BIGINT)))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), as_column(number))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts in a group, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows where ``condition`` is true; false and null contribute 0."""
    return F.sum(when(as_column(condition), as_column(value)).otherwise(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two amounts or counts and round once, half away from zero.

    Spark rounds a decimal quotient to an inferred scale, and double rounding can be off by one in
    the last place. To avoid this, the quotient is truncated one digit past ``scale`` (at most 6)
    by integer division of cents, using bigints and falling back to decimals on overflow. The
    result is null if the denominator is 0.
    """
    factor = 10 ** (scale + 1)
    dividend = _to_cents(numerator)
    divisor = nullif(_to_cents(denominator), lit(0))
    bigint_quotient = call_function(
        "div",
        try_multiply(dividend.try_cast("bigint"), lit(factor)),
        divisor.try_cast("bigint"),
    )
    decimal_quotient = (dividend * factor - dividend * factor % divisor) / divisor
    scaled_quotient = coalesce(bigint_quotient, decimal_quotient.cast("decimal(30,0)"))
    return F.round(scaled_quotient * lit(Decimal(1) / factor), scale)


def _to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * lit(Decimal(100))).cast("decimal(28,0)")


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return growth as a fraction with six decimal places, or null if ``previous`` is 0."""
    return (rounded_ratio(current, previous, GROWTH_SCALE) - 1).cast(
        f"decimal(28,{GROWTH_SCALE})"
    )


def as_percent(fraction: ColumnOrName, scale: int = 2) -> Column:
    """Convert a fraction to a percentage, rounded half up."""
    return F.round(as_column(fraction) * 100, scale)


def clamp(number: ColumnOrName, limit: Decimal) -> Column:
    """Clamp a number to ``[-limit, limit]``. Unlike ``least``, this preserves nulls."""
    value = as_column(number)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def cast_or_fail(col_name: str, data_type: str) -> Column:
    """Cast a column, failing the job with the column name and value if a value cannot be cast."""
    value = col(col_name)
    error_message = concat(
        lit(f"{col_name} does not fit {data_type}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )
