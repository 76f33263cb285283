"""Moving averages, growth rates and runs over time series with one row per key and period.

Aggregate or deduplicate to that grain first. Each window partition is then bounded by the number
of periods, regardless of the raw row count. For keys without such a bound see ``stretches``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from martkit.functions import ColumnOrName, as_column
from martkit.functions.numbers import growth_rate, rounded_ratio


def ordered_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return an ordered window partitioned by key. Expressions over it share a shuffle and sort."""
    return Window.partitionBy(*keys).orderBy(*order_by)


def calendar_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by date, with range offsets in days."""
    return ordered_window(keys, unix_date(date_col))


def trailing_rows_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame covering the current row and up to ``num_rows - 1`` preceding rows."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def trailing_days_frame(date_window: WindowSpec, num_days: int) -> WindowSpec:
    """Return a frame covering the current day and the ``num_days - 1`` preceding calendar days."""
    return date_window.rangeBetween(1 - num_days, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def exact_mean(amount: ColumnOrName, frame: WindowSpec) -> Column:
    """Return the frame's mean as a struct of ``total`` and ``rows``, even for a partial frame.

    Add the result as a column and reference that column. Spark re-evaluates a window expression
    for every reference, and exact rounding references its operands several times.
    """
    return struct(
        F.sum(amount).over(frame).alias("total"),
        count(amount).over(frame).alias("rows"),
    )


def round_mean_to_cents(mean_col: str) -> Column:
    """Round an ``exact_mean`` column to cents, with no intermediate rounding."""
    return rounded_ratio(f"{mean_col}.total", f"{mean_col}.rows", 2)


def days_of_cover(stock: ColumnOrName, mean_usage_col: str) -> Column:
    """Divide stock by an ``exact_mean`` column of daily usage, to one decimal; null if usage is 0."""
    return rounded_ratio(
        as_column(stock) * col(f"{mean_usage_col}.rows"), f"{mean_usage_col}.total", 1
    )


def full_moving_average(
    value: ColumnOrName, window: WindowSpec, num_rows: int
) -> Column:
    """Return the unrounded mean of the last ``num_rows`` values; null if any is missing."""
    frame = trailing_rows_frame(window, num_rows)
    return when(
        count(value).over(frame) == num_rows, F.sum(value).over(frame) / num_rows
    )


def full_moving_stddev(
    value: ColumnOrName, window: WindowSpec, num_rows: int
) -> Column:
    """Return the sample stddev of the last ``num_rows`` values; null if any is missing."""
    frame = trailing_rows_frame(window, num_rows)
    return when(count(value).over(frame) == num_rows, stddev_samp(value).over(frame))


def lag_rows(value: ColumnOrName, window: WindowSpec, num_rows: int) -> Column:
    """Return the value ``num_rows`` rows earlier, regardless of date gaps."""
    return lag(value, num_rows).over(window)


def lag_days(value: ColumnOrName, date_window: WindowSpec, num_days: int) -> Column:
    """Return the value exactly ``num_days`` days earlier; null if that day has no row."""
    return F.max(value).over(date_window.rangeBetween(-num_days, -num_days))


def with_growth(df: DataFrame, amount_col: str, **baselines: Column) -> DataFrame:
    """Add the amount's growth rate against each baseline; null if the baseline is null or 0."""
    return df.withColumns(baselines).withColumns(
        {name: growth_rate(amount_col, name) for name in baselines}
    )


def forward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the last non-null value up to and including the current row."""
    return last(value, ignorenulls=True).over(cumulative_frame(window))


def run_number(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return a run id that increments whenever the value differs from the previous row."""
    is_run_start = ~as_column(value).eqNullSafe(lag(value).over(window))
    return count_if(is_run_start).over(cumulative_frame(window))
