"""Read, deduplicate and clean raw price bars, producing one row per ticker and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from martkit.functions.numbers import finite_or_null
from martkit.operators.windows import forward_fill, ordered_window
from martkit.plans.market.schema import PRICE_BARS
from martkit.sources.readers import read_table


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return ordered_window(["ticker"], "trade_date")


def valid_close() -> Column:
    """Return a deduplicated bar's closing price if it is positive, otherwise null."""
    return when(col("close_price") > 0, col("close_price"))


def deduplicate_bars(raw: DataFrame) -> DataFrame:
    """Return one bar per ticker and day, with a closing price that is finite or null.

    Partial aggregation collapses duplicates before the shuffle, and the rows left per ticker are
    bounded by the number of trading days.
    """
    return raw.groupBy("ticker", "trade_date").agg(
        F.max(finite_or_null("close_price")).alias("close_price"),
        F.max("volume").alias("volume"),
    )


def read_bars(
    spark: SparkSession,
    folder: str,
    tickers: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read deduplicated bars for ``tickers`` in ``[start, end)``. None disables a filter."""
    raw = read_table(spark, folder, PRICE_BARS)
    if tickers is not None:
        raw = raw.filter(col("ticker").isin(list(tickers)))
    if start is not None:
        raw = raw.filter(col("trade_date") >= start)
    if end is not None:
        raw = raw.filter(col("trade_date") < end)
    return deduplicate_bars(raw)


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Filter deduplicated bars to those with a positive closing price."""
    return bars.filter(col("close_price") > 0)


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill missing or invalid closing prices per ticker, with no lookback limit."""
    trade_date = col("trade_date")
    filled = bars.withColumns(
        {
            "close_price": forward_fill(valid_close(), ticker_window()),
            "close_date": forward_fill(
                when(valid_close().isNotNull(), trade_date), ticker_window()
            ),
        }
    )
    return filled.withColumn(
        "is_filled", coalesce(col("close_date") < trade_date, lit(False))
    )
