"""Closing price indicators. All functions expect deduplicated bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, when, year

from martkit.operators.windows import (
    full_moving_average,
    full_moving_stddev,
    ordered_window,
    run_number,
    cumulative_frame,
)
from martkit.plans.market.bars import ticker_window, filter_priced_bars

# Window lengths of the short and long moving averages, in bars.
SMA_PERIODS = (20, 50)
TRADING_DAYS_PER_YEAR = 252
# Relative tolerance for treating averages as equal, to avoid false crossovers from rounding error.
EQUALITY_TOLERANCE = 1e-9


def with_moving_averages(
    bars: DataFrame, lengths: Sequence[int] = SMA_PERIODS
) -> DataFrame:
    """Add an ``sma<length>`` column per length, null without a full window of non-null closes."""
    return bars.withColumns(
        {
            f"sma{length}": full_moving_average("close_price", ticker_window(), length)
            for length in lengths
        }
    )


def find_crossovers(trend: DataFrame) -> DataFrame:
    """Find days when ``sma20`` crosses ``sma50``, skipping days with null or equal averages."""
    spread = col("sma20") - col("sma50")
    without_ties = trend.filter(F.abs(spread) > EQUALITY_TOLERANCE * F.abs("sma50"))
    return (
        without_ties.withColumn("direction", when(spread > 0, "up").otherwise("down"))
        .withColumn(
            "crosses", col("direction") != lag("direction").over(ticker_window())
        )
        .filter("crosses")
        .select("ticker", "trade_date", "direction", "close_price", "sma20", "sma50")
    )


def compute_volatility(bars: DataFrame, length: int) -> DataFrame:
    """Compute daily returns from valid closes, and their annualised rolling standard deviation."""
    daily_return = col("close_price") / lag("close_price").over(ticker_window()) - 1
    returns = filter_priced_bars(bars).select(
        "ticker", "trade_date", daily_return.alias("daily_return")
    )
    daily_volatility = full_moving_stddev("daily_return", ticker_window(), length)
    return returns.withColumn(
        "volatility", daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR)
    )


def find_trend_periods(bars: DataFrame) -> DataFrame:
    """Find maximal runs of rising, falling or flat closes. Adjacent runs share a boundary date."""
    close = col("close_price")
    previous_close = col("close_before")
    direction = (
        when(close > previous_close, "up")
        .when(close < previous_close, "down")
        .otherwise("flat")
    )
    moves = (
        filter_priced_bars(bars)
        .withColumns(
            {
                "close_before": lag("close_price").over(ticker_window()),
                "date_before": lag("trade_date").over(ticker_window()),
            }
        )
        .filter(previous_close.isNotNull())
        .withColumn("direction", direction)
        .withColumn("run", run_number("direction", ticker_window()))
    )
    runs = moves.groupBy("ticker", "run", "direction").agg(
        F.min("date_before").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        count("*").cast("int").alias("moves"),
        min_by(previous_close, "trade_date").alias("start_close"),
        max_by(close, "trade_date").alias("end_close"),
    )
    return runs.select(
        "ticker",
        "start_date",
        "end_date",
        "direction",
        "moves",
        "start_close",
        "end_close",
        (col("end_close") / col("start_close") - 1).alias("total_change"),
    )


def compute_yearly_performance(bars: DataFrame) -> DataFrame:
    """Compute price range, return and maximum intra-year drawdown per ticker and year."""
    close = col("close_price")
    running_peak = F.max(close).over(
        cumulative_frame(ordered_window(["ticker", "trade_year"], "trade_date"))
    )
    first_close = min_by(close, "trade_date")
    last_close = max_by(close, "trade_date")
    return (
        filter_priced_bars(bars)
        .withColumn("trade_year", year("trade_date"))
        .withColumn("drawdown", 1 - close / running_peak)
        .groupBy("ticker", "trade_year")
        .agg(
            count("*").alias("bars"),
            first_close.alias("first_close"),
            last_close.alias("last_close"),
            F.min(close).alias("low_close"),
            F.max(close).alias("high_close"),
            (last_close / first_close - 1).alias("year_return"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
