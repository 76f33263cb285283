"""Entry points for share prices. Each reads the bars from ``data_dir``; ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.summaries import top_n_per_group
from martkit.plans.market import prices, volumes
from martkit.plans.market.bars import forward_fill_closes, read_bars
from martkit.plans.market.schema import CLEAN_BARS
from martkit.sources.folders import resolve_output_folder
from martkit.sources.tables import overwrite_table

# Default five-year date range for charts.
START, END = date(2020, 1, 1), date(2024, 12, 31)


def price_bars_preview(
    spark: SparkSession,
    data_dir: str,
    start: date = START,
    end: date = END,
    count: int = 5,
) -> DataFrame:
    """Return each ticker's first ``count`` bars in the date range, to spot-check a download."""
    bars = read_bars(spark, data_dir, start=start, end=end)
    first_bars = top_n_per_group(bars, ["ticker"], ["trade_date"], count, "bar_number")
    return first_bars.select(
        "ticker", "bar_number", "trade_date", "close_price", "volume"
    )


def price_bars_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one bar per ticker and day, with missing closes forward-filled."""
    folder = resolve_output_folder(spark, output_dir)
    return overwrite_table(
        spark, folder, CLEAN_BARS, forward_fill_closes(read_bars(spark, data_dir))
    )


def price_trend(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: date = START,
    end: date = END,
    lengths: Sequence[int] = prices.SMA_PERIODS,
) -> DataFrame:
    """Return closing price, volume and moving averages for all or selected tickers.

    The averages default to 20 and 50 bars. The date filter is applied first, so their warm-up
    period falls within the range.
    """
    return prices.with_moving_averages(
        read_bars(spark, data_dir, tickers, start, end), lengths
    )


def sma_crossovers(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Find the days on which a ticker's 20-bar average crosses its 50-bar average."""
    return prices.find_crossovers(price_trend(spark, data_dir, tickers, start, end))


def price_volatility(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Compute daily returns and annualised historical volatility for every ticker."""
    return prices.compute_volatility(read_bars(spark, data_dir), length)


def trend_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of consecutive rising, falling or flat closes."""
    return prices.find_trend_periods(read_bars(spark, data_dir))


def yearly_price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, price range and maximum drawdown per ticker and year."""
    return prices.compute_yearly_performance(read_bars(spark, data_dir))


def volume_series(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = ("week", "month", "year"),
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Aggregate trading volume per ticker by day, week, month or year, as input for charts."""
    return volumes.aggregate_volume_by_period(
        read_bars(spark, data_dir, start=start, end=end), grains
    )


def volume_spikes(
    spark: SparkSession, data_dir: str, length: int = 20, factor: int = 3
) -> DataFrame:
    """Find days with unusually high trading volume, along with each day's price change."""
    return volumes.find_spikes(read_bars(spark, data_dir), length, factor)
