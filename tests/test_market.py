"""Tests for the stock price jobs, using hand-calculated expected values."""

from datetime import date, timedelta
from math import nan

import pytest

from martkit.plans.market import jobs
from martkit.plans.market.schema import PRICE_BARS
from tests.support import add_parquet_file, collect_sorted_rows, collect_rows

MONDAY = date(2024, 1, 1)


def write_price_bars(folder, close_prices, volumes=None, ticker="T"):
    bars = enumerate(zip(close_prices, volumes or [100] * len(close_prices)))
    return add_parquet_file(
        folder, PRICE_BARS, [(ticker, MONDAY + timedelta(n), *bar) for n, bar in bars]
    )


def test_moving_averages_warm_up_after_ticker_and_date_filters(spark, tmp_path):
    write_price_bars(tmp_path, [1.0] * 30, ticker="t")
    data_dir = write_price_bars(tmp_path, [float(day) for day in range(1, 31)])
    trend_df = jobs.price_trend(
        spark, data_dir, ["T"], date(2024, 1, 3), date(2024, 1, 24)
    )
    assert trend_df.count() == 21
    sma_rows = collect_sorted_rows(
        trend_df.dropna(subset=["sma20"]), "trade_date", "sma20", "sma50"
    )
    assert sma_rows == [("2024-01-22", 12.5, None), ("2024-01-23", 13.5, None)]
    assert jobs.price_trend(spark, data_dir, []).isEmpty()


def test_missing_close_prices_are_forward_filled_only(spark, tmp_path):
    clean_df = jobs.price_bars_clean_load(
        spark, write_price_bars(tmp_path, [nan, 5.0, 0.0, None])
    )
    assert collect_rows(
        clean_df.orderBy("trade_date"), "close_price", "close_date", "is_filled"
    ) == [
        (None, None, False),
        (5.0, "2024-01-02", False),
        (5.0, "2024-01-02", True),
        (5.0, "2024-01-02", True),
    ]


def test_trend_periods_are_contiguous_and_drawdown_is_measured_from_peak(
    spark, tmp_path
):
    data_dir = write_price_bars(tmp_path, [2.0, 4.0, nan, 8.0, 8.0, 2.0, 3.0])
    periods_df = jobs.trend_periods(spark, data_dir)
    assert collect_sorted_rows(
        periods_df, "start_date", "direction", "moves", "total_change"
    ) == [
        ("2024-01-01", "up", 2, 3.0),
        ("2024-01-04", "flat", 1, 0.0),
        ("2024-01-05", "down", 1, -0.75),
        ("2024-01-06", "up", 1, 0.5),
    ]
    yearly_df = jobs.yearly_price_performance(spark, data_dir)
    assert collect_rows(yearly_df, "bars", "year_return", "max_drawdown") == [
        (6, 0.5, 0.75)
    ]


def test_constant_price_has_zero_volatility_and_no_crossovers(spark, tmp_path):
    data_dir = write_price_bars(tmp_path, [0.1] * 80)
    volatility = collect_sorted_rows(
        jobs.price_volatility(spark, data_dir), "volatility"
    )
    assert volatility == [(None,)] * 20 + [(0.0,)] * 60
    assert jobs.sma_crossovers(spark, data_dir).isEmpty()


def test_volume_spike_must_exceed_three_times_baseline(spark, tmp_path):
    baseline = 2**61
    write_price_bars(
        tmp_path, [1.0] * 21, [baseline] * 20 + [3 * baseline], ticker="level"
    )
    data_dir = write_price_bars(
        tmp_path, [1.0] * 21, [baseline] * 20 + [3 * baseline + 1], ticker="above"
    )
    assert collect_rows(jobs.volume_spikes(spark, data_dir), "ticker") == [("above",)]


def test_volume_series_supports_daily_granularity(spark, tmp_path):
    data_dir = write_price_bars(tmp_path, [1.0, 1.0], [7, None])
    daily_df = jobs.volume_series(spark, data_dir, ["day"])
    assert collect_sorted_rows(daily_df, "period_start", "volume") == [
        ("2024-01-01", 7),
        ("2024-01-02", None),
    ]
    with pytest.raises(ValueError, match="decade"):
        jobs.volume_series(spark, data_dir, ["decade"])


def test_preview_returns_five_distinct_bars_including_missing_close_prices(
    spark, tmp_path
):
    for _ in range(2):
        data_dir = write_price_bars(tmp_path, [1.0, nan, None, 0.0, 5.0, 6.0])
    preview_rows = collect_sorted_rows(
        jobs.price_bars_preview(spark, data_dir), "bar_number", "close_price"
    )
    assert preview_rows == [(1, 1.0), (2, None), (3, None), (4, 0.0), (5, 5.0)]
