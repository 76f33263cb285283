"""Trading volume aggregation and spike detection. Both expect deduplicated bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
)

from martkit.functions.numbers import safe_divide
from martkit.plans.market.bars import ticker_window, valid_close

GRAINS = ("day", "week", "month", "year")


def aggregate_volume_by_period(bars: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Return bar count, total and peak volume per ticker, grain and period. Weeks start Monday."""
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {sorted(unknown)}")
    trade_date = col("trade_date")
    periods = (
        struct(
            lit(grain).alias("grain"),
            (trade_date if grain == "day" else trunc(trade_date, grain)).alias(
                "period_start"
            ),
        )
        for grain in dict.fromkeys(grains)
    )
    return (
        bars.select("ticker", "volume", inline(array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            count("*").alias("bars"),
            F.sum("volume").alias("volume"),
            F.max("volume").alias("peak_volume"),
        )
    )


def find_spikes(bars: DataFrame, lookback: int, factor: int) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the mean of the previous ``lookback`` bars.

    The comparison uses exact integer multiplication, so a volume at the threshold is not a spike.
    """
    volume = col("volume").cast("decimal(19,0)")
    lookback_window = ticker_window().rowsBetween(-lookback, -1)
    with_trailing_stats = bars.withColumns(
        {
            "bar_number": row_number().over(ticker_window()),
            "shares_before": F.sum(volume).over(lookback_window),
            "volumes_before": count("volume").over(lookback_window),
            "price_change": valid_close() / lag(valid_close()).over(ticker_window())
            - 1,
        }
    )
    trailing_sum = col("shares_before")
    trailing_mean = safe_divide(trailing_sum, "volumes_before")
    return with_trailing_stats.filter(
        (col("bar_number") > lookback)
        & (trailing_sum > 0)
        & (volume * col("volumes_before") > trailing_sum * factor)
    ).select(
        "ticker",
        "trade_date",
        "volume",
        trailing_mean.alias("usual_volume"),
        safe_divide("volume", trailing_mean).alias("volume_ratio"),
        "price_change",
    )
