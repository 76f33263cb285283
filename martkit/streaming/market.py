"""Streaming job that updates each ticker's latest close and moving averages from price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from martkit.operators.summaries import top_n_per_group
from martkit.plans.market.bars import deduplicate_bars
from martkit.plans.market.prices import SMA_PERIODS
from martkit.plans.market.schema import PRICE_BARS
from martkit.sources.readers import read_table_stream
from martkit.sources.spec import Field, TableSpec, by_hash
from martkit.sources.tables import Table
from martkit.streaming.intake import ingest_stream

# Bars retained per ticker. Older bars fall outside the longest SMA window and are never needed.
BARS_KEPT = max(SMA_PERIODS)

LATEST_TREND = TableSpec(
    name="latest_price_trend",
    comment="Each ticker's latest bar and moving averages",
    fields=(
        *PRICE_BARS.fields,
        *(
            Field(f"sma{period}", "double", f"The mean of {period} closes")
            for period in SMA_PERIODS
        ),
        Field(
            "recent_bars",
            "array<struct<trade_date:date,close_price:double,volume:bigint>>",
            "The bars behind the averages, latest first",
        ),
    ),
    key=("ticker",),
    partitioning=by_hash("ticker"),
)


def stream_price_trend(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Maintain one row per ticker with its latest bar and its 20- and 50-bar moving averages."""
    trend = Table(spark, output_dir, LATEST_TREND)
    ingest_stream(
        read_table_stream(spark, data_dir, PRICE_BARS),
        trend,
        lambda batch: trend.merge(_collect_recent_bars(batch.rows), _merge_bars),
    )
    return trend.read().drop("recent_bars")


def _collect_recent_bars(raw_bars: DataFrame) -> DataFrame:
    newest_first = [desc("trade_date")]
    latest_bars = top_n_per_group(
        deduplicate_bars(raw_bars), ["ticker"], newest_first, BARS_KEPT, "age"
    )
    bar = struct("trade_date", "close_price", "volume")
    return latest_bars.groupBy("ticker").agg(collect_list(bar).alias("new_bars"))


def _merge_bars(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge stored and new bars with a set union, so duplicate bars have no effect."""
    all_bars = array_union(
        *(coalesce(column, array()) for column in ("recent_bars", "new_bars"))
    )
    recent_bars = F.slice(sort_array(all_bars, asc=False), 1, BARS_KEPT)
    merged = stored.join(arrivals, "ticker", "full").select(
        "ticker", recent_bars.alias("recent_bars")
    )
    latest_bar = col("recent_bars")[0]
    return merged.withColumns(
        {
            **{
                name: latest_bar[name]
                for name in ("trade_date", "close_price", "volume")
            },
            **{f"sma{period}": _mean_close(period) for period in SMA_PERIODS},
        }
    )


def _mean_close(period: int) -> Column:
    """Average the latest ``period`` closes; null if there are too few bars or any close is null."""
    closes = F.slice(col("recent_bars.close_price"), 1, period)
    total = aggregate(closes, lit(0.0), lambda acc, close: acc + close)
    return when(size(closes) == period, total / period)
