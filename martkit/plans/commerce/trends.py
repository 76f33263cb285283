"""Daily revenue trends per product, derived from ``sales.compute_daily_totals``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_r2, regr_slope, unix_date, when

from martkit.functions.numbers import MONEY_TOTAL, safe_divide
from martkit.operators.windows import (
    lag_days,
    exact_mean,
    round_mean_to_cents,
    ordered_window,
    trailing_days_frame,
    calendar_window,
    lag_rows,
    with_growth,
)

SERIES_COLUMNS = ("product_id", "metric_date", "gross_revenue")


def compute_selling_day_growth(daily_totals: DataFrame) -> DataFrame:
    """Compute revenue growth since the product's previous selling day, regardless of gaps."""
    window = ordered_window(["product_id"], "metric_date")
    previous_date = lag_rows("metric_date", window, 1).alias("previous_date")
    return with_growth(
        daily_totals.select(*SERIES_COLUMNS, previous_date),
        "gross_revenue",
        dod_growth=lag_rows("gross_revenue", window, 1),
    )


def compute_calendar_growth(daily_totals: DataFrame) -> DataFrame:
    """Compute growth against exactly 1, 7 and 365 days earlier, with no nearest-date fallback."""
    window = calendar_window(["product_id"], "metric_date")
    return with_growth(
        daily_totals.select(*SERIES_COLUMNS),
        "gross_revenue",
        dod_growth=lag_days("gross_revenue", window, 1),
        wow_growth=lag_days("gross_revenue", window, 7),
        yoy_growth=lag_days("gross_revenue", window, 365),
    )


def compute_calendar_moving_average(daily_totals: DataFrame) -> DataFrame:
    """Compute mean revenue over the trailing seven calendar days, ignoring days without sales."""
    window = trailing_days_frame(calendar_window(["product_id"], "metric_date"), 7)
    return daily_totals.withColumn("mean", exact_mean("gross_revenue", window)).select(
        *SERIES_COLUMNS,
        col("mean.rows").cast("int").alias("selling_days"),
        round_mean_to_cents("mean").cast(MONEY_TOTAL).alias("avg_7d_revenue"),
    )


def fit_linear_trend(daily_totals: DataFrame, min_selling_days: int) -> DataFrame:
    """Fit a least-squares revenue trend for each product with at least ``min_selling_days``."""
    epoch_day = unix_date("metric_date").cast("double")
    revenue = col("gross_revenue").cast("double")
    stats = daily_totals.groupBy("product_id").agg(
        count("*").alias("selling_days"),
        F.sum("gross_revenue").alias("revenue"),
        (F.min("gross_revenue") < F.max("gross_revenue")).alias("varies"),
        regr_slope(revenue, epoch_day).alias("slope"),
        regr_r2(revenue, epoch_day).alias("fit"),
    )
    has_variance = col("varies")
    return stats.filter(col("selling_days") >= min_selling_days).select(
        "product_id",
        "selling_days",
        safe_divide("revenue", "selling_days").alias("mean_revenue"),
        when(has_variance, col("slope")).otherwise(0.0).alias("slope_per_day"),
        when(has_variance, col("fit")).alias("r_squared"),
    )
