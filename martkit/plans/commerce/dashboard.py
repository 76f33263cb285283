"""Reporting views of the mart for dashboard tools and category managers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, greatest, max_by, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.numbers import as_percent, sum_money
from martkit.operators.windows import ordered_window, lag_rows, with_growth
from martkit.plans.commerce.mart import WRITE_LOOKBACK

# Status flags and the return rate and days-of-inventory thresholds that trigger them.
HIGH_RETURNS = "High Returns"
OVERSTOCKED = "Overstocked"
LOW_STOCK = "Low Stock"
NORMAL = "Normal"
HIGH_RETURN_RATE = Decimal("0.1")
OVERSTOCKED_DAYS = 60
LOW_STOCK_DAYS = 7

# Lag offsets for weekly and yearly growth, in selling days rather than calendar days.
WEEK_ROWS = 7
YEAR_ROWS = 365


def status_flag(return_rate: ColumnOrName, inventory_days: ColumnOrName) -> Column:
    """Return the highest-priority flag for a mart row's stored values. Nulls trigger no alert."""
    return (
        when(as_column(return_rate) > HIGH_RETURN_RATE, HIGH_RETURNS)
        .when(as_column(inventory_days) > OVERSTOCKED_DAYS, OVERSTOCKED)
        .when(as_column(inventory_days) < LOW_STOCK_DAYS, LOW_STOCK)
        .otherwise(NORMAL)
    )


def with_labels(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's name and category without normalizing them."""
    return mart.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )


def build_dashboard(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich mart rows with labels, return percentage, status flag, and weekly and yearly growth.

    Labels are joined after the window to keep long product names out of the sort.
    """
    product_window = ordered_window(["product_id"], "metric_date")
    mart_with_growth = with_growth(
        mart,
        "gross_revenue",
        wow_growth=lag_rows("gross_revenue", product_window, WEEK_ROWS),
        yoy_growth=lag_rows("gross_revenue", product_window, YEAR_ROWS),
    )
    return with_labels(mart_with_growth, products).select(
        "product_id",
        "product_name",
        "category",
        "metric_date",
        "gross_revenue",
        "avg_7d_revenue",
        as_percent("return_rate").cast("decimal(5,2)").alias("return_pct"),
        "inventory_days",
        status_flag("return_rate", "inventory_days").alias("status_flag"),
        col("wow_growth").cast("decimal(18,6)"),
        col("yoy_growth").cast("decimal(18,6)"),
    )


def filter_last_week(dashboard: DataFrame, run_date: date) -> DataFrame:
    """Keep rows from seven days before the run date onward. Growth still uses earlier rows."""
    recent_rows = dashboard.filter(col("metric_date") >= run_date - WRITE_LOOKBACK)
    return recent_rows.drop("status_flag", "wow_growth")


def get_latest_rows(dashboard: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most recent dashboard rows, latest first."""
    return dashboard.orderBy(desc("metric_date"), "product_id").limit(limit)


def get_weekly_alerts(dashboard: DataFrame, run_date: date) -> DataFrame:
    """Summarize the products flagged on the run date or in the seven days before it."""
    recent_rows = dashboard.filter(
        col("metric_date").between(run_date - WRITE_LOOKBACK, run_date)
    )
    flag = col("status_flag")
    summary = recent_rows.groupBy("product_id", "product_name").agg(
        count("*").alias("selling_days"),
        sum_money("gross_revenue").alias("gross_revenue"),
        count_if(flag == HIGH_RETURNS).alias("high_return_days"),
        count_if(flag == OVERSTOCKED).alias("overstocked_days"),
        count_if(flag == LOW_STOCK).alias("low_stock_days"),
        max_by(flag, "metric_date").alias("latest_flag"),
        max_by("inventory_days", "metric_date").alias("latest_inventory_days"),
    )
    return summary.filter(
        greatest("high_return_days", "overstocked_days", "low_stock_days") > 0
    )
