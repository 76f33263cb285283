"""Sales dashboard metrics. All of them include duplicate transactions and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lag, lit, struct, zeroifnull

from martkit.functions.dates import start_of_month, year_month
from martkit.functions.numbers import sum_money, safe_divide, rounded_ratio
from martkit.functions.text import folded_label
from martkit.operators.summaries import (
    top_n_per_group,
    with_placeholder_row,
    with_share,
)
from martkit.operators.windows import ordered_window

KPI_DIMENSIONS = ("product_category", "payment_method")


def _region() -> Column:
    return folded_label("region").alias("region")


def _measures() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.sum("units_sold").alias("units"),
        sum_money("total_revenue").alias("revenue"),
    ]


def compute_regional_totals(sales: DataFrame) -> DataFrame:
    """Compute transactions, units, revenue and share of total revenue per region."""
    return with_share(
        sales.groupBy(_region()).agg(*_measures()), "revenue", "revenue_share"
    )


def compute_regional_daily_sales(sales: DataFrame) -> DataFrame:
    """Compute transactions, units and revenue per region and day, excluding null sale dates."""
    return (
        sales.dropna(subset=["sale_date"])
        .groupBy(_region(), "sale_date")
        .agg(*_measures())
    )


def compute_regional_monthly_sales(sales: DataFrame) -> DataFrame:
    """Compute each region's monthly revenue and growth over its previous month with sales."""
    monthly_totals = (
        sales.dropna(subset=["sale_date"])
        .groupBy(_region(), start_of_month("sale_date").alias("month"))
        .agg(*_measures())
    )
    previous_revenue = lag("revenue").over(ordered_window(["region"], "month"))
    return monthly_totals.select(
        "region",
        year_month("month").alias("yr_mo"),
        "transactions",
        "revenue",
        (safe_divide("revenue", previous_revenue) - 1).alias("growth"),
    )


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Compute totals and average transaction value overall, per category and per payment method.

    All three levels are rolled up from one small pre-aggregation by category and payment method.
    """
    subtotals = sales.groupBy(
        *(folded_label(name).alias(name) for name in KPI_DIMENSIONS)
    ).agg(*_measures(), F.count("total_revenue").alias("priced"))
    labels = {
        "all": lit(None).cast("string"),
        **{name: col(name) for name in KPI_DIMENSIONS},
    }
    groupings = [
        struct(lit(name).alias("dimension"), label.alias("label"))
        for name, label in labels.items()
    ]
    avg_value = rounded_ratio(F.sum("revenue"), F.sum("priced"), 2)
    return (
        with_placeholder_row(
            subtotals.select("*", inline(array(*groupings))), dimension="all"
        )
        .groupBy("dimension", "label")
        .agg(
            zeroifnull(F.sum("transactions")).alias("transactions"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            avg_value.cast("decimal(12,2)").alias("avg_transaction_value"),
        )
    )


def get_regional_bestsellers(sales: DataFrame, count: int) -> DataFrame:
    """Return each region's top ``count`` products by revenue, grouped by exact product name."""
    valid_sales = sales.dropna(subset=["product_name", "total_revenue"])
    totals = valid_sales.groupBy(_region(), "product_name").agg(*_measures())
    ranked = top_n_per_group(
        totals, ["region"], [desc("revenue"), "product_name"], count, "place"
    )
    return ranked.select("region", "place", "product_name", "transactions", "revenue")
