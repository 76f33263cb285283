"""Transformations that build the daily product mart, for the full history or for daily runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    rank,
    row_number,
    sequence,
    to_date,
    when,
)

from martkit.functions.dates import start_of_day
from martkit.functions.numbers import (
    MONEY_TOTAL,
    cast_or_fail,
    clamp,
    sum_money,
    rounded_ratio,
)
from martkit.operators.joins import hide_partitioning
from martkit.operators.summaries import union_by_name
from martkit.operators.windows import (
    days_of_cover,
    exact_mean,
    round_mean_to_cents,
    ordered_window,
    trailing_rows_frame,
)
from martkit.plans.commerce.sales import (
    ShopTables,
    filter_valid_lines,
    compute_daily_totals,
    get_sale_lines,
    sales_measures,
)
from martkit.plans.commerce.schema import MART, MART_LINES, MART_MEASURES, STORED_MART

# The moving average spans seven selling days. A daily run reads 8 days back and writes 7 days back.
MOVING_AVERAGE_ROWS = 7
READ_LOOKBACK = timedelta(days=8)
WRITE_LOOKBACK = timedelta(days=7)
ONE_DAY = timedelta(days=1)

# Largest value the mart column can hold. Higher values are capped and still count as "Overstocked".
MAX_INVENTORY_DAYS = Decimal("9999.9")


def moving_average_window(*within: str) -> WindowSpec:
    """Return a per-product window over the current row and up to six preceding selling days."""
    return trailing_rows_frame(
        ordered_window(["product_id", *within], "metric_date"), MOVING_AVERAGE_ROWS
    )


def with_metrics(
    daily_totals: DataFrame, products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the mart's measures to daily totals, dropping rows with no matching product.

    Inventory days are the inventory value at list price divided by the unrounded mean revenue.
    ``within`` lists extra window partition columns. The join and the window share one shuffle.
    """
    list_price = when(col("price") > 0, col("price"))
    stock_values = products.select(
        "product_id", (col("current_inventory") * list_price).alias("stock_value")
    )
    metrics_df = (
        daily_totals.join(stock_values, "product_id")
        .withColumn("gross_revenue", cast_or_fail("gross_revenue", "decimal(12,2)"))
        .withColumn(
            "mean_revenue", exact_mean("gross_revenue", moving_average_window(*within))
        )
        .withColumns(
            {
                "avg_7d_revenue": round_mean_to_cents("mean_revenue"),
                "return_rate": rounded_ratio("returned_units", "total_units", 4),
                "inventory_days": days_of_cover("stock_value", "mean_revenue"),
            }
        )
    )
    return metrics_df.withColumn(
        "inventory_days", clamp("inventory_days", MAX_INVENTORY_DAYS)
    )


def build_mart_rows(shop: ShopTables) -> DataFrame:
    """Build mart rows from all orders in ``shop``. A revenue overflow fails the job."""
    return STORED_MART.conform(
        with_metrics(compute_daily_totals(shop.orders, shop.items), shop.products)
    )


def build_full_mart(shop: ShopTables) -> DataFrame:
    """Return the output of ``build_mart_rows`` with only the columns used downstream."""
    return build_mart_rows(shop).select(*MART.columns)


def _total_aggregates() -> list[Column]:
    return [
        sum_money("gross_revenue").alias("gross_revenue"),
        F.sum("total_units").alias("total_units"),
        F.sum("returned_units").alias("returned_units"),
    ]


def apply_incremental_totals(
    stored_df: DataFrame, incremental_totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Add incremental daily totals to their products' stored rows and return the affected rows.

    Both inputs have one row per product and day, so the sums, the product join and the windows share
    one shuffle by product. The sums also use windows, because a ``groupBy`` would hold all of a
    task's rows in hash tables in addition to the sort.
    """
    combined_df = union_by_name(
        [stored_df, incremental_totals.withColumn("is_added", lit(True))]
    ).repartition("product_id")
    product_window = ordered_window(["product_id"], "metric_date")
    same_day_window = product_window.rangeBetween(Window.currentRow, Window.currentRow)
    sum_columns = ("gross_revenue", "total_units", "returned_units")
    daily_totals = combined_df.select(
        *MART.key,
        *(F.sum(name).over(same_day_window).alias(name) for name in sum_columns),
        *(
            F.max(name).over(same_day_window).alias(name)
            for name in ("last_run_date", "is_added")
        ),
        (row_number().over(product_window) == rank().over(product_window)).alias(
            "is_first_of_day"
        ),
    ).filter("is_first_of_day")
    is_affected = F.max("is_added").over(moving_average_window())
    metrics_df = with_metrics(daily_totals, products).withColumn(
        "is_affected", is_affected
    )
    return STORED_MART.conform(metrics_df.filter("is_affected"))


def get_lines_with_first_run(
    shop: ShopTables, first_run: date, last_run: date
) -> DataFrame:
    """Return sale lines loaded by ``last_run``, with the first run date each is visible to."""
    visible_shop = shop.loaded_before(last_run + ONE_DAY)
    seen_from = greatest(to_date("loaded_at"), lit(first_run)).alias("seen_from")
    return get_sale_lines(visible_shop.orders, visible_shop.items).select(
        *MART_LINES.columns, seen_from
    )


def last_writing_run_date(last_run: date) -> Column:
    """Return the latest run date, up to ``last_run``, that writes a row's ``metric_date``."""
    return least(date_add("metric_date", WRITE_LOOKBACK.days), lit(last_run))


def replay_runs(
    lines: DataFrame, products: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Compute the rows that a short range of daily runs would write if run in date order.

    ``lines`` comes from ``get_lines_with_first_run``. Each run uses the lines that had arrived by its
    date. The runs are computed together; if several write the same row, the latest takes precedence.
    """
    run_date = col("last_run_date")
    metric_date = col("metric_date")
    run_dates = sequence(lit(first_run), lit(last_run))
    totals_by_arrival = lines.groupBy(*MART.key, "seen_from").agg(*sales_measures())
    visible_totals = totals_by_arrival.withColumn(
        "last_run_date", explode(run_dates)
    ).filter(
        (col("seen_from") <= run_date)
        & (metric_date >= date_sub(run_date, READ_LOOKBACK.days))
    )
    daily_totals = visible_totals.groupBy(
        "product_id", "last_run_date", "metric_date"
    ).agg(*_total_aggregates())
    # A line visible to one run is also visible to every later run whose lookback covers its date.
    metrics_df = with_metrics(daily_totals, products, within=["last_run_date"])
    return STORED_MART.conform(
        metrics_df.filter(run_date == last_writing_run_date(last_run))
    )


def compute_performance_by_units(shop: ShopTables, run_date: date) -> DataFrame:
    """Compute last week's metrics across all order statuses, with unit-based inventory days."""
    recent_shop = shop.ordered(since=run_date - WRITE_LOOKBACK)
    lines = hide_partitioning(
        filter_valid_lines(recent_shop.items).join(recent_shop.orders, "order_id"),
        ["order_id"],
    )
    daily_totals = lines.groupBy(
        "product_id", start_of_day("order_date").alias("metric_date")
    ).agg(*sales_measures(), count_distinct("order_id").alias("order_count"))
    window = moving_average_window()
    averages_df = daily_totals.join(shop.products, "product_id").withColumns(
        {
            "revenue": exact_mean("gross_revenue", window),
            "units": exact_mean("total_units", window),
        }
    )
    return averages_df.select(
        "product_id",
        "metric_date",
        "gross_revenue",
        "order_count",
        "returned_units",
        round_mean_to_cents("revenue").cast(MONEY_TOTAL).alias("avg_7d_revenue"),
        days_of_cover("current_inventory", "units")
        .cast("decimal(12,1)")
        .alias("inventory_days"),
    )


def find_drifted_rows(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return rebuilt mart rows that are missing from the stored mart or have different values."""
    measures = [field.name for field in MART_MEASURES]

    def prefix_measures(mart_df: DataFrame, prefix: str) -> DataFrame:
        return mart_df.select(
            *MART.key, *(col(name).alias(f"{prefix}_{name}") for name in measures)
        )

    def differs(name: str) -> Column:
        return ~col(f"stored_{name}").eqNullSafe(col(f"rebuilt_{name}"))

    finding = (
        when(col("stored_gross_revenue").isNull(), "missing")
        .when(differs("gross_revenue") | differs("return_rate"), "stale")
        .when(differs("avg_7d_revenue") | differs("inventory_days"), "average_differs")
    )
    joined_df = prefix_measures(rebuilt_df, "rebuilt").join(
        prefix_measures(stored_df, "stored"), list(MART.key), "left"
    )
    return joined_df.select(
        *MART.key,
        finding.alias("finding"),
        col("stored_gross_revenue").alias("stored_revenue"),
        col("rebuilt_gross_revenue").alias("rebuilt_revenue"),
        col("stored_avg_7d_revenue").alias("stored_average"),
        col("rebuilt_avg_7d_revenue").alias("rebuilt_average"),
    ).filter(col("finding").isNotNull())
