"""Reports on products, categories, orders and returns over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    shiftright,
    when,
    zeroifnull,
)

from martkit.functions.dates import shift_time, start_of_month, year_month
from martkit.functions.numbers import MONEY_TOTAL, sum_money, safe_divide
from martkit.functions.text import folded_label
from martkit.operators.sketches import distinct_sketch, estimate_distinct
from martkit.operators.summaries import with_placeholder_row, with_share
from martkit.plans.commerce.sales import (
    ShopTables,
    filter_valid_lines,
    line_value,
    get_sale_lines,
    sales_measures,
    with_category,
)


def _compute_product_totals(shop: ShopTables) -> DataFrame:
    by_product = get_sale_lines(shop.orders, shop.items).groupBy("product_id")
    return by_product.agg(
        *sales_measures(), F.max("metric_date").alias("last_sale_date")
    )


def _get_category_lines(shop: ShopTables) -> DataFrame:
    lines = with_category(get_sale_lines(shop.orders, shop.items), shop.products)
    return lines.withColumn("month", start_of_month("metric_date"))


def compute_turnover(shop: ShopTables) -> DataFrame:
    """Divide each product's units sold by its current inventory (no stock history exists)."""
    units_sold = zeroifnull("total_units")
    stock = col("current_inventory")
    return shop.products.join(
        _compute_product_totals(shop), "product_id", "left"
    ).select(
        "product_id",
        "current_inventory",
        units_sold.alias("units_sold"),
        "last_sale_date",
        when(stock > 0, safe_divide(units_sold, stock)).alias("turnover"),
    )


def compute_margins(shop: ShopTables) -> DataFrame:
    """Compute revenue minus cost of goods sold for each product with sales."""
    total_cost = (col("total_units") * col("cost")).cast(MONEY_TOTAL)
    margin = (col("gross_revenue") - total_cost).cast(MONEY_TOTAL)
    return shop.products.join(_compute_product_totals(shop), "product_id").select(
        "product_id",
        col("total_units").alias("units_sold"),
        "gross_revenue",
        total_cost.alias("total_cost"),
        margin.alias("margin"),
        safe_divide(margin, "gross_revenue").alias("margin_share"),
    )


def summarize_return_reasons(shop: ShopTables) -> DataFrame:
    """Aggregate returns by category and reason, with the share of the category's returned units."""
    returns = _get_category_lines(shop).filter("returned")
    totals = returns.groupBy(
        "category", folded_label("return_reason").alias("return_reason")
    ).agg(
        count("*").alias("returned_lines"),
        F.sum("quantity").alias("returned_units"),
        sum_money(line_value()).alias("returned_revenue"),
    )
    return with_share(totals, "returned_units", "unit_share", within=["category"])


def build_category_rollup(shop: ShopTables) -> DataFrame:
    """Roll up revenue, distinct orders and return rate by category-month, category and overall.

    An order belongs to one month but can span categories, so distinct counts are only needed per
    category-month and for the grand total. Category subtotals sum the monthly counts.

    Distinct counts are exact and use one bitmap per block of 64 order ids. Lines are rebalanced by
    block first. This bounds each task's input regardless of id distribution, and avoids holding
    aggregation state in memory alongside a join's sorted rows.
    """
    bit_position = col("order_id").bitwiseAND(63).cast("int")
    order_bit = call_function("shiftleft", lit(1).cast("bigint"), col("position"))
    block_totals = (
        _get_category_lines(shop)
        .withColumns({"block": shiftright("order_id", 6), "position": bit_position})
        .select(
            "block", "position", "category", "month", "quantity", "price", "returned"
        )
        .hint("rebalance", "block")
        .groupingSets(
            [["block", "category", "month"], ["block"]], "block", "category", "month"
        )
        .agg(*sales_measures(), bit_count(bit_or(order_bit)).alias("orders"))
    )
    measures = ("gross_revenue", "total_units", "returned_units", "orders")
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    totals = block_totals.groupBy("category", "month").agg(*sum_exprs)
    month_and_subtotal = array_distinct(array(year_month("month"), lit(None)))
    grain = (
        when(col("category").isNull(), "total")
        .when(col("yr_mo").isNull(), "category")
        .otherwise("month")
    )
    return (
        with_placeholder_row(totals.withColumn("yr_mo", explode(month_and_subtotal)))
        .groupBy(grain.alias("grain"), "category", "yr_mo")
        .agg(
            sum_money("gross_revenue").alias("gross_revenue"),
            zeroifnull(F.sum("orders")).alias("order_count"),
            safe_divide(F.sum("returned_units"), F.sum("total_units")).alias(
                "return_rate"
            ),
        )
    )


def estimate_buyers_by_category(shop: ShopTables) -> DataFrame:
    """Estimate distinct customers per category and month, with category subtotals under ``all``.

    Subtotals merge the monthly sketches, so the lines are scanned only once.
    """
    monthly = (
        _get_category_lines(shop)
        .groupBy("category", "month")
        .agg(count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers"))
    )
    rollup = monthly.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        F.sum("lines").alias("line_count"),
        estimate_distinct("buyers").alias("approx_buyers"),
    )
    period = coalesce(year_month("month"), lit("all")).alias("yr_mo")
    return rollup.select("category", period, "line_count", "approx_buyers")


def summarize_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, customers, goods value and shipping by month, status and payment method.

    Lines are pre-aggregated per order to avoid double-counting shipping and skewing the join.
    """
    goods = (
        filter_valid_lines(items)
        .groupBy("order_id")
        .agg(sum_money(line_value()).alias("goods"))
    )
    grouped = orders.join(goods, "order_id", "left").groupBy(
        start_of_month("order_date").alias("yr_mo"),
        lower("status").alias("status"),
        lower("payment_method").alias("payment_method"),
    )
    totals = grouped.agg(
        count("*").alias("order_count"),
        count_if(col("goods").isNull()).alias("empty_orders"),
        count_distinct("customer_id").alias("customers"),
        sum_money(zeroifnull("goods")).alias("goods_value"),
        sum_money(zeroifnull("shipping_cost")).alias("shipping_total"),
    )
    return totals.withColumn("yr_mo", year_month("yr_mo"))


def summarize_arrival_delays(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count sale lines per order month, in total and within each ingestion latency threshold."""
    deadlines = {
        "within_15_minutes": shift_time("order_date", minutes=15),
        "within_6_hours": shift_time("order_date", hours=6),
        "within_1_day": shift_time("order_date", days=1),
        "within_7_days": shift_time("order_date", days=7),
    }
    on_time_counts = (
        count_if(col("loaded_at") <= deadline).alias(name)
        for name, deadline in deadlines.items()
    )
    by_month = get_sale_lines(orders, items).groupBy(
        start_of_month("metric_date").alias("yr_mo")
    )
    return by_month.agg(count("*").alias("lines"), *on_time_counts).withColumn(
        "yr_mo", year_month("yr_mo")
    )
