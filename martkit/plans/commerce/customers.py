"""Customer cohort retention and market basket analysis."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    lit,
    months_between,
    when,
)

from martkit.functions.dates import start_of_month, year_month
from martkit.functions.numbers import sum_money, safe_divide
from martkit.operators.joins import join_dimension
from martkit.operators.reuse import materialize
from martkit.plans.commerce.sales import (
    filter_completed_orders,
    filter_valid_lines,
    line_value,
    get_sale_lines,
)

# Number of largest baskets tracked in a bitmask instead of self-joined; see ``_count_pairs``.
MAX_LARGE_BASKETS = 8


def compute_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and revenue by first-purchase month and months elapsed.

    Lines are aggregated per order, then per customer and month, before any window is applied. This
    limits skew: a guest account with millions of orders is reduced to one row per month.
    """
    order_values = (
        filter_valid_lines(items)
        .groupBy("order_id")
        .agg(sum_money(line_value()).alias("value"))
    )
    customer_months = (
        filter_completed_orders(orders)
        .join(order_values, "order_id")
        .groupBy("customer_id", start_of_month("order_date").alias("month"))
        .agg(count("*").alias("orders"), sum_money("value").alias("value"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_months = customer_months.groupBy("cohort", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        sum_money("value").alias("gross_revenue"),
    )
    # All of a cohort's customers are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_months.withColumn("cohort_size", cohort_size).select(
        year_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        "order_count",
        "gross_revenue",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def find_frequent_product_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return product pairs found in two or more completed orders, with confidence and lift."""
    baskets = materialize(
        get_sale_lines(orders, items).select("order_id", "product_id").distinct()
    )
    basket_sizes = materialize(baskets.groupBy("order_id").count())
    large_order_ids = [
        row.order_id
        for row in basket_sizes.orderBy(desc("count"), "order_id").take(
            MAX_LARGE_BASKETS
        )
    ]
    basket_bit = sum(
        (
            when(col("order_id") == order_id, 1 << i).otherwise(0)
            for i, order_id in enumerate(large_order_ids)
        ),
        lit(0),
    )
    product_counts = baskets.groupBy("product_id").agg(
        count("*").alias("orders"), bit_or(basket_bit).alias("large")
    )
    frequent_products = materialize(product_counts.filter("orders >= 2"))
    pairs = _count_pairs(
        join_dimension(
            baskets.filter(basket_bit == 0), frequent_products, ["product_id"], "inner"
        ),
        frequent_products,
    )
    confidence_a_to_b = safe_divide("pair_orders", "orders_a")
    confidence_b_to_a = safe_divide("pair_orders", "orders_b")
    lift = confidence_a_to_b * safe_divide(
        basket_sizes.agg(count("*")).scalar(), "orders_b"
    )
    return pairs.filter("pair_orders >= 2").withColumns(
        {
            "confidence_a_to_b": confidence_a_to_b,
            "confidence_b_to_a": confidence_b_to_a,
            "lift": lift,
        }
    )


def _count_pairs(small_basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact co-occurrence counts for all product pairs that could share two baskets.

    Self-joining an order that contains the whole catalogue would generate every possible pair, yet
    one order alone cannot make a pair frequent. Each of the largest baskets is therefore encoded as
    one bit in its products' ``large`` bitmask. A pair is a candidate if it appears in a small
    basket or in the intersection of two large ones.
    """
    overlap_masks = lit(
        [1 << i | 1 << j for i, j in combinations(range(MAX_LARGE_BASKETS), 2)]
    )
    matching_masks = F.filter(
        overlap_masks, lambda mask: mask.bitwiseAND(col("large")) == mask
    )
    overlap_items = products.withColumn("order_id", explode(matching_masks))
    candidate_items = materialize(
        small_basket_items.withColumn("weight", lit(1)).unionByName(
            overlap_items.withColumn("weight", lit(0))
        )
    )

    def build_join_side(suffix: str) -> DataFrame:
        column_mapping = {
            "product_id": f"product_{suffix}",
            "orders": f"orders_{suffix}",
            "large": f"large_{suffix}",
        }
        return candidate_items.withColumnsRenamed(column_mapping)

    large_basket_count = F.max(bit_count(col("large_a").bitwiseAND(col("large_b"))))
    return (
        build_join_side("a")
        .join(build_join_side("b"), ["order_id", "weight"])
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(
            (F.sum("weight") + large_basket_count).alias("pair_orders"),
            F.max("orders_a").alias("orders_a"),
            F.max("orders_b").alias("orders_b"),
        )
    )
