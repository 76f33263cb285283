"""Point-in-time join of order lines to the list price in effect at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from martkit.functions.numbers import MONEY_TOTAL
from martkit.operators.joins import join_dimension
from martkit.operators.stretches import with_forward_fill
from martkit.operators.summaries import union_by_name
from martkit.plans.commerce.sales import ShopTables

# Tie-break order for equal timestamps: archived changes, then feed changes, then orders.
ARCHIVED, FED, ORDERED = range(3)


def join_list_prices(
    shop: ShopTables, archive: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each order line with its list price, price source and discount.

    Expects validated changes. Changes and lines are unioned into one timeline per product and
    forward-filled in segments, which avoids join fan-out and spreads skewed products across tasks.
    A product missing from the archive is assumed to have had its stored price since before the
    feed began.
    """

    def to_price_events(updates: DataFrame, sort_priority: int) -> DataFrame:
        return updates.select(
            "product_id",
            col("changed_at").alias("moment"),
            lit(sort_priority).alias("turn"),
            col("update_id").alias("number"),
            col("price").alias("changed_to"),
        )

    lines = shop.items.join(shop.orders, "order_id", "left").select(
        "product_id",
        col("order_date").alias("moment"),
        lit(ORDERED).alias("turn"),
        col("order_item_id").alias("number"),
        "order_id",
        "quantity",
        col("price").alias("paid_price"),
    )
    timeline = union_by_name(
        [
            to_price_events(archive, ARCHIVED).distinct(),
            to_price_events(feed, FED).distinct(),
            lines,
        ]
    )
    filled = with_forward_fill(
        timeline, ["product_id"], ["moment", "turn", "number"], "changed_to"
    )
    unarchived_products = shop.products.join(
        archive.select("product_id").distinct(), "product_id", "left_anti"
    )
    joined = join_dimension(
        filled.filter(col("turn") == ORDERED),
        unarchived_products["product_id", "price"],
        ["product_id"],
    )
    list_price = coalesce("changed_to", when(isnotnull("moment"), col("price")))
    source = when(isnotnull("changed_to"), "history").when(
        list_price.isNotNull(), "product"
    )
    discount = col("quantity") * (list_price - col("paid_price"))
    return joined.select(
        col("number").alias("order_item_id"),
        "order_id",
        "product_id",
        col("moment").alias("order_date"),
        "quantity",
        "paid_price",
        list_price.alias("list_price"),
        source.otherwise("unknown").alias("price_source"),
        discount.cast(MONEY_TOTAL).alias("discount_amount"),
    )
