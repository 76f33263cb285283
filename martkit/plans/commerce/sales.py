"""Sales definitions and the daily totals that most downstream metrics build on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, to_date

from martkit.functions.numbers import sum_money, sum_where
from martkit.functions.text import isin_ignore_case
from martkit.operators.joins import filter_to_key_range
from martkit.plans.commerce.schema import ORDER_ITEMS, ORDERS, PRODUCTS, STORED_ITEMS
from martkit.sources.readers import (
    read_partitioned,
    read_table,
    get_partition_column,
    filter_date_range,
)


class ShopTables:
    """The three tables of the star schema."""

    def __init__(self, orders: DataFrame, items: DataFrame, products: DataFrame):
        self._orders = orders
        self._items = items
        self.products = products

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ShopTables:
        """Read the tables from a folder of raw data or from a built warehouse."""
        if get_partition_column(spark, folder, STORED_ITEMS):
            items = read_partitioned(spark, folder, STORED_ITEMS)
        else:
            items = read_table(spark, folder, ORDER_ITEMS)
        return cls(
            read_partitioned(spark, folder, ORDERS),
            items,
            read_table(spark, folder, PRODUCTS),
        )

    @property
    def orders(self) -> DataFrame:
        """The orders, without the warehouse partition column."""
        return self._orders.drop(ORDERS.partitioning.column)

    @property
    def items(self) -> DataFrame:
        """The order lines, without the warehouse partition and metadata columns."""
        metadata_columns = set(STORED_ITEMS.columns) - set(ORDER_ITEMS.columns)
        return self._items.drop(STORED_ITEMS.partitioning.column, *metadata_columns)

    def ordered(
        self, since: date | None = None, before: date | None = None
    ) -> ShopTables:
        """Filter to orders placed in a date range. Some lines of other orders may remain.

        Warehouse reads are pruned to the matching monthly partitions. Raw lines have no order
        date, so they are filtered by order id range instead.
        """
        orders = filter_date_range(self._orders, "order_date", since, before)
        if "order_day" in self._items.columns:
            return ShopTables(
                orders,
                filter_date_range(self._items, "order_day", since, before),
                self.products,
            )
        return ShopTables(
            orders, filter_to_key_range(self._items, orders, "order_id"), self.products
        )

    def loaded_before(self, cutoff_date: date) -> ShopTables:
        """Filter to lines loaded into the warehouse before ``cutoff_date``."""
        return ShopTables(
            self._orders,
            filter_date_range(self._items, "loaded_at", before=cutoff_date),
            self.products,
        )


def line_value() -> Column:
    """Return quantity times the unit price paid."""
    return col("quantity") * col("price")


def filter_valid_lines(items: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and a non-negative price."""
    return items.filter((col("quantity") > 0) & (col("price") >= 0))


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders, the only ones that count as sales."""
    return orders.filter(isin_ignore_case("status", "completed"))


def get_sale_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join valid lines to completed orders and add ``metric_date``."""
    completed_orders = filter_completed_orders(orders).withColumn(
        "metric_date", to_date("order_date")
    )
    return filter_valid_lines(items).join(completed_orders, "order_id")


def sales_measures() -> list[Column]:
    """Return aggregates for revenue and units (both including returns) and returned units."""
    return [
        sum_money(line_value()).alias("gross_revenue"),
        F.sum("quantity").alias("total_units"),
        sum_where("returned", "quantity").alias("returned_units"),
    ]


def compute_daily_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the sales measures per product and day. Days without sales have no row.

    Partial aggregation reduces even a skewed product to one row per task and day before the
    shuffle. Downstream steps process at most one row per product and day.
    """
    return (
        get_sale_lines(orders, items)
        .groupBy("product_id", "metric_date")
        .agg(*sales_measures())
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's category in lower case, dropping the rows of unknown products."""
    categories = products.select("product_id", lower("category").alias("category"))
    return df.join(categories, "product_id")
