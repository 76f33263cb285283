"""Validate the shop tables and the mart against their declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from martkit.functions.numbers import MONEY_TOTAL
from martkit.operators.joins import flag_matches
from martkit.operators.profiling import find_duplicate_keys
from martkit.operators.summaries import with_label_columns, union_by_name
from martkit.operators.validation import REPEATED_KEY, find_violations, count_violations
from martkit.plans.commerce.sales import ShopTables, line_value
from martkit.plans.commerce.schema import (
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_ITEMS,
    STORED_ORDERS,
)
from martkit.sources.loads import audit_deliveries
from martkit.sources.readers import read_table
from martkit.sources.spec import REASON_COLUMN, TableSpec


def _get_tables_by_spec(shop: ShopTables) -> dict[TableSpec, DataFrame]:
    return {PRODUCTS: shop.products, ORDERS: shop.orders, ORDER_ITEMS: shop.items}


def _get_parent_tables(orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    return {ORDERS.name: orders, PRODUCTS.name: products}


def build_constraint_report(shop: ShopTables) -> DataFrame:
    """Count violations per table and rule. An invalid parent row still satisfies a foreign key."""
    parent_tables = _get_parent_tables(shop.orders, shop.products)
    return union_by_name(
        with_label_columns(
            count_violations(df, spec.rules, parent_tables), table_name=spec.name
        )
        for spec, df in _get_tables_by_spec(shop).items()
    ).select("table_name", "rule_name", "checked_rows", "violations")


def find_constraint_violations(shop: ShopTables) -> DataFrame:
    """Return the table, rule and row key of each violation in ``build_constraint_report``."""
    parent_tables = _get_parent_tables(shop.orders, shop.products)
    return union_by_name(
        find_violations(df, spec.rules, parent_tables).select(
            lit(spec.name).alias("table_name"),
            "rule_name",
            col(*spec.key).alias("row_key"),
        )
        for spec, df in _get_tables_by_spec(shop).items()
    )


def find_orphan_lines(shop: ShopTables) -> DataFrame:
    """Return order lines that reference a missing order or product, with their line value."""
    lines = flag_matches(shop.items, shop.orders, ["order_id"], "has_order")
    lines = flag_matches(lines, shop.products, ["product_id"], "has_product")
    return lines.filter(~(col("has_order") & col("has_product"))).select(
        "order_item_id",
        "order_id",
        "product_id",
        (~col("has_order")).alias("missing_order"),
        (~col("has_product")).alias("missing_product"),
        line_value().cast(MONEY_TOTAL).alias("line_value"),
    )


def count_mart_violations(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Count mart rows with a duplicate key, a missing required value or no matching product."""
    violation_counts = count_violations(
        mart, [MART.required, *MART.rules], {PRODUCTS.name: products}
    )
    duplicate_counts = find_duplicate_keys(mart, MART.key).agg(
        zeroifnull(F.sum("copies")).alias("violations")
    )
    return union_by_name(
        [
            with_label_columns(duplicate_counts, rule_name=REPEATED_KEY),
            violation_counts.drop("checked_rows"),
        ]
    )


def find_orphan_mart_rows(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Return mart rows with no matching product, along with per-product totals.

    The dashboard's inner join to the product dimension drops these rows.
    """
    product_window = Window.partitionBy("product_id")
    return mart.join(products, "product_id", "left_anti").select(
        *MART.key,
        "gross_revenue",
        count("*").over(product_window).alias("product_rows"),
        F.sum("gross_revenue")
        .over(product_window)
        .cast(MONEY_TOTAL)
        .alias("product_revenue"),
    )


def audit_delivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load outcome of every order and order line ever delivered to the warehouse."""
    return union_by_name(
        with_label_columns(
            audit_deliveries(spark, folder, spec), table_name=spec.name
        ).withColumnRenamed(*spec.key, "row_id")
        for spec in (STORED_ORDERS, STORED_ITEMS)
    )


def count_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each warehouse table's loaded rows, and its quarantined rows by rejection reason."""
    outcomes = union_by_name(
        with_label_columns(df, table_name=spec.name)
        for spec in (PRODUCTS, ORDERS, ORDER_ITEMS)
        for df in (
            read_table(spark, folder, spec).select(lit("loaded").alias("outcome")),
            read_table(spark, folder, spec.quarantine).select(
                col(REASON_COLUMN).alias("outcome")
            ),
        )
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))
