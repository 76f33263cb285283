"""Apply a change feed to the product dimension.

All functions expect validated updates, which are applied in ``changed_at``, ``update_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, min_by, struct, when

from martkit.operators.summaries import union_by_name
from martkit.operators.versions import effective_changes, with_scd2_versions
from martkit.plans.commerce.schema import PRODUCT_ATTRIBUTES, PRODUCT_HISTORY

ATTRIBUTES = [field.name for field in PRODUCT_ATTRIBUTES]
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")


def _build_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Combine stored product rows (null ``changed_at``) with their updates, dropping no-ops."""
    change_feed = union_by_name([products, updates.distinct()])
    return effective_changes(
        change_feed, "product_id", UPDATE_ORDER_COLUMNS, ATTRIBUTES
    )


def filter_affected_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the products referenced by the updates. Only these need to be merged."""
    return products.join(
        updates.select("product_id").distinct(), "product_id", "left_semi"
    )


def merge_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates and return the latest state of each product.

    A new product is inserted by its first update. ``updated_at`` is the time of the last update
    that changed an attribute, and keeps its existing value if none did.
    """
    merged = (
        _build_versions(products, updates)
        .groupBy("product_id")
        .agg(
            max_by(struct(*ATTRIBUTES), struct(*UPDATE_ORDER_COLUMNS)).alias("final"),
            bool_or(col("changed_at").isNull()).alias("was_known"),
            (count("*") > 1).alias("was_changed"),
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
            F.max("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    created_at = when(col("was_known"), col("created_at")).otherwise(
        col("first_change")
    )
    updated_at = when(col("was_changed"), col("last_change")).otherwise(
        col("updated_at")
    )
    return merged.select(
        "product_id",
        "final.*",
        created_at.alias("created_at"),
        updated_at.alias("updated_at"),
    )


def build_product_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per product version, with its validity period."""
    versions = with_scd2_versions(
        _build_versions(products, updates),
        "product_id",
        UPDATE_ORDER_COLUMNS,
        "changed_at",
    )
    return PRODUCT_HISTORY.conform(
        versions.withColumnRenamed("changed_at", "valid_from")
    )


def find_new_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the attributes from the earliest update of each product not yet in the dimension."""
    first_attributes = min_by(struct(*ATTRIBUTES), struct(*UPDATE_ORDER_COLUMNS)).alias(
        "first"
    )
    first_updates = (
        updates.groupBy("product_id")
        .agg(first_attributes)
        .select("product_id", "first.*")
    )
    return first_updates.join(products, "product_id", "left_anti")
