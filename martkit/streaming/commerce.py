"""Streaming jobs that update daily sales, the product mart and the product dimension."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.operators.joins import semi_join, filter_to_key_range
from martkit.operators.merging import LAST_BATCH
from martkit.operators.summaries import with_label_columns, union_by_name
from martkit.operators.validation import (
    filter_accepted,
    filter_rejected,
    with_reject_reason,
)
from martkit.plans.commerce.dimension import (
    filter_affected_products,
    merge_product_updates,
)
from martkit.plans.commerce.mart_loads import MartLoader
from martkit.plans.commerce.sales import filter_valid_lines, compute_daily_totals
from martkit.plans.commerce.schema import (
    MART,
    METRIC_DATE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ID,
    PRODUCT_UPDATES,
    PRODUCTS,
    SALE_COLUMNS,
    UNIT_TOTALS,
)
from martkit.sources.readers import read_table_stream, read_table
from martkit.sources.spec import Field, TableSpec, by_month
from martkit.sources.tables import Table
from martkit.streaming.intake import LAST_BATCH_FIELD, Batch, ingest_stream

DAILY_SALES = TableSpec(
    name="daily_sales",
    comment="Running sales totals per product and day",
    fields=(
        PRODUCT_ID,
        METRIC_DATE,
        Field("gross_revenue", "decimal(28,2)", "Returned lines included"),
        *UNIT_TOTALS,
        LAST_BATCH_FIELD,
    ),
    key=("product_id", "metric_date"),
    partitioning=by_month("metric_date"),
)

WAITING_LINES = TableSpec(
    name="waiting_lines",
    comment="Lines whose order has not arrived yet",
    fields=tuple(field for field in ORDER_ITEMS.fields if field.name in SALE_COLUMNS),
)


def _read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_lines(read_table_stream(spark, folder, ORDER_ITEMS)).select(
        *SALE_COLUMNS
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update sales per product and day from streams of orders and order lines.

    A line is counted once its order has arrived, however late. Only unmatched lines are carried
    over between batches. A stream-stream join without a watermark would keep every line in state
    indefinitely and send all lines of a large order to a single task.
    """
    totals = Table(spark, output_dir, DAILY_SALES)
    orders = read_table_stream(spark, data_dir, ORDERS).select(
        "order_id", "order_date", "status"
    )
    lines = _read_line_stream(spark, data_dir)

    def open_pending_table(batch_id: int) -> Table:
        # Alternate between two tables so a retried batch can still read the previous batch's state.
        name = f"{WAITING_LINES.name}_{'odd' if batch_id % 2 else 'even'}"
        return Table(spark, output_dir, replace(WAITING_LINES, name=name))

    def merge_batch(batch: Batch) -> None:
        new_orders = batch.rows.filter(col("side") == "order").select(*orders.columns)
        pending_lines = new_lines = batch.rows.filter(col("side") == "line").select(
            *SALE_COLUMNS
        )
        if batch.number > 1:
            pending_lines = new_lines.unionByName(
                open_pending_table(batch.number - 1).read()
            )
        # Lines carried over from earlier batches can only match new orders.
        prior_orders = batch.remember(new_orders, ORDERS.key, asked=new_lines)
        known_orders = new_orders.unionByName(
            filter_to_key_range(prior_orders, new_lines, "order_id")
        )
        batch.add_to(totals, compute_daily_totals(known_orders, pending_lines))
        open_pending_table(batch.number).replace(
            pending_lines.join(known_orders, "order_id", "left_anti")
        )

    ingest_stream(
        union_by_name(
            [
                with_label_columns(orders, side="order"),
                with_label_columns(lines, side="line"),
            ]
        ),
        totals,
        merge_batch,
    )
    return totals.read().drop(LAST_BATCH)


def stream_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the mart from incoming order lines, including late-arriving ones.

    Orders and products are read as static tables from ``shop_dir`` (default: ``data_dir``). The
    mart may also be backfilled and loaded daily: each line is counted exactly once, whichever job
    processes it first.
    """
    orders = read_table(spark, shop_dir or data_dir, ORDERS)
    products = read_table(spark, shop_dir or data_dir, PRODUCTS)
    loader = MartLoader(spark, output_dir)
    lines = _read_line_stream(spark, data_dir)
    ingest_stream(
        lines,
        loader.table,
        lambda batch: loader.add_lines(batch.rows, orders, products),
    )
    return loader.table.read().select(*MART.columns)


def stream_product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Upsert product updates into the dimension, handling late and duplicate updates.

    The dimension is seeded from the products in ``shop_dir`` (default: ``data_dir``). A late update
    can change a product's timestamps, so the products affected by a batch are rebuilt from the
    initial snapshot and their full update history.
    """
    products = Table(spark, output_dir, PRODUCTS)
    products.seed_from(shop_dir or data_dir)

    def merge_batch(batch: Batch) -> None:
        initial_snapshot = Table(spark, batch.state, PRODUCTS)
        initial_snapshot.seed_from(output_dir)
        batch.quarantine(output_dir, PRODUCT_UPDATES, filter_rejected(batch.rows))
        new_updates = filter_accepted(batch.rows)
        prior_updates = semi_join(
            batch.remember(new_updates, PRODUCTS.key), new_updates, PRODUCTS.key
        )
        base_products = filter_affected_products(
            initial_snapshot.read_near(new_updates), new_updates
        )
        products.upsert(
            merge_product_updates(base_products, prior_updates.unionByName(new_updates))
        )

    updates = read_table_stream(spark, data_dir, PRODUCT_UPDATES)
    ingest_stream(with_reject_reason(updates, PRODUCT_UPDATES), products, merge_batch)
    return products.read()
