"""Shop warehouse loading: full loads, incremental batches, product upserts and the nightly run."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, zeroifnull

from martkit.operators.joins import join_dimension, semi_join, filter_to_key_range
from martkit.operators.reuse import run_in_parallel, materialize
from martkit.operators.summaries import union_by_name
from martkit.operators.validation import (
    filter_accepted,
    filter_rejected,
    with_reject_reason,
)
from martkit.plans.commerce import dashboard, dimension
from martkit.plans.commerce.mart_loads import MartLoader
from martkit.plans.commerce.sales import ShopTables
from martkit.plans.commerce.schema import (
    MART,
    ORDER_ITEMS,
    PRODUCT_UPDATES,
    PRODUCTS,
    STORED_ITEMS,
    STORED_MART,
    STORED_ORDERS,
)
from martkit.sources.catalog import is_published, publish_view, register_table
from martkit.sources.changes import changing
from martkit.sources.folders import Location
from martkit.sources.loads import append_validated, load_validated
from martkit.sources.readers import read_table
from martkit.sources.spec import DELIVERY, REASON_COLUMN, TableSpec
from martkit.sources.tables import Table

DATABASE = "shop_warehouse"
DASHBOARD_VIEW = "vw_product_dashboard"


class Warehouse:
    """The validated products, orders and lines stored in a folder, with the mart and dashboard."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def shop(self) -> ShopTables:
        """The currently stored orders, order lines and products."""
        return ShopTables.read(self.spark, self.folder)

    @property
    def mart(self) -> MartLoader:
        """A loader for writing to the mart."""
        return MartLoader(self.spark, self.folder)

    def load(self, raw: ShopTables, strict: bool = False) -> None:
        """Atomically overwrite all three tables with valid rows and quarantine invalid ones.

        Orders and products load first because the lines' foreign key checks depend on them.
        """
        with changing(self.spark, self.folder) as transaction:
            load = partial(
                load_validated, folder=self.folder, strict=strict, change=transaction
            )
            orders, products = run_in_parallel(
                self.spark,
                lambda: load(raw.orders, STORED_ORDERS),
                lambda: load(raw.products, PRODUCTS),
            )
            lines = _with_order_day(raw.items, orders)
            load(lines, STORED_ITEMS, parents={PRODUCTS.name: products})

    def append(
        self, orders: DataFrame, items: DataFrame, delivery: int, strict: bool = False
    ) -> None:
        """Atomically append a batch's valid orders and lines; see ``append_validated``.

        Lines quarantined for a missing order or product are retried once that parent arrives.
        """
        existing_orders = self._stored(STORED_ORDERS)
        products = self._stored(PRODUCTS)
        lines = union_by_name(
            [
                ORDER_ITEMS.conform(items),
                self._lines_to_retry(ShopTables(orders, items, products)),
            ]
        )
        with changing(self.spark, self.folder) as transaction:
            append = partial(
                append_validated, delivery=delivery, strict=strict, change=transaction
            )
            new_orders = append(orders, STORED_ORDERS, self.folder)
            all_orders = union_by_name(
                [filter_to_key_range(existing_orders, lines, "order_id"), new_orders]
            )
            dated_lines = _with_order_day(lines, all_orders)
            append(
                dated_lines,
                STORED_ITEMS,
                self.folder,
                parents={PRODUCTS.name: products},
            )

    def merge_products(self, updates: DataFrame) -> None:
        """Upsert valid product updates from a change feed and quarantine invalid ones."""
        products, quarantine = (
            Table(self.spark, self.folder, spec)
            for spec in (PRODUCTS, PRODUCT_UPDATES.quarantine)
        )
        checked_updates = with_reject_reason(updates, PRODUCT_UPDATES)
        valid_updates = filter_accepted(checked_updates)
        affected_products = dimension.filter_affected_products(
            products.read_near(valid_updates), valid_updates
        )
        merged = dimension.merge_product_updates(affected_products, valid_updates)
        with changing(self.spark, self.folder) as transaction:
            run_in_parallel(
                self.spark,
                lambda: products.upsert(merged, change=transaction),
                lambda: quarantine.append_missing(
                    filter_rejected(checked_updates), transaction
                ),
            )

    def run_night(
        self, orders: DataFrame, items: DataFrame, updates: DataFrame, run_date: date
    ) -> DataFrame:
        """Merge product changes, append orders and lines, load the mart and return the dashboard.

        Each step is atomic and idempotent, so a failed run can be retried. The batch id
        (``delivery``) is the run date as an integer, such as 20250101.
        """
        self.merge_products(updates)
        self.append(orders, items, int(f"{run_date:%Y%m%d}"))
        self.mart.load_week(self.shop, run_date)
        if is_published(DASHBOARD_VIEW, Location(self.spark, self.folder)):
            return self.spark.table(f"global_temp.{DASHBOARD_VIEW}")
        return self.publish_dashboard()

    def publish(self, database: str = DATABASE) -> DataFrame:
        """Register the four tables in the catalog, then call ``publish_dashboard``."""
        for spec in (PRODUCTS, STORED_ORDERS, STORED_ITEMS, STORED_MART):
            register_table(self.spark, database, self.folder, spec)
        return self.publish_dashboard()

    def publish_dashboard(self) -> DataFrame:
        """Publish the dashboard over the stored mart as a view, and return its rows."""
        tables = (
            read_table(self.spark, self.folder, spec) for spec in (MART, PRODUCTS)
        )
        return publish_view(
            dashboard.build_dashboard(*tables), DASHBOARD_VIEW, self.folder
        )

    def _stored(self, spec: TableSpec) -> DataFrame:
        return Table(self.spark, self.folder, spec).read()

    def _lines_to_retry(self, batch: ShopTables) -> DataFrame:
        """Return quarantined lines whose missing parent has arrived, unless stored or resent."""
        key = list(ORDER_ITEMS.key)
        attempt = zeroifnull(DELIVERY.name)
        quarantined = self._stored(STORED_ITEMS.quarantine)
        last_attempts = quarantined.groupBy(*key).agg(
            F.max(attempt).alias("last_attempt")
        )
        matched = union_by_name(
            semi_join(
                quarantined.filter(col(REASON_COLUMN) == reason), parents, [join_key]
            )
            for reason, parents, join_key in (
                ("order_exists", batch.orders, "order_id"),
                ("product_exists", batch.products, "product_id"),
            )
        )
        candidates = materialize(
            join_dimension(matched, last_attempts, key).filter(
                attempt == col("last_attempt")
            )
        )
        stored = filter_to_key_range(self._stored(STORED_ITEMS), candidates, *key)
        excluded_keys = stored.select(*key).union(batch.items.select(*key))
        return materialize(
            candidates.join(excluded_keys, key, "left_anti").select(
                *ORDER_ITEMS.columns
            )
        )


def _with_order_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    order_days = orders.select("order_id", to_date("order_date").alias("order_day"))
    return join_dimension(lines, order_days, ["order_id"])
