"""Write paths for the stored mart: backfills, daily runs and streaming updates.

They can run in any order because they share one table of processed order lines. A streamed line is
added only if no load has processed it, and a daily run includes streamed lines even if they are
missing from its source tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last, lit

from martkit.operators.joins import filter_to_key_range
from martkit.operators.merging import with_keys, null_safe_anti_join
from martkit.operators.reuse import run_in_parallel, materialize, materialized
from martkit.operators.summaries import top_n_per_group, union_by_name
from martkit.plans.commerce import mart
from martkit.plans.commerce.sales import ShopTables, get_sale_lines, sales_measures
from martkit.plans.commerce.schema import MART, MART_LINES, ORDER_ITEMS, STORED_MART
from martkit.sources.changes import changing
from martkit.sources.ledger import Ledger
from martkit.sources.readers import read_partitioned, filter_date_range
from martkit.sources.tables import Table

HAS_STREAMED_LINES = "_has_streamed_lines"

# A product that sells regularly has six selling days within this lookback.
NEAR_LOOKBACK = timedelta(days=28)


class MartLoader:
    """Loader for the mart stored in a folder. Every load is atomic and idempotent.

    The ledger of completed runs is stored in the table's directory, so overwriting the table
    resets it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = Table(spark, folder, STORED_MART)
        self.lines = Table(spark, folder, MART_LINES)
        self.finished_runs = Ledger(spark, f"{self.table.path}/_finished_runs")

    def clear(self) -> None:
        """Truncate the mart and its table of processed lines."""
        with changing(self.spark, self.folder) as change:
            self.table.clear(change)
            self.lines.clear(change)

    def backfill(self, shop: ShopTables) -> None:
        """Overwrite the mart with one rebuilt from all orders in ``shop``."""
        with changing(self.spark, self.folder) as change:
            run_in_parallel(
                self.spark,
                lambda: self.table.replace(mart.build_mart_rows(shop), change),
                lambda: self.lines.replace(
                    _select_line_keys(get_sale_lines(shop.orders, shop.items)), change
                ),
            )

    def load_week(
        self,
        shop: ShopTables,
        run_date: date,
        read_lookback: timedelta = mart.READ_LOOKBACK,
        write_lookback: timedelta = mart.WRITE_LOOKBACK,
    ) -> None:
        """Run the daily load, upserting rows from ``run_date - write_lookback`` onward.

        Moving averages exclude days before ``run_date - read_lookback``.
        """
        recent_shop = self._with_streamed(shop, run_date - read_lookback)
        self._store_days(recent_shop, run_date - write_lookback, run_date)
        self.finished_runs.record(run_date)

    def load_yesterday(self, shop: ShopTables, run_date: date) -> None:
        """Upsert only the day before ``run_date``, without marking the daily run as completed."""
        recent_shop = self._with_streamed(shop, run_date - mart.READ_LOOKBACK, run_date)
        self._store_days(recent_shop, run_date - mart.ONE_DAY, run_date)

    def catch_up(
        self, shop: ShopTables, first_run: date, last_run: date, runs_per_step: int
    ) -> None:
        """Replay a range of daily runs in date order, starting at the first incomplete run.

        The shop tables are scanned once for the whole range. Each batch of ``runs_per_step`` runs is
        written in one upsert, after which its dates are recorded as completed.
        """
        if runs_per_step < 1:
            raise ValueError("runs_per_step must be at least 1")
        while first_run <= last_run and first_run in self.finished_runs:
            first_run += mart.ONE_DAY
        pending_dates = [
            first_run + n * mart.ONE_DAY for n in range((last_run - first_run).days + 1)
        ]
        if not pending_dates:
            return
        recent_shop = self._with_streamed(shop, first_run - mart.READ_LOOKBACK)
        lines = materialize(
            mart.get_lines_with_first_run(recent_shop, first_run, last_run)
        )
        for start in range(0, len(pending_dates), runs_per_step):
            batch_dates = pending_dates[start : start + runs_per_step]
            rows = mart.replay_runs(
                lines, shop.products, batch_dates[0], batch_dates[-1]
            )
            since = batch_dates[0] - mart.WRITE_LOOKBACK
            visible_lines = lines.filter(
                col("seen_from") <= mart.last_writing_run_date(batch_dates[-1])
            )
            self._store(rows, visible_lines.filter(col("metric_date") >= since), since)
            for run_date in batch_dates:
                self.finished_runs.record(run_date)

    def add_lines(
        self, lines: DataFrame, orders: DataFrame, products: DataFrame
    ) -> None:
        """Add unprocessed lines to the stored totals, regardless of how late they arrive.

        Each affected day and the six selling days after it are rewritten.
        """
        sales = MART_LINES.conform(
            get_sale_lines(filter_to_key_range(orders, lines, "order_id"), lines)
        )
        with materialized(sales) as sale_lines, changing(
            self.spark, self.folder
        ) as change:
            with self._uncounted(sale_lines) as unprocessed_lines:
                new_lines = self.lines.append(unprocessed_lines, change=change)
            min_date, max_date = new_lines.agg(
                F.min("metric_date"), F.max("metric_date")
            ).first()
            if min_date:
                incremental_totals = new_lines.groupBy(*MART.key).agg(*sales_measures())
                rows = mart.apply_incremental_totals(
                    self._rows_around(new_lines, min_date, max_date),
                    incremental_totals,
                    products,
                )
                self.table.upsert(rows, change=change)
                change.put_note(f"{self.lines.location.name}/{HAS_STREAMED_LINES}")

    @contextmanager
    def _uncounted(self, sale_lines: DataFrame) -> Iterator[DataFrame]:
        """Yield the deduplicated, unprocessed lines for use within the context.

        Only IDs are shuffled to find duplicates, and only lines with duplicate IDs are compared.
        """
        key = ORDER_ITEMS.key
        processed_keys = _select_line_keys(
            filter_to_key_range(
                self.lines.read_near(sale_lines), sale_lines, "order_item_id"
            )
        )
        key_counts = (
            union_by_name([_select_line_keys(sale_lines), processed_keys])
            .groupBy(*key)
            .count()
        )
        # Materialize the duplicate keys so Spark knows they are few and avoids shuffling other lines.
        with materialized(
            key_counts.filter(col("count") > 1).select(*key)
        ) as duplicate_keys:
            candidate_lines = with_keys(sale_lines, duplicate_keys, key).dropDuplicates(
                list(key)
            )
            processed_duplicates = with_keys(processed_keys, duplicate_keys, key)
            deduplicated_lines = candidate_lines.join(
                processed_duplicates, list(MART_LINES.key), "left_anti"
            )
            yield union_by_name(
                [
                    null_safe_anti_join(sale_lines, duplicate_keys, key),
                    deduplicated_lines,
                ]
            )

    def _rows_around(
        self, lines: DataFrame, min_date: date, max_date: date
    ) -> DataFrame:
        """Read the affected products' stored rows, from six before the lines' dates to six after.

        Only nearby month partitions are read, unless a product's sales are too sparse. Rows of other
        products are kept if they are the minority, because filtering them out can require a shuffle.
        """
        product_key = ["product_id"]
        date_column = "metric_date"
        since = max(min_date, date.min + NEAR_LOOKBACK) - NEAR_LOOKBACK
        before = min(max_date, date.max - NEAR_LOOKBACK) + NEAR_LOOKBACK
        stored = read_partitioned(self.spark, self.folder, STORED_MART)
        nearby_rows = filter_date_range(stored, date_column, since, before)
        date_ranges = lines.groupBy(*product_key).agg(
            F.min(date_column).alias("first"), F.max(date_column).alias("last")
        )
        row_counts = (
            date_ranges.join(nearby_rows, product_key, "left")
            .groupBy(*product_key)
            .agg(
                count(date_column).alias("near"),
                count_if(col(date_column) < col("first")).alias("earlier"),
                count_if(col(date_column) > col("last")).alias("later"),
            )
        )
        out_of_range_rows = {
            "earlier": filter_date_range(stored, date_column, None, since),
            "later": filter_date_range(stored, date_column, before),
        }
        row_counts = materialize(row_counts)
        (matched_count,) = row_counts.agg(F.sum("near")).first()
        dfs = [
            (
                nearby_rows
                if 2 * matched_count > nearby_rows.count()
                else nearby_rows.join(row_counts, product_key, "left_semi")
            )
        ]
        for direction, rows in out_of_range_rows.items():
            sparse_products = row_counts.filter(
                col(direction) < mart.MOVING_AVERAGE_ROWS - 1
            )
            dfs += (
                []
                if sparse_products.isEmpty()
                else [rows.join(sparse_products, product_key, "left_semi")]
            )
        return union_by_name(dfs)

    def _counted(self, since: date) -> DataFrame:
        processed_lines = read_partitioned(self.spark, self.folder, MART_LINES)
        return filter_date_range(processed_lines, "metric_date", since)

    def _with_streamed(
        self, shop: ShopTables, since: date, before: date | None = None
    ) -> ShopTables:
        """Filter ``shop`` by order date and merge in the streamed lines, visible to every run."""
        recent_shop = shop.ordered(since, before)
        if not (self.lines.location / HAS_STREAMED_LINES).exists():
            return recent_shop
        streamed_lines = ORDER_ITEMS.conform(
            self._counted(since).dropna(subset=["order_id"]), datetime.min
        )
        batch_lines = recent_shop.items.join(
            streamed_lines, list(ORDER_ITEMS.key), "left_anti"
        )
        return ShopTables(
            recent_shop.orders,
            union_by_name([batch_lines, streamed_lines]),
            recent_shop.products,
        )

    def _store_days(self, shop: ShopTables, since: date, run_date: date) -> None:
        in_write_range = col("metric_date") >= since
        rows = mart.build_mart_rows(shop).withColumn("last_run_date", lit(run_date))
        self._store(
            rows.filter(in_write_range),
            get_sale_lines(shop.orders, shop.items).filter(in_write_range),
            since,
        )

    def _store(self, rows: DataFrame, lines: DataFrame, since: date) -> None:
        unprocessed_keys = _select_line_keys(lines).join(
            self._counted(since), list(MART_LINES.key), "left_anti"
        )
        with changing(self.spark, self.folder) as change:
            run_in_parallel(
                self.spark,
                lambda: self.table.merge(rows, _upsert_by_latest_run, change),
                lambda: self.lines.append(unprocessed_keys, change=change),
            )


def _select_line_keys(lines: DataFrame) -> DataFrame:
    return lines.select(*MART_LINES.key)


def _upsert_by_latest_run(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert by latest run date, so a catch-up run never overwrites rows from a later run."""
    combined_df = union_by_name(
        [stored.withColumn("is_new", lit(False)), rows.withColumn("is_new", lit(True))]
    )
    latest_first = [desc_nulls_last("last_run_date"), desc("is_new")]
    return top_n_per_group(combined_df, MART.key, latest_first, 1, "precedence")
