"""Tests for the persisted shop warehouse across multiple runs, including failed runs."""

from datetime import date

import pytest

from martkit.operators.validation import LoadValidationError
from martkit.plans.commerce import jobs
from martkit.plans.commerce.mart_loads import MartLoader
from martkit.plans.commerce.sales import ShopTables
from martkit.plans.commerce.schema import (
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from martkit.plans.commerce.warehouse import DASHBOARD_VIEW, DATABASE, Warehouse
from martkit.sources.loads import load_validated
from martkit.sources.readers import read_table
from tests.support import (
    add_parquet_file,
    collect_sorted_rows,
    collect_rows,
    write_single_product_sales,
    stopped_at,
    list_data_files,
)

MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)


@pytest.fixture
def raw(tmp_path):
    return write_single_product_sales(
        tmp_path / "raw", {date(2024, 3, day): 1 for day in range(25, 32)}
    )


@pytest.fixture
def built(spark, raw, tmp_path):
    jobs.commerce_warehouse_build(spark, raw, str(tmp_path / "shop"), MARCH_31)
    return str(tmp_path / "shop")


def write_input_batch(folder, orders=(), lines=(), updates=()):
    add_parquet_file(folder, ORDERS, orders)
    add_parquet_file(folder, PRODUCT_UPDATES, updates)
    return add_parquet_file(folder, ORDER_ITEMS, lines)


def test_strict_validation_failure_leaves_tables_unchanged(spark, built, tmp_path):
    batch_dir = write_input_batch(
        tmp_path / "sent", [(50, 1, APRIL_1, "completed")], [(50, 50, 2, 0, "1.00")]
    )
    add_parquet_file(batch_dir, PRODUCTS, [(2, "Pan", "Kitchen", "1.00")])
    files_before = list_data_files(built)
    with pytest.raises(LoadValidationError, match="quantity_positive"):
        jobs.commerce_tables_load(spark, batch_dir, built, strict=True)
    with pytest.raises(LoadValidationError, match="quantity_positive"):
        jobs.commerce_validated_append(spark, batch_dir, built, delivery=1, strict=True)
    assert list_data_files(built) == files_before


def test_overlapping_appends_match_full_load_and_are_idempotent(
    spark, odd_data, tmp_path
):
    shop = ShopTables.read(spark, odd_data)
    full_load_dir = str(tmp_path / "whole")
    jobs.commerce_tables_load(spark, odd_data, full_load_dir)
    warehouse = Warehouse(spark, str(tmp_path / "parts"))
    load_validated(shop.products, PRODUCTS, warehouse.folder)
    warehouse.append(
        shop.orders.filter("order_id < 250"),
        shop.items.filter("order_item_id < 2000"),
        1,
    )
    quarantine_counts = []
    for _ in range(2):
        warehouse.append(
            shop.orders.filter("order_id > 150"),
            shop.items.filter("order_item_id > 1000"),
            2,
        )
        quarantine_counts.append(
            read_table(spark, warehouse.folder, ORDER_ITEMS.quarantine).count()
        )
        for spec in (ORDERS, ORDER_ITEMS):
            assert collect_sorted_rows(
                read_table(spark, warehouse.folder, spec)
            ) == collect_sorted_rows(read_table(spark, full_load_dir, spec))
    assert quarantine_counts[0] == quarantine_counts[1]


def test_append_handles_late_arriving_orders_and_never_overwrites_existing_keys(
    spark, built, tmp_path
):
    order_items = [
        (6, 6, 1, 99, "1.00"),
        (50, 50, 1, 1, "1.00"),
        (51, 50, 9, 1, "1.00"),
        *[(52, 6, 1, 1, "1.00")] * 2,
    ]
    jobs.commerce_validated_append(
        spark, write_input_batch(tmp_path / "1", lines=order_items), built, 1
    )
    orders = [(50, 1, APRIL_1, "completed"), (51, 1, APRIL_1, "lost")]
    audit_df = jobs.commerce_validated_append(
        spark, write_input_batch(tmp_path / "2", orders), built, 2
    )
    assert collect_sorted_rows(audit_df.filter("row_id >= 6")) == [
        ("order_items", 6, None, None, True),
        ("order_items", 50, 2, None, False),
        ("order_items", 51, None, "product_exists", False),
        ("order_items", 52, None, "repeated_key", False),
        ("shop_orders", 6, None, None, False),
        ("shop_orders", 50, 2, None, False),
        ("shop_orders", 51, None, "status_allowed", False),
    ]
    item_stats_df = spark.sql(
        f"SELECT count(*), max(quantity) FROM {DATABASE}.order_items"
    )
    assert collect_rows(item_stats_df) == [(8, 1)]


def test_rerun_completes_failed_nightly_run_and_updates_dashboard_view(
    spark, built, tmp_path
):
    updates = [(1, 1, "Jug", "Kitchen", "10.00", None, 100, None, APRIL_1)]
    updates += [(2, 2, "Pan", "Kitchen", "5.00", None, 0, None, APRIL_1)]
    batch_dir = write_input_batch(
        tmp_path / "night",
        [(50, 1, APRIL_1, "completed")],
        [(50, 50, 2, 3, "5.00")],
        updates,
    )
    totals_sql = f"""SELECT product_name, count(*), sum(gross_revenue) FROM {DASHBOARD_VIEW}
                 GROUP BY 1 ORDER BY 1"""
    assert collect_rows(spark.sql(totals_sql)) == [("Kettle", 7, "70.00")]
    with stopped_at(MartLoader, "load_week"):
        jobs.commerce_nightly_run(spark, batch_dir, built, APRIL_1)
    assert collect_rows(spark.sql(totals_sql)) == [("Jug", 7, "70.00")]
    for _ in range(2):
        assert jobs.commerce_nightly_run(spark, batch_dir, built, APRIL_1).count() == 8
        assert collect_rows(spark.sql(totals_sql)) == [
            ("Jug", 7, "70.00"),
            ("Pan", 1, "15.00"),
        ]
    assert spark.table(f"{DATABASE}.{MART.name}").count() == 8


def test_backfill_does_not_revert_later_load(spark, raw, tmp_path):
    add_parquet_file(raw, ORDER_ITEMS, [(50, 2, 1, 5, "10.00", False, None, MARCH_31)])
    output_dir = str(tmp_path / "out")
    latest_rows = collect_sorted_rows(
        jobs.product_performance_daily_load(spark, raw, output_dir, MARCH_31)
    )
    assert latest_rows[2][:3] == ("2024-03-27", 1, "60.00")
    for last_run in (date(2024, 3, 29), MARCH_31):
        backfilled_df = jobs.product_performance_catch_up(
            spark, raw, output_dir, date(2024, 3, 27), last_run
        )
        assert collect_sorted_rows(backfilled_df) == [
            (*row, "2024-03-31") for row in latest_rows
        ]


def test_rejected_updates_from_each_feed_are_quarantined_once(spark, built, tmp_path):
    feed_dirs = [
        write_input_batch(tmp_path / str(n), updates=[(n, 1, *[None] * 6, APRIL_1)])
        for n in (1, 2)
    ]
    for feed_dir in (*feed_dirs, feed_dirs[0]):
        jobs.product_dimension_merge(spark, feed_dir, built)
    assert collect_sorted_rows(
        read_table(spark, built, PRODUCT_UPDATES.quarantine), "update_id"
    ) == [(1,), (2,)]


def test_reload_that_orphans_mart_rows_is_rejected_or_reported(spark, built, tmp_path):
    reload_dir = add_parquet_file(
        tmp_path / "reload", PRODUCTS, [(1, "Kettle", "Kitchen", "0.00")]
    )
    files_before = list_data_files(built)
    with pytest.raises(LoadValidationError, match=r"product_exists \(7\)"):
        jobs.mart_integrity_audit(spark, reload_dir, built, strict=True)
    assert list_data_files(built) == files_before
    orphans = collect_sorted_rows(jobs.mart_integrity_audit(spark, reload_dir, built))
    assert orphans == [
        (f"2024-03-{day}", 1, "10.00", 7, "70.00") for day in range(25, 32)
    ]
    assert spark.table(DASHBOARD_VIEW).isEmpty()
    report_df = spark.read.parquet(f"{built}/reports/mart_violations.parquet")
    assert collect_sorted_rows(report_df) == [
        ("missing_value", 0),
        ("product_exists", 7),
        ("repeated_key", 0),
    ]


def test_nightly_run_loads_pending_order_item_when_its_product_arrives(
    spark, built, tmp_path
):
    early_batch_dir = write_input_batch(tmp_path / "1", lines=[(50, 6, 2, 1, "5.00")])
    jobs.commerce_validated_append(spark, early_batch_dir, built, 1)
    product_update = (1, 2, "Pan", "Kitchen", "5.00", None, 0, None, APRIL_1)
    dashboard_df = jobs.commerce_nightly_run(
        spark,
        write_input_batch(tmp_path / "2", updates=[product_update]),
        built,
        APRIL_1,
    )
    assert collect_rows(
        dashboard_df.filter("product_id = 2"), "metric_date", "gross_revenue"
    ) == [("2024-03-31", "5.00")]
