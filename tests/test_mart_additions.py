"""Test that incremental mart loads deduplicate order lines and avoid unnecessary shuffles."""

import re
from datetime import date
from unittest.mock import patch

from martkit.operators import reuse
from martkit.plans.commerce import expected_sql, mart
from martkit.plans.commerce.mart_loads import MartLoader
from martkit.plans.commerce.sales import ShopTables
from martkit.plans.commerce.schema import (
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_MART,
)
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    get_executed_plan,
    settings,
    write_single_product_sales,
)


def test_incremental_update_shuffles_stored_rows_once(spark):
    stored_df = create_df(spark, STORED_MART, [("2024-03-01", 1, "10.00")])
    increments_df = stored_df.select(
        *MART.key, "gross_revenue", "total_units", "returned_units"
    )
    products_df = create_df(spark, PRODUCTS, [(1, "Kettle", "Kitchen", "10.00")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            mart.apply_incremental_totals(stored_df, increments_df, products_df)
        )
    # The second shuffle is for the products table.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["product_id"] * 2


def test_batch_is_staged_once_and_deduplicated(spark, tmp_path):
    units_by_day = {date(2024, 3, 1): 1, date(2024, 3, 2): 1}
    shop = ShopTables.read(
        spark, write_single_product_sales(tmp_path / "shop", units_by_day)
    )
    loader = MartLoader(spark, str(tmp_path / "out"))
    loader.backfill(shop)
    existing = (0, 0, 1, 1, "10.00")
    duplicate = (7, 0, 1, 2, "10.00")
    unique = (8, 1, 1, 4, "10.00")
    batch_df = create_df(spark, ORDER_ITEMS, [existing, duplicate, duplicate, unique])
    with patch.object(
        reuse, "_stored_copy", side_effect=reuse._stored_copy
    ) as stage_spy:
        loader.add_lines(batch_df, shop.orders, shop.products)
    assert (
        sum("quantity" in call.args[0].columns for call in stage_spy.call_args_list)
        == 1
    )
    assert collect_sorted_rows(loader.lines.read(), "order_item_id") == [
        (0,),
        (1,),
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(
        loader.table.read(), "gross_revenue", "avg_7d_revenue"
    ) == [
        ("30.00", "30.00"),
        ("50.00", "40.00"),
    ]


def test_unaffected_rows_are_preserved_when_few_or_many_products_change(
    spark, tmp_path
):
    data_dir, ids = str(tmp_path / "shop"), range(3)
    add_parquet_file(
        data_dir, PRODUCTS, [(n, "Kettle", "Kitchen", "10.00", "4.00", 50) for n in ids]
    )
    add_parquet_file(
        data_dir, ORDERS, [(n, 1, date(2024, 3, n + 1), "completed") for n in ids]
    )
    add_parquet_file(
        data_dir, ORDER_ITEMS, [(n, n // 3, n % 3, 1, "10.00") for n in range(9)]
    )
    shop = ShopTables.read(spark, data_dir)
    loader = MartLoader(spark, str(tmp_path / "out"))
    loader.backfill(shop)
    for late_lines in (
        [(10, 0, 0, 2, "10.00")],
        [(11, 1, 1, 3, "10.00"), (12, 0, 2, 4, "10.00")],
    ):
        loader.add_lines(
            create_df(spark, ORDER_ITEMS, late_lines), shop.orders, shop.products
        )
        add_parquet_file(data_dir, ORDER_ITEMS, late_lines)
        mart_df = loader.table.read().select(*MART.columns)
        assert_matches_sql(mart_df, data_dir, expected_sql.PRODUCT_PERFORMANCE_BACKFILL)
