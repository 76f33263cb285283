"""Test commerce reports against hand-computed results for a small dataset."""

from datetime import date, timedelta

import pytest

from martkit.plans.commerce import expected_sql, jobs
from martkit.plans.commerce.schema import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ARCHIVE,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    write_single_product_sales,
)


def make_product_update(update_id, product_id, price, changed_at):
    return (
        update_id,
        product_id,
        "Kettle",
        "Kitchen",
        price,
        "4.00",
        5,
        None,
        changed_at,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    tables = {
        PRODUCTS: [
            (1, "Kettle", "Kitchen", "10.00", "4.00", 5),
            (2, "Pan", "KITCHEN", "20.00", None, None),
            (3, "Vase", "Decor", "0.00", "1.00", 0),
        ],
        ORDERS: [
            (1, 7, "2023-12-27", "completed", "2.00", "Card"),
            (2, 7, "2024-12-19", "COMPLETED", None, "card"),
            (3, 8, "2024-12-25", "completed", "3.00", "CARD"),
            (4, 8, "2024-12-26", "completed", "3.00", None),
            (5, 9, "2024-12-26", "lost", None, ""),
        ],
        ORDER_ITEMS: [
            (1, 1, 1, 3, "10.00", False, "ignored", "2023-12-27 00:15:00"),
            (2, 2, 1, 4, "10.00", None, None, "2024-12-19 00:15:01"),
            (3, 3, 1, 1, "0.00", False, None, "2024-12-25 06:00:01"),
            (4, 4, 1, 1, "10.00", True, " Broken ", "2024-12-28"),
            (5, 4, 1, 1, "10.00", False, None, "2025-02-01"),
            (6, 3, 2, 2, "15.00", True, "BROKEN", "2024-12-25"),
            (7, 4, 2, 1, "20.00", True, " ", "2024-12-26"),
            (8, 4, 2, 0, "20.00", False, None, "2024-12-26"),
            (9, 6, 3, 1, "-1.00", False, None, "2024-12-26"),
        ],
        PRODUCT_ARCHIVE: [
            make_product_update(9, 1, "12.00", "2024-12-19"),
            make_product_update(8, 1, "11.00", "2024-12-19"),
        ],
        PRODUCT_UPDATES: [
            make_product_update(1, 1, "10.00", "2024-12-20"),
            *[make_product_update(2, 1, "8.00", "2024-12-26")] * 2,
            make_product_update(3, 1, "9.00", "2024-12-26"),
            make_product_update(4, 1, "0.00", "2024-12-26"),
        ],
    }
    for spec, rows in tables.items():
        add_parquet_file(data_dir, spec, rows)
    return str(data_dir)


def test_revenue_growth_by_sales_day_and_calendar_period(spark, shop):
    assert collect_sorted_rows(jobs.revenue_growth_dod(spark, shop)) == [
        (1, "2023-12-27", "30.00", None, None),
        (1, "2024-12-19", "40.00", "2023-12-27", "0.333333"),
        (1, "2024-12-25", "0.00", "2024-12-19", "-1.000000"),
        (1, "2024-12-26", "20.00", "2024-12-25", None),
        (2, "2024-12-25", "30.00", None, None),
        (2, "2024-12-26", "20.00", "2024-12-25", "-0.333333"),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(jobs.revenue_growth_calendar(spark, shop))
    ] == [
        *[(None, None, None)] * 3,
        (None, "-0.500000", "-0.333333"),
        (None, None, None),
        ("-0.333333", None, None),
    ]


def test_calendar_moving_average_excludes_seventh_preceding_day(spark, shop):
    averages = [
        row[3:]
        for row in collect_sorted_rows(jobs.revenue_moving_avg_calendar(spark, shop))
    ]
    assert averages[:4] == [(1, "30.00"), (1, "40.00"), (2, "20.00"), (2, "10.00")]


def test_alerts_count_highest_priority_flag_per_day(spark, shop):
    assert collect_sorted_rows(jobs.weekly_product_alerts(spark, shop)) == [
        (1, "Kettle", 2, "20.00", 1, 0, 1, "High Returns", "2.2"),
        (2, "Pan", 2, "50.00", 2, 0, 0, "High Returns", None),
    ]


def test_turnover_and_margin_are_null_without_stock_or_cost(spark, shop):
    assert collect_sorted_rows(jobs.inventory_turnover(spark, shop)) == [
        (1, 5, 10, "2024-12-26", 2.0),
        (2, None, 3, "2024-12-26", None),
        (3, 0, 0, None, None),
    ]
    assert collect_sorted_rows(jobs.product_margin(spark, shop)) == [
        (1, 10, "90.00", "40.00", "50.00", pytest.approx(5 / 9)),
        (2, 3, "50.00", None, None, None),
    ]


def test_return_reasons_and_payment_methods_are_normalized(spark, shop):
    assert collect_sorted_rows(jobs.return_reasons_by_category(spark, shop)) == [
        ("kitchen", None, 1, 1, "20.00", 0.25),
        ("kitchen", "broken", 2, 3, "40.00", 0.75),
    ]
    assert collect_sorted_rows(jobs.order_value_by_payment_method(spark, shop)) == [
        ("2023-12", "completed", "card", 1, 0, 1, "30.00", "2.00"),
        ("2024-12", "completed", None, 1, 0, 1, "40.00", "3.00"),
        ("2024-12", "completed", "card", 2, 0, 2, "70.00", "3.00"),
        ("2024-12", "lost", "", 1, 1, 1, "0.00", "0.00"),
    ]


def test_load_counts_first_violation_per_row_and_report_lists_all(spark, shop):
    assert collect_sorted_rows(jobs.commerce_tables_load(spark, shop)) == [
        ("order_items", "loaded", 7),
        ("order_items", "price_not_negative", 1),
        ("order_items", "quantity_positive", 1),
        ("products", "loaded", 2),
        ("products", "price_positive", 1),
        ("shop_orders", "loaded", 4),
        ("shop_orders", "status_allowed", 1),
    ]
    assert collect_sorted_rows(
        jobs.commerce_constraint_violations(spark, shop), "row_key", "rule_name"
    ) == [
        (3, "price_positive"),
        (5, "status_allowed"),
        (8, "quantity_positive"),
        (9, "order_exists"),
        (9, "price_not_negative"),
    ]


def test_scd2_history_ignores_invalid_and_no_op_updates(spark, shop):
    assert collect_sorted_rows(
        jobs.product_update_rejects(spark, shop), "update_id", "reason"
    ) == [(4, "price_positive")]
    history_df = jobs.product_dimension_history(spark, shop)
    changed_at = "2024-12-26 00:00:00"
    columns = ("version_number", "price", "valid_from", "valid_to", "is_current")
    assert collect_sorted_rows(history_df.filter("product_id = 1"), *columns) == [
        (1, "10.00", None, changed_at, False),
        (2, "8.00", changed_at, changed_at, False),
        (3, "9.00", changed_at, None, True),
    ]


def test_order_line_uses_latest_price_at_or_before_order_time(spark, shop):
    priced_df = jobs.order_lines_at_list_price(spark, shop)
    assert collect_sorted_rows(
        priced_df, "order_item_id", "list_price", "price_source", "discount_amount"
    ) == [
        (1, None, "unknown", None),
        (2, "12.00", "history", "8.00"),
        (3, "10.00", "history", "10.00"),
        (4, "9.00", "history", "-1.00"),
        (5, "9.00", "history", "-1.00"),
        (6, "20.00", "product", "10.00"),
        (7, "20.00", "product", "0.00"),
        (8, "20.00", "product", "0.00"),
        (9, None, "unknown", None),
    ]


def test_order_line_arrival_deadlines_are_inclusive(spark, shop):
    expected = [("2023-12", 1, 1, 1, 1, 1), ("2024-12", 6, 2, 3, 4, 5)]
    assert collect_sorted_rows(jobs.order_line_arrival_times(spark, shop)) == expected


def test_reactivated_customer_stays_in_original_cohort(spark, shop):
    assert collect_sorted_rows(jobs.customer_cohort_retention(spark, shop)) == [
        ("2023-12", 0, 1, 1, 1, "30.00", 1.0),
        ("2023-12", 12, 1, 1, 1, "40.00", 1.0),
        ("2024-12", 0, 1, 1, 2, "70.00", 1.0),
    ]


def test_product_is_counted_once_per_basket(spark, shop):
    assert collect_sorted_rows(jobs.products_bought_together(spark, shop)) == [
        (1, 2, 2, 4, 2, 0.5, 1.0, 1.0)
    ]


def test_product_pairs_are_exact_with_skewed_basket_sizes(spark, tmp_path):
    baskets = [
        range(600),
        range(580, 900),
        *([n, n * 7 % 900, n * 11 % 900] for n in range(900)),
    ]
    add_parquet_file(
        tmp_path,
        ORDERS,
        [(order_id, 1, "2024-01-01", "completed") for order_id in range(len(baskets))],
    )
    order_items = [
        (order_id * 1000 + line_index, order_id, product_id, 1, "1.00")
        for order_id, product_ids in enumerate(baskets)
        for line_index, product_id in enumerate(product_ids)
    ]
    data_dir = add_parquet_file(tmp_path, ORDER_ITEMS, order_items)
    assert_matches_sql(
        jobs.products_bought_together(spark, data_dir),
        data_dir,
        expected_sql.PRODUCTS_BOUGHT_TOGETHER,
    )


@pytest.mark.parametrize(
    ("rise", "trend"), [(1, (75.0, 5.0, 1.0)), (0, (10.0, 0.0, None))]
)
def test_trend_slope_is_per_calendar_day_and_requires_fourteen_sales_days(
    spark, tmp_path, rise, trend
):
    data_dir = write_single_product_sales(
        tmp_path, {date(2024, 3, 1) + timedelta(2 * n): 1 + rise * n for n in range(14)}
    )
    assert collect_sorted_rows(jobs.product_revenue_trend(spark, data_dir)) == [
        pytest.approx((1, 14, *trend))
    ]
    assert jobs.product_revenue_trend(spark, data_dir, fewest_days=15).isEmpty()
