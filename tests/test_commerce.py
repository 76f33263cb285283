"""Example-based and invariant tests for the commerce warehouse."""

import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from martkit.operators.validation import LoadValidationError
from martkit.plans.commerce import dashboard, expected_sql, jobs
from martkit.plans.commerce.schema import (
    DASHBOARD_EXTRACT,
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from martkit.sources.ledger import Ledger
from martkit.sources.readers import read_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    collect_rows,
    write_single_product_sales,
)

MARCH_10 = date(2024, 3, 10)


@pytest.fixture
def ramp(spark, tmp_path):
    return write_single_product_sales(
        tmp_path / "ramp", {date(2024, 3, day): day for day in range(1, 11)}
    )


def collect_averages_by_day(mart_df):
    rows = collect_sorted_rows(
        mart_df, "metric_date", "avg_7d_revenue", "inventory_days"
    )
    return {
        int(day[-2:]): f"{average} {inventory_days}"
        for day, average, inventory_days in rows
    }


def test_daily_load_truncates_average_windows_and_audit_detects_drift(
    spark, ramp, tmp_path
):
    output_dir = str(tmp_path / "out")
    full_averages = collect_averages_by_day(
        jobs.product_performance_backfill(spark, ramp, output_dir)
    )
    assert (full_averages[1], full_averages[2]) == ("10.00 100.0", "15.00 66.7")
    assert (full_averages[7], full_averages[10]) == ("40.00 25.0", "70.00 14.3")
    truncated_averages = {
        3: "25.00 40.0",
        4: "30.00 33.3",
        5: "35.00 28.6",
        6: "40.00 25.0",
        7: "45.00 22.2",
    }
    for _ in range(2):
        loaded_df = jobs.product_performance_daily_load(
            spark, ramp, output_dir, MARCH_10
        )
        assert collect_averages_by_day(loaded_df) == full_averages | truncated_averages
    drift_df = jobs.mart_drift_audit(spark, ramp, output_dir)
    assert collect_sorted_rows(drift_df, "metric_date", "finding") == [
        (f"2024-03-0{day}", "average_differs") for day in truncated_averages
    ]


def test_yesterday_load_writes_one_day_and_preserves_other_days(spark, ramp, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.product_performance_yesterday_load(spark, ramp, output_dir, date(2024, 3, 2))
    mart_df = jobs.product_performance_yesterday_load(spark, ramp, output_dir, MARCH_10)
    assert collect_averages_by_day(mart_df) == {1: "10.00 100.0", 9: "60.00 16.7"}


def test_growth_lags_by_rows_and_uses_history_outside_view(spark, tmp_path):
    data_dir = write_single_product_sales(
        tmp_path, {MARCH_10 - timedelta(2 * n): 400 - n for n in range(400)}
    )
    dashboard_df = jobs.dashboard_latest_rows(spark, data_dir, count=2)
    assert collect_rows(dashboard_df, "metric_date", "wow_growth", "yoy_growth") == [
        ("2024-03-10", "0.017812", "10.428571"),
        ("2024-03-08", "0.017857", "10.735294"),
    ]
    jobs.product_performance_7d(spark, data_dir, run_date=MARCH_10)
    counts_df = spark.sql(
        f"SELECT count(*), count(yoy_growth) FROM {jobs.LAST_WEEK_VIEW}"
    )
    assert collect_rows(counts_df) == [(4, 4)]


def test_status_flags_follow_priority_order(spark):
    cases = {
        ("0.1001", "99.0"): "High Returns",
        ("0.1000", "60.1"): "Overstocked",
        (None, "6.9"): "Low Stock",
        ("0.1000", "60.0"): "Normal",
        ("0", "7.0"): "Normal",
        (None, None): "Normal",
    }
    values = [tuple(text and Decimal(text) for text in pair) for pair in cases]
    df = spark.createDataFrame(values, "rate decimal(5,4), days decimal(5,1)")
    flags = collect_rows(df.select(dashboard.status_flag("rate", "days")))
    assert flags == [(flag,) for flag in cases.values()]


def test_revenue_overflow_fails_backfill_and_leaves_mart_unchanged(
    spark, ramp, tmp_path
):
    output_dir = str(tmp_path / "out")
    original_rows = collect_sorted_rows(
        jobs.product_performance_backfill(spark, ramp, output_dir)
    )
    data_dir = write_single_product_sales(
        tmp_path, {MARCH_10: 101}, price="99999999.99"
    )
    with pytest.raises(PySparkException, match="gross_revenue does not fit"):
        jobs.product_performance_backfill(spark, data_dir, output_dir)
    assert collect_sorted_rows(read_table(spark, output_dir, MART)) == original_rows


@pytest.mark.parametrize("runs_per_step", [1, 4])
def test_catch_up_resumes_at_first_unfinished_run(
    spark, odd_data, tmp_path, monkeypatch, runs_per_step
):
    attempted_days = []
    original_record = Ledger.record

    def record_with_one_failure(ledger, run_date):
        attempted_days.append(run_date.day)
        if attempted_days == [22, 23, 24, 25, 26, 27]:
            raise InterruptedError
        original_record(ledger, run_date)

    def run_catch_up():
        return jobs.product_performance_catch_up(
            spark, odd_data, str(tmp_path), runs_per_step=runs_per_step
        )

    monkeypatch.setattr(Ledger, "record", record_with_one_failure)
    with pytest.raises(InterruptedError):
        run_catch_up()
    for _ in range(2):
        assert_matches_sql(
            run_catch_up(), odd_data, expected_sql.PRODUCT_PERFORMANCE_CATCH_UP
        )
    assert attempted_days[6:] == [27, 28, 29, 30, 31]


def test_warehouse_build_is_idempotent_and_accounts_for_every_row(
    spark, odd_data, tmp_path
):
    output_dir = str(tmp_path)
    jobs.product_performance_backfill(spark, odd_data, output_dir)
    for _ in range(2):
        result_df = jobs.commerce_warehouse_build(spark, odd_data, output_dir)
        assert_matches_sql(result_df, odd_data, expected_sql.COMMERCE_WAREHOUSE_BUILD)
    for spec in (PRODUCTS, ORDERS, ORDER_ITEMS):
        loaded_df = spark.table(f"{jobs.DATABASE}.{spec.name}").select(*spec.columns)
        quarantine_df = read_table(spark, output_dir, spec.quarantine).drop("reason")
        assert collect_sorted_rows(
            loaded_df.union(quarantine_df)
        ) == collect_sorted_rows(read_table(spark, odd_data, spec))
    mart_df = spark.table(f"{jobs.DATABASE}.{MART.name}")
    assert spark.table(jobs.DASHBOARD_VIEW).count() == mart_df.count()


def test_strict_mode_raises_on_violations_and_accepts_valid_tables(
    spark, odd_data, ramp
):
    for job in (jobs.commerce_constraint_report, jobs.commerce_warehouse_build):
        with pytest.raises(LoadValidationError, match="status_allowed"):
            job(spark, odd_data, strict=True)
    assert jobs.commerce_constraint_report(spark, ramp, strict=True).count() == 11


@pytest.mark.parametrize(
    "job", [jobs.commerce_warehouse_build, jobs.product_insert_defaults]
)
def test_raw_tables_are_never_overwritten(spark, ramp, job):
    with pytest.raises(ValueError, match="another output folder"):
        job(spark, ramp, f"file:{ramp}/")
    assert read_table(spark, ramp, PRODUCTS).count() == 1


def test_export_writes_standard_csv_and_overwrites_previous_extract(
    spark, odd_data, ramp, tmp_path
):
    output_dir = tmp_path / "out"
    jobs.dashboard_csv_export(spark, ramp, str(output_dir))
    exported_rows = collect_rows(
        jobs.dashboard_csv_export(spark, odd_data, str(output_dir))
    )
    records = []
    for path in output_dir.glob("dashboard_extract.csv/*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == DASHBOARD_EXTRACT.columns
        records += rows
    expected = [
        ["" if value is None else str(value) for value in row] for row in exported_rows
    ]
    assert sorted(records) == sorted(expected)
    assert "Kettle" not in {name for _, name, *_ in records}


def test_dimension_merge_updates_timestamps_only_when_values_change(spark, tmp_path):
    def make_update(update_id, product_id, name, day):
        return (
            update_id,
            product_id,
            name,
            "Toys",
            "5.00",
            None,
            None,
            None,
            f"2025-01-0{day}",
        )

    created_at = "2020-01-01 00:00:00"
    updated_at = "2030-01-01 00:00:00"
    products = [
        (key, "Old", "Toys", "5.00", None, None, None, created_at, updated_at)
        for key in (1, 2, 3)
    ]
    updates = [
        make_update(1, 1, "Old", 1),
        *(
            make_update(2, 2, "New", 2),
            make_update(3, 2, "New", 3),
            make_update(4, 2, None, 4),
        ),
        *(make_update(6, 3, "Old", 5), make_update(5, 3, "old", 5)),
        *(
            make_update(7, 4, "Fresh", 6),
            make_update(7, 4, "Fresh", 6),
            make_update(8, 4, "Fresh", 7),
        ),
    ]
    add_parquet_file(tmp_path / "in", PRODUCTS, products)
    data_dir = add_parquet_file(tmp_path / "in", PRODUCT_UPDATES, updates)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        merged_df = jobs.product_dimension_merge(spark, data_dir, output_dir)
        assert collect_sorted_rows(
            merged_df, "product_id", "product_name", "created_at", "updated_at"
        ) == [
            (1, "Old", created_at, updated_at),
            (2, "New", created_at, "2025-01-02 00:00:00"),
            (3, "Old", created_at, "2025-01-05 00:00:00"),
            (4, "Fresh", "2025-01-06 00:00:00", None),
        ]
    quarantine_df = read_table(spark, output_dir, PRODUCT_UPDATES.quarantine)
    assert collect_rows(quarantine_df, "update_id", "reason") == [(4, "missing_value")]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.product_dimension_merge, expected_sql.PRODUCT_DIMENSION_MERGE),
        (jobs.product_insert_defaults, expected_sql.PRODUCT_INSERT_DEFAULTS),
    ],
    ids=["merge", "insert"],
)
def test_product_feed_load_is_idempotent(spark, odd_data, tmp_path, job, sql):
    job(spark, odd_data, str(tmp_path))
    assert_matches_sql(job(spark, odd_data, str(tmp_path)), odd_data, sql)
