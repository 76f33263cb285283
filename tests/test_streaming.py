"""Test that streaming output matches the batch result after each micro-batch and restart."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from martkit.plans.claims import expected_sql as claims_sql
from martkit.plans.claims.jobs import claims_clean_load
from martkit.plans.claims.schema import CLAIMS_RAW, PAYMENTS_RAW
from martkit.plans.commerce import expected_sql as commerce_sql
from martkit.plans.commerce import jobs as commerce_jobs
from martkit.plans.commerce.schema import (
    MART,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from martkit.plans.market import expected_sql as market_sql
from martkit.plans.market.schema import PRICE_BARS
from martkit.plans.racing import expected_sql as racing_sql
from martkit.plans.racing.schema import LAPS
from martkit.plans.webshop import expected_sql as webshop_sql
from martkit.plans.webshop.schema import EXPORT_LINES
from martkit.sources.ledger import Ledger
from martkit.sources.readers import read_table, table_path
from martkit.sources.spec import TableSpec
from martkit.sources.tables import Table
from martkit.streaming import claims, commerce, market, racing, webshop
from martkit.streaming.intake import stream_quarantine_spec
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    write_single_product_sales,
    stopped_at,
)


@dataclass
class StreamingCase:
    job: Callable
    sql: str
    streamed: tuple[TableSpec, ...]
    complete: tuple[TableSpec, ...] = ()
    quarantine_sql: str | None = None


STREAMING_CASES = [
    StreamingCase(
        commerce.stream_daily_sales, commerce_sql.DAILY_SALES, (ORDERS, ORDER_ITEMS)
    ),
    StreamingCase(
        commerce.stream_mart_refresh,
        commerce_sql.PRODUCT_PERFORMANCE_BACKFILL,
        (ORDER_ITEMS,),
        complete=(ORDERS, PRODUCTS),
    ),
    StreamingCase(
        commerce.stream_product_dimension,
        commerce_sql.PRODUCT_DIMENSION_MERGE,
        (PRODUCT_UPDATES,),
        complete=(PRODUCTS,),
        quarantine_sql=commerce_sql.PRODUCT_UPDATE_REJECTS,
    ),
    StreamingCase(
        claims.stream_claims_intake,
        claims_sql.CLAIMS_CLEAN_LOAD,
        (CLAIMS_RAW,),
        quarantine_sql=claims_sql.CLAIMS_QUARANTINE,
    ),
    StreamingCase(
        claims.stream_payment_totals,
        claims_sql.PAYMENT_TOTALS_BY_PAYER,
        (PAYMENTS_RAW,),
    ),
    StreamingCase(
        market.stream_price_trend, market_sql.LATEST_PRICE_TREND, (PRICE_BARS,)
    ),
    StreamingCase(racing.stream_lap_leaderboard, racing_sql.LAP_LEADERBOARD, (LAPS,)),
    StreamingCase(
        webshop.stream_regional_sales,
        webshop_sql.REGIONAL_DAILY_SALES,
        (EXPORT_LINES,),
        quarantine_sql=webshop_sql.ONLINE_SALES_REJECTS,
    ),
]


def split_into_batches(source_dir: str, spec: TableSpec, num_batches: int) -> list:
    arrow_table = pq.read_table(table_path(source_dir, spec))
    shuffled_indices = Random(1).sample(range(len(arrow_table)), len(arrow_table))
    return [
        arrow_table.take(shuffled_indices[i::num_batches]) for i in range(num_batches)
    ]


@pytest.mark.parametrize("case", STREAMING_CASES, ids=lambda case: case.job.__name__)
def test_stream_matches_batch_result_across_restarts(spark, odd_data, tmp_path, case):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for spec in case.complete:
        add_parquet_file(landing_dir, spec, *split_into_batches(odd_data, spec, 1))
    pending_batches = {
        spec: split_into_batches(odd_data, spec, 4) for spec in case.streamed
    }

    def write_next_batch():
        for spec, batches in pending_batches.items():
            add_parquet_file(landing_dir, spec, batches.pop())

    def run_stream():
        return case.job(spark, landing_dir, output_dir)

    write_next_batch()
    assert_matches_sql(run_stream(), landing_dir, case.sql)
    write_next_batch()
    with stopped_at(Ledger, "record"):
        run_stream()
    write_next_batch()
    # Crash with both batches recorded as received and the first merged but not marked complete.
    with stopped_at(Ledger, "record", call=3):
        run_stream()
    write_next_batch()
    for _ in range(2):
        assert_matches_sql(run_stream(), odd_data, case.sql)
    if case.quarantine_sql:
        quarantine_df = read_table(
            spark, output_dir, stream_quarantine_spec(case.streamed[0])
        )
        assert_matches_sql(quarantine_df, odd_data, case.quarantine_sql)


@pytest.mark.parametrize("case", STREAMING_CASES, ids=lambda case: case.job.__name__)
def test_empty_stream_produces_empty_table(spark, empty_data, tmp_path, case):
    assert_matches_sql(case.job(spark, empty_data, str(tmp_path)), empty_data, case.sql)


def test_truncated_table_is_rebuilt_from_journal(spark, odd_data, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for orders, order_items in zip(
        split_into_batches(odd_data, ORDERS, 3),
        split_into_batches(odd_data, ORDER_ITEMS, 3),
    ):
        add_parquet_file(landing_dir, ORDERS, orders)
        add_parquet_file(landing_dir, ORDER_ITEMS, order_items)
        Table(spark, output_dir, commerce.DAILY_SALES).clear()
        totals_df = commerce.stream_daily_sales(spark, landing_dir, output_dir)
    assert_matches_sql(totals_df, odd_data, commerce_sql.DAILY_SALES)


def test_claims_stream_rejects_table_partitioned_by_batch_load(
    spark, odd_data, tmp_path
):
    claims_clean_load(spark, odd_data, str(tmp_path))
    with pytest.raises(ValueError, match="partitioned differently"):
        claims.stream_claims_intake(spark, odd_data, str(tmp_path))


def test_stream_does_not_double_count_backfilled_rows(spark, odd_data, tmp_path):
    commerce_jobs.product_performance_backfill(
        spark, odd_data, str(tmp_path), date(2024, 12, 26)
    )
    mart_df = commerce.stream_mart_refresh(spark, odd_data, str(tmp_path))
    assert_matches_sql(mart_df, odd_data, commerce_sql.PRODUCT_PERFORMANCE_BACKFILL)


def test_interleaved_backfill_stream_and_daily_load_keep_mart_consistent(
    spark, tmp_path
):
    shop_dir = write_single_product_sales(
        tmp_path / "shop", {date(2024, 3, day): 8 for day in range(1, 11)}
    )
    output_dir = str(tmp_path / "out")
    first_late_item = (90, 2, 1, 1, "10.00")
    second_late_item = (91, 9, 1, 2, "10.00")

    def run_stream(*order_items):
        landing_dir = add_parquet_file(tmp_path / "landing", ORDER_ITEMS, order_items)
        return collect_metrics(
            commerce.stream_mart_refresh(spark, landing_dir, output_dir, shop_dir)
        )

    def run_daily_load():
        return collect_metrics(
            commerce_jobs.product_performance_daily_load(
                spark, shop_dir, output_dir, date(2024, 3, 10), 20
            )
        )

    def collect_metrics(mart_df):
        return [
            " ".join(row[1:])
            for row in collect_sorted_rows(
                mart_df, "metric_date", "gross_revenue", "avg_7d_revenue"
            )
        ]

    commerce_jobs.product_performance_backfill(spark, shop_dir, output_dir)
    expected = [
        *["80.00 80.00"] * 2,
        "90.00 83.33",
        "80.00 82.50",
        "80.00 82.00",
        "80.00 81.67",
    ]
    expected += ["80.00 81.43"] * 3
    assert (
        run_stream(first_late_item)
        == run_daily_load()
        == run_stream(first_late_item, first_late_item)
        == [*expected, "80.00 80.00"]
    )
    add_parquet_file(shop_dir, ORDER_ITEMS, [first_late_item, second_late_item])
    assert (
        run_daily_load() == run_stream(second_late_item) == [*expected, "100.00 82.86"]
    )


@pytest.mark.parametrize(
    "case",
    [*STREAMING_CASES[:4], STREAMING_CASES[6]],
    ids=lambda case: case.job.__name__,
)
def test_single_row_batch_scans_only_affected_partitions(
    spark, tiny_data, tmp_path, case
):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    partition_counts = []
    for spec in (*case.complete, *case.streamed):
        (rows,) = split_into_batches(tiny_data, spec, 1)
        add_parquet_file(
            landing_dir, spec, rows[1:] if spec == case.streamed[-1] else rows
        )
    case.job(spark, landing_dir, output_dir)
    original_scan = Table._scan_partitions

    def spy_on_scan(table, values):
        partition_counts.append(len(values))
        return original_scan(table, values)

    add_parquet_file(landing_dir, case.streamed[-1], rows[:1])
    with patch.object(Table, "_scan_partitions", spy_on_scan):
        assert_matches_sql(
            case.job(spark, landing_dir, output_dir), landing_dir, case.sql
        )
    # An order line affects the next six sales days' averages, each possibly in a different month.
    assert partition_counts[0] == 1 and max(partition_counts) <= (
        7 if case is STREAMING_CASES[1] else 1
    )


def test_mart_refresh_prunes_distant_months_for_product_with_daily_sales(
    spark, tmp_path
):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    shop_dir = write_single_product_sales(tmp_path / "shop", dict.fromkeys(days, 1))
    output_dir = tmp_path / "out"
    commerce_jobs.product_performance_backfill(spark, shop_dir, str(output_dir))
    # Corrupt these files so the test fails if their partitions are read.
    for file in output_dir.glob(f"{MART.name}.parquet/*=20240[17]/part-*"):
        file.write_bytes(b"unreadable")
    landing_dir = add_parquet_file(
        tmp_path / "landing", ORDER_ITEMS, [(900, 100, 1, 7, "10.00")]
    )
    commerce.stream_mart_refresh(spark, landing_dir, str(output_dir), shop_dir)
    april_df = spark.read.parquet(
        f"{output_dir}/{MART.name}.parquet/metric_date_month=202404"
    )
    updated_dates = collect_sorted_rows(
        april_df.filter("avg_7d_revenue = 20"), "metric_date"
    )
    assert updated_dates == [(str(day),) for day in days[100:107]]


def test_conflicting_claim_is_permanently_quarantined(spark, tmp_path):
    # This claim is synthetic test data.
    original_claim = ("C", "P", "2024-01-05")
    conflicting_claim = ("C", "P", "2024-02-05")
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    steps = (
        (original_claim, 1, 0),
        (original_claim, 1, 0),
        (conflicting_claim, 0, 3),
        (original_claim, 0, 4),
    )
    for row, clean_count, quarantine_count in steps:
        clean_df = claims.stream_claims_intake(
            spark, add_parquet_file(landing_dir, CLAIMS_RAW, [row]), output_dir
        )
        quarantine_df = read_table(
            spark, output_dir, stream_quarantine_spec(CLAIMS_RAW)
        )
        assert (clean_df.count(), quarantine_df.count()) == (
            clean_count,
            quarantine_count,
        )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out put é 100%")
    market.stream_price_trend(
        spark,
        add_parquet_file(landing_dir, PRICE_BARS, [("new", "2024-01-05")]),
        output_dir,
    )
    existing_files = set(landing_dir.rglob("*/*.parquet"))
    add_parquet_file(landing_dir, PRICE_BARS, [("old", "2020-01-05")])
    (late_file,) = set(landing_dir.rglob("*/*.parquet")) - existing_files
    os.utime(late_file, (10**9, 10**9))
    trend_df = market.stream_price_trend(spark, str(landing_dir), output_dir)
    assert collect_sorted_rows(trend_df, "ticker") == [("new",), ("old",)]
