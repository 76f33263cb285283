"""Tests for physical plan properties that affect performance on large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, spark_partition_id, when

from martkit.cli import discover_jobs
from martkit.operators.validation import reject_keys
from martkit.plans.claims import jobs as claims
from martkit.plans.claims.schema import (
    CLAIMS_RAW,
    DEMOGRAPHICS_RAW,
    DIAGNOSES_RAW,
    PAYMENTS_RAW,
)
from martkit.plans.commerce import jobs as commerce
from martkit.plans.commerce import mart
from martkit.plans.commerce.sales import ShopTables
from martkit.plans.commerce.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from martkit.plans.market import jobs as market
from martkit.plans.racing import jobs as racing
from martkit.plans.racing.schema import LAPS, RESULTS
from martkit.plans.webshop import jobs as webshop
from martkit.sources.readers import read_table, table_path
from tests.support import collect_sorted_rows, get_executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE size thresholds, scaled down for the small test tables.
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
READ_ONLY_JOBS = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if "output_dir" not in job.__annotations__
    and job not in (commerce.mart_drift_audit, commerce.commerce_warehouse_publish)
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_single_partition_sort(
    spark, tiny_data, job
):
    df = job(spark, tiny_data)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_data):
    weekly_plan = get_executed_plan(
        commerce.product_performance_by_units(spark, tiny_data)
    )
    assert "GreaterThanOrEqual(order_date,2024-12-24T00:00)" in weekly_plan
    assert "return_reason" not in weekly_plan and "product_name" not in weekly_plan
    trend_plan = get_executed_plan(market.price_trend(spark, tiny_data, ["A", "B"]))
    assert (
        "In(ticker, [A,B])" in trend_plan
        and "LessThan(trade_date,2024-12-31)" in trend_plan
    )
    lookup_plan = get_executed_plan(racing.race_session_driver_laps(spark, tiny_data))
    assert lookup_plan.count("EqualTo(driver,QIL)") == 2


def test_archive_scans_use_partition_pruning(spark, tiny_data, tmp_path):
    for spec in (RESULTS, LAPS):
        writer = read_table(spark, tiny_data, spec).write.partitionBy("season")
        writer.parquet(table_path(str(tmp_path), spec))
    plan = get_executed_plan(racing.race_session_driver_laps(spark, str(tmp_path)))
    assert len(re.findall(r"PartitionFilters: \[[^]]*season#\d+ = 2024", plan)) == 2


def test_dashboard_shuffles_by_product_only_once(spark, tiny_data):
    plan = get_executed_plan(commerce.product_dashboard(spark, tiny_data))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(product_id#\d+L, \d+\)", plan)) == 1
    )
    assert plan.count("sum(gross_revenue") == 1


def test_export_lines_are_split_only_once(spark, tiny_data):
    assert (
        get_executed_plan(webshop.sales_trend(spark, tiny_data)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.fixture(scope="module")
def skewed_data(spark, small_data, tmp_path_factory) -> str:
    """Write multi-file tables where each skewed column has one hot key in about half the rows."""
    completed_df = read_table(spark, small_data, ORDERS).filter("status = 'completed'")
    (latest_order_id,) = completed_df.agg(max_by("order_id", "order_date")).first()
    hot_keys_by_table = {
        ORDER_ITEMS: {"order_id": latest_order_id, "product_id": 1},
        CLAIMS_RAW: {"patient_id": "MB000000000002", "service_date": "2024-01-01"},
        PAYMENTS_RAW: {"claim_id": "CL000000000003"},
        **dict.fromkeys((ORDERS, PRODUCTS, DEMOGRAPHICS_RAW, DIAGNOSES_RAW), {}),
    }
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    for spec, hot_keys in hot_keys_by_table.items():
        skewed_columns = {
            name: when(F.hash(lit(name), *spec.columns) % 2 == 0, hot_key).otherwise(
                col(name)
            )
            for name, hot_key in hot_keys.items()
        }
        df = read_table(spark, small_data, spec).withColumns(skewed_columns)
        df.repartition(4).write.parquet(table_path(data_dir, spec))
    return data_dir


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (commerce.daily_sales, 1),
        (commerce.category_revenue_rollup, 2),
        (commerce.order_item_orphans, 2),
        (commerce.product_performance_by_units, 1),
        (commerce.return_risk_model, 2),
        (commerce.commerce_constraint_report, 2),
        (claims.claims_demographics, 1),
        (claims.claims_latest_diagnosis, 1),
        (claims.payer_payment_delay, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_aqe_splits_skewed_join_partitions(spark, skewed_data, job, hot_joins):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        df = job(spark, skewed_data)
        df.collect()
    assert get_executed_plan(df).count("Join(skew=true)") == hot_joins


def test_partial_aggregation_precedes_every_shuffle_by_patient(spark, skewed_data):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(claims.denial_rates_by_segment(spark, skewed_data))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(patient_id.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in node for node in shuffle_inputs
    )


def test_daily_run_prunes_to_recent_month_partitions_regardless_of_ids(
    spark, odd_data, tmp_path
):
    commerce.commerce_tables_load(spark, odd_data, str(tmp_path))
    recent_tables = ShopTables.read(spark, str(tmp_path)).ordered(
        since=date(2024, 12, 23)
    )
    partition_columns = re.findall(
        r"PartitionFilters: \[[^]]*\((\w+)#\d+L >= 202412",
        get_executed_plan(mart.build_mart_rows(recent_tables)),
    )
    assert sorted(partition_columns) == ["order_date_month", "order_day_month"]


@pytest.mark.parametrize(
    "job", [commerce.product_performance_7d, commerce.dashboard_latest_rows]
)
def test_semi_join_filters_products_before_window_functions(
    spark, tiny_data, tmp_path, job
):
    commerce.product_performance_backfill(spark, tiny_data, str(tmp_path))
    derived_df = job(spark, tiny_data)
    stored_df = job(spark, tiny_data, str(tmp_path))
    assert all(
        "LeftSemi" in get_executed_plan(df).rpartition("Window [")[2]
        for df in (derived_df, stored_df)
    )
    assert collect_sorted_rows(derived_df) == collect_sorted_rows(stored_df)


def test_quarantine_join_spreads_hot_key_duplicates_across_partitions(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN 'bad' WHEN 1 THEN 'good' WHEN 2 THEN string(id) END AS key"
    df = spark.range(24_000, numPartitions=24).selectExpr(
        key_expr, "if(id % 4 = 3, 'no id', NULL) AS reason"
    )
    key_counts_df = df.groupBy("key").agg(count("*").alias("copies"))
    reason = when(col("key").isin("bad", "9998"), "conflict")
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        flagged_df = reject_keys(df, key_counts_df, ["key"], reason)
        task_counts_df = (
            flagged_df.groupBy(spark_partition_id(), "reason")
            .count()
            .toDF("task", "reason", "n")
        )
        assert (
            task_counts_df.groupBy("task").sum("n").agg(F.max("sum(n)")).first()[0]
            < 6000
        )
        assert collect_sorted_rows(
            task_counts_df.groupBy("reason").agg(F.sum("n").alias("n"))
        ) == [
            (None, 11_999),
            ("conflict", 6001),
            ("no id", 6000),
        ]
