"""Test the claims jobs with hand-computed cases and invariants. All data is synthetic."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martkit.operators.validation import LoadValidationError
from martkit.plans.claims import expected_sql, jobs, patients
from martkit.plans.claims.schema import (
    CLAIMS,
    CLAIMS_RAW,
    DEMOGRAPHICS_RAW,
    PAYMENTS_RAW,
)
from martkit.sources.readers import read_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    collect_rows,
)


def test_removes_duplicates_and_quarantines_all_rows_of_a_conflicting_id(
    spark, tmp_path
):
    raw_rows = [
        ("copy", "P", "2024-03-07", None, None, "1480.75"),
        (" copy ", "P", "3/7/2024 0:0:0", " ", "", "$1,480.754"),
        ("clash", "P", "2024-03-07"),
        ("clash", "P", "2024-03-07"),
        ("clash", "P", "never"),
        ("spared", "P"),
        ("spared", " "),
        ("spared", "P", None, "t" * 101),
    ]
    data_dir = add_parquet_file(tmp_path, CLAIMS_RAW, raw_rows)
    assert collect_sorted_rows(jobs.claims_clean_load(spark, data_dir), "claim_id") == [
        ("copy",),
        ("spared",),
    ]
    assert collect_sorted_rows(
        jobs.claims_quarantine(spark, data_dir), "claim_id", "reason"
    ) == [
        *[("clash", "conflicting_id")] * 3,
        ("spared", "missing_id"),
        ("spared", "too_long"),
    ]


def test_failed_strict_load_preserves_existing_table(spark, odd_data, tmp_path):
    valid_data_dir = add_parquet_file(tmp_path, CLAIMS_RAW, [("C", "P")] * 2)
    output_dir = str(tmp_path / "out")
    jobs.claims_clean_load(spark, valid_data_dir, output_dir, strict=True)
    with pytest.raises(LoadValidationError, match="conflicting_id"):
        jobs.claims_quarantine(spark, odd_data, output_dir, strict=True)
    assert collect_rows(read_table(spark, output_dir, CLAIMS), "claim_id") == [("C",)]


def test_out_of_range_age_is_quarantined_regardless_of_digit_count(spark, tmp_path):
    data_dir = add_parquet_file(
        tmp_path, DEMOGRAPHICS_RAW, [("a", "255"), ("b", "52.0"), ("c", "9" * 400)]
    )
    assert collect_rows(
        jobs.demographics_clean_load(spark, data_dir, data_dir), "age"
    ) == [(255,)]
    quarantine_df = read_table(spark, data_dir, DEMOGRAPHICS_RAW.quarantine)
    assert collect_rows(quarantine_df, "reason") == [("age_out_of_range",)] * 2


def test_payment_total_is_null_when_amount_column_is_missing(spark, tmp_path):
    data_dir = add_parquet_file(
        tmp_path, PAYMENTS_RAW, pa.table({"claim_id": ["C"], "payer": ["Fund"]})
    )
    assert collect_rows(jobs.patient_payment_total(spark, data_dir)) == [(None,)]


def test_age_band_bounds_are_inclusive(spark):
    bounds = {"00-17": (0, 17), "18-34": (18, 34), "35-49": (35, 49), "50-64": (50, 64)}
    cases = [(age, band) for band, ages in bounds.items() for age in ages]
    cases += [(65, "65+"), (None, "Unknown")]
    df = spark.createDataFrame(cases, "age short, band string")
    assert collect_rows(df.select("age", patients.age_band("age"))) == cases


def test_approved_and_denied_flags_are_not_complementary(spark):
    cases = {
        (10, "pending"): (1, 0),
        (10, None): (1, 0),
        (10, "Denied"): (0, 1),
        (0, "approved"): (0, 1),
        (None, "denied"): (0, 1),
        (None, "approved"): (0, 0),
        (-5, "approved"): (0, 0),
    }
    df = spark.createDataFrame(list(cases), "amount int, status string")
    flags_df = df.select(
        patients.is_approved(*df.columns), patients.is_denied(*df.columns)
    )
    assert collect_rows(flags_df) == list(cases.values())


def test_reports_group_case_insensitively_and_are_sorted(spark, tmp_path):
    raw_rows = [
        ("1", "P", "2024-02-01", "lab", "px", None, "Approved", "7"),
        ("2", "P", "1/5/2024", "Lab", "PX", None, "approved", "5"),
        ("3", "P", "soon", "LAB", "A", None, "denied", "12"),
        ("4", "P", "2024-02-09", None, None, None, "approved", "12"),
        ("5", "P", "2024-02-09", "Care", "B", None, "approved", None),
    ]
    data_dir = add_parquet_file(tmp_path, CLAIMS_RAW, raw_rows)
    expected_approved = [(None, "12.00"), ("Lab", "12.00"), ("Care", None)]
    assert collect_rows(jobs.approved_by_service(spark, data_dir)) == expected_approved
    assert collect_rows(jobs.monthly_claims(spark, data_dir)) == [
        (None, 1),
        ("2024-01", 1),
        ("2024-02", 3),
    ]
    assert collect_rows(jobs.service_mix(spark, data_dir))[0] == ("LAB", 3)
    top_procedures_df = jobs.top_procedures(spark, data_dir)
    assert collect_rows(top_procedures_df, "procedure_code") == [
        (None,),
        ("A",),
        ("PX",),
        ("B",),
    ]
    assert collect_rows(jobs.top_procedures(spark, data_dir, status="denied")) == [
        ("A", 1, None, "12.00")
    ]


def test_cleaning_is_idempotent_and_reporting_reads_cleaned_tables(
    spark, odd_data, tmp_path
):
    output_dir = str(tmp_path)
    for _ in range(2):
        cleaning_summary_df = jobs.claims_cleaning_run(spark, odd_data, output_dir)
        assert_matches_sql(
            cleaning_summary_df, odd_data, expected_sql.CLAIMS_CLEANING_RUN
        )
    catalog_claims_df = spark.table(f"{jobs.DATABASE}.{CLAIMS.name}")
    assert_matches_sql(catalog_claims_df, odd_data, expected_sql.CLAIMS_CLEAN_LOAD)
    reporting_summary_df = jobs.claims_reporting_run(
        spark, "no raw tables needed", output_dir, clean_dir=output_dir
    )
    assert_matches_sql(
        reporting_summary_df, odd_data, expected_sql.CLAIMS_REPORTING_RUN
    )
    assert_matches_sql(
        spark.table(jobs.ENRICHED_VIEW), odd_data, expected_sql.CLAIMS_DEMOGRAPHICS
    )
    report_paths = sorted(tmp_path.glob("reports/*.parquet"))
    assert len(report_paths) == 8
    for report_path in report_paths:
        sql = getattr(expected_sql, report_path.stem.upper()).removesuffix("LIMIT 50")
        assert_matches_sql(spark.read.parquet(str(report_path)), odd_data, sql)
    assert (
        pq.read_table(tmp_path / "reports/claims_duplicate_ids.parquet").num_rows > 50
    )
    assert jobs.claims_duplicate_ids(spark, odd_data).count() == 50
    ranking = pq.read_table(tmp_path / "reports/approved_by_service.parquet")
    amounts = [
        amount or Decimal("-Infinity")
        for amount in ranking["approved_amount"].to_pylist()
    ]
    assert amounts == sorted(amounts, reverse=True)
