"""Test profiling, incremental loads and reports on synthetic claims with hand-computed results."""

import pytest

from martkit.operators.validation import LoadValidationError
from martkit.plans.claims import jobs
from martkit.plans.claims.schema import (
    CLAIMS_RAW,
    DEMOGRAPHICS_RAW,
    DIAGNOSES_RAW,
    PAYMENTS_RAW,
)
from martkit.sources.tables import Table
from tests.support import (
    add_parquet_file,
    collect_sorted_rows,
    collect_rows,
    stopped_at,
    list_data_files,
)

BASE_CLAIM = ("C1", "P1", "2023-02-10", None, None, "100", "Approved", "80")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("claims")
    tables = {
        CLAIMS_RAW: [
            *(BASE_CLAIM, BASE_CLAIM, (" C1", *BASE_CLAIM[1:])),
            ("C2", "P1", "1/5/2024", None, None, "$50", "DENIED", None),
            ("C3", "P1", "2024-02-01", None, None, "n/a", "approved", "0"),
            ("C4", "p2", "2024-02-02", None, None, " ", None, None),
            ("C5", "P2", "2024-02-30"),
            *[(None, "P1")] * 2,
            (" ", "P1"),
        ],
        DEMOGRAPHICS_RAW: [
            ("P1", "65", None, None, "A"),
            ("P2", "70 yrs"),
            ("P3", ""),
            ("P4", "256"),
        ],
        DIAGNOSES_RAW: [
            *[("P1", "2024-3-7 9:05:30", " DX1", "Severe")] * 2,
            ("P1", "2024-04-01", "dx1", "mild"),
            ("P3", "soon", "DX1", None),
            ("P4", None, None, None),
            (" ", None, "DX1", None),
        ],
        PAYMENTS_RAW: [
            *[("C1", "2023-02-08", "Fund", "0.005")] * 2,
            ("C1", "2024-01-01", None, None),
            ("C2 ", None, None, "(3)"),
            ("c1", None, None, "-"),
            ("C1", None, "p" * 26, "9"),
        ],
    }
    for spec, rows in tables.items():
        add_parquet_file(data_dir, spec, rows)
    return str(data_dir)


def test_raw_ids_are_profiled_without_normalization(spark, raw):
    assert collect_rows(jobs.claims_null_ids(spark, raw)) == [(2,)]
    assert collect_rows(jobs.claims_duplicate_ids(spark, raw)) == [(None, 2), ("C1", 2)]
    assert collect_sorted_rows(
        jobs.claims_keys_with_spaces(spark, raw), "claim_id"
    ) == [(" ",), (" C1",)]
    assert collect_sorted_rows(jobs.claims_key_profile(spark, raw))[0] == (
        "claims_raw",
        "claim_id",
        10,
        2,
        1,
        2,
        7,
        5,
    )


def test_parse_report_counts_blank_parsed_and_failed_values(spark, raw):
    assert [
        row[1:] for row in collect_sorted_rows(jobs.claims_parse_failures(spark, raw))
    ] == [
        ("approved_amount", 6, 4, 0),
        ("billed_amount", 5, 4, 1),
        ("service_date", 3, 6, 1),
        ("age", 1, 2, 1),
        ("diagnosis_date", 2, 3, 1),
        ("patient_payment", 1, 4, 1),
        ("payment_date", 3, 3, 0),
    ]


def test_tables_without_primary_key_keep_duplicates_and_rows_with_unparseable_values(
    spark, raw
):
    assert collect_sorted_rows(
        jobs.diagnoses_clean_load(spark, raw).drop("diagnosis_date", "severity")
    ) == [
        *[("P1", "2024-03-07 09:05:30", "DX1")] * 2,
        ("P1", "2024-04-01 00:00:00", "dx1"),
        ("P3", None, "DX1"),
        ("P4", None, None),
    ]
    payments = collect_sorted_rows(
        jobs.payments_clean_load(spark, raw), "claim_id", "patient_payment"
    )
    assert payments == [
        ("C1", None),
        *[("C1", "0.01")] * 2,
        ("C2", "3.00"),
        ("c1", None),
    ]


def test_monthly_growth_compares_calendar_months(spark, raw):
    assert collect_sorted_rows(jobs.monthly_claims_growth(spark, raw)) == [
        ("2023-02", 1, None, None),
        ("2024-01", 1, None, None),
        ("2024-02", 2, "1.000000", "1.000000"),
    ]


def test_prevalence_counts_patients_not_diagnoses(spark, raw):
    expected = [("65+", "dx1", 1, 1, 2, 0.5), ("Unknown", "dx1", 1, 0, 1, 1.0)]
    assert collect_sorted_rows(jobs.diagnosis_prevalence(spark, raw)) == expected


def test_payments_are_reconciled_and_orphans_listed(spark, raw):
    assert collect_sorted_rows(jobs.claim_payment_reconciliation(spark, raw))[:4] == [
        ("C1", "80.00", 3, "0.02", "2023-02-08", "2024-01-01", -2, "none"),
        ("C2", None, 1, "3.00", None, None, None, "denied_paid"),
        ("C3", "0.00", 0, None, None, None, None, "approved_unpaid"),
        ("C4", None, 0, None, None, None, None, "none"),
    ]
    assert collect_sorted_rows(jobs.claims_orphan_references(spark, raw)) == [
        ("claim_patient", "p2", 1),
        ("diagnosis_patient", "P4", 1),
        ("payment_claim", "c1", 1),
    ]


def test_patient_year_summary_counts_each_claim_once(spark, raw):
    assert collect_sorted_rows(jobs.patient_year_summary(spark, raw)) == [
        ("P1", 2023, "65+", "A", 1, 0, "100.00", "80.00", "0.02", 0),
        ("P1", 2024, "65+", "A", 2, 2, "50.00", "0.00", "3.00", 1),
        ("P2", None, "65+", None, 1, 0, None, None, None, 0),
        ("P3", None, "Unknown", None, 0, 0, None, None, None, 1),
        ("P4", None, "Unknown", None, 0, 0, None, None, None, 0),
        ("p2", 2024, "Unknown", None, 1, 0, None, None, None, 0),
    ]


def test_append_rejects_revisions_and_is_idempotent_after_failure(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    revised_claim = (*BASE_CLAIM[:-1], None)
    jobs.claims_validated_append(
        spark, add_parquet_file(tmp_path / "1", CLAIMS_RAW, [BASE_CLAIM]), output_dir, 1
    )
    rows = [
        (" C1", *BASE_CLAIM[1:]),
        revised_claim,
        revised_claim,
        ("C2", "P"),
        ("C2 ", "P"),
        ("C3", "P"),
        ("C3", "Q"),
    ]
    second_batch_dir = add_parquet_file(
        tmp_path / "2", CLAIMS_RAW, [*rows, ("C1", None)]
    )
    files_before = list_data_files(output_dir)
    with stopped_at(Table, "append", call=2):
        jobs.claims_validated_append(spark, second_batch_dir, output_dir, 2)
    assert list_data_files(output_dir) == files_before
    for _ in range(2):
        claims_df = jobs.claims_validated_append(spark, second_batch_dir, output_dir, 2)
        columns = ("claim_id", "approved_amount", "delivery", "refused_rows")
        assert collect_sorted_rows(claims_df, *columns) == [
            ("C1", "80.00", 1, 2),
            ("C2", None, 2, 0),
        ]
    quarantine_df = spark.read.parquet(f"{output_dir}/claims_raw_quarantine.parquet")
    assert collect_sorted_rows(quarantine_df.groupBy("delivery", "reason").count()) == [
        (2, "conflicting_id", 2),
        (2, "missing_id", 1),
        (2, "refused_revision", 2),
    ]


def test_enriched_view_reflects_reloaded_claims(spark, raw, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.claims_reporting_run(spark, raw, output_dir)
    assert spark.table(jobs.ENRICHED_VIEW).count() == 5
    jobs.claims_clean_load(
        spark, add_parquet_file(tmp_path / "new", CLAIMS_RAW, [BASE_CLAIM]), output_dir
    )
    assert collect_rows(spark.table(jobs.ENRICHED_VIEW), "claim_id", "age") == [
        ("C1", 65)
    ]


def test_csv_columns_are_mapped_by_header_and_malformed_records_are_quarantined(
    spark, tmp_path
):
    malformed_lines = ["Fund,2024-01-05,C2,1,000", "cut off"]
    lines = [
        "payer,payment_date,claim_id,patient_payment",
        "Fund,2024-01-05,C1,5",
        *malformed_lines,
    ]
    (tmp_path / "payments_raw.csv").write_text("\n".join(lines))
    output_dir = str(tmp_path / "out")
    with pytest.raises(LoadValidationError, match=r"malformed_record \(2\)"):
        jobs.payments_clean_load(spark, str(tmp_path), output_dir, strict=True)
    assert collect_rows(
        jobs.payments_clean_load(spark, str(tmp_path), output_dir), "claim_id", "payer"
    ) == [("C1", "Fund")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/payments_raw_malformed.parquet")
    ) == [(line,) for line in malformed_lines]
