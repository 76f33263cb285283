"""Entry points for the claims jobs.

Each job reads the raw tables from ``data_dir``. Load jobs write to ``output_dir``, or to a
temporary directory if it is omitted. Report jobs read the clean tables from ``clean_dir``, or clean
the raw tables on the fly if it is omitted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from martkit.operators.profiling import (
    count_null_keys,
    find_keys_with_spaces,
    find_duplicate_keys,
)
from martkit.operators.reuse import parallel_map
from martkit.operators.summaries import with_label_columns, union_by_name
from martkit.plans.claims import cleaning, patients, reconciliation, reports
from martkit.plans.claims.cleaning import CLAIMS, DEMOGRAPHICS, DIAGNOSES, PAYMENTS
from martkit.plans.claims.schema import PATIENT_YEARS
from martkit.sources.catalog import publish_view, register_table
from martkit.sources.folders import resolve_output_folder
from martkit.sources.loads import CleaningPipeline, LoadResult, receive
from martkit.sources.readers import read_table
from martkit.sources.tables import write_reports, overwrite_table

DATABASE = "claims_warehouse"
ENRICHED_VIEW = "vw_claims_demographics"


def _read_raw_tables(spark: SparkSession, data_dir: str) -> cleaning.RawTables:
    return {
        table.raw: read_table(spark, data_dir, table.raw)
        for table in cleaning.ALL_CLEANINGS
    }


def _load_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: CleaningPipeline,
    strict: bool,
) -> LoadResult:
    target_dir = resolve_output_folder(spark, output_dir)
    return table.load(
        receive(spark, data_dir, table.raw, target_dir, strict), target_dir, strict
    )


def _read_clean_table(
    spark: SparkSession, data_dir: str, clean_dir: str | None, table: CleaningPipeline
) -> DataFrame:
    if clean_dir is None:
        return table.clean_rows(read_table(spark, data_dir, table.raw))
    return read_table(spark, clean_dir, table.clean)


def claims_keys_with_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw claims whose claim ID or patient ID contains a space."""
    return find_keys_with_spaces(
        read_table(spark, data_dir, CLAIMS.raw), cleaning.ID_COLUMNS
    )


def claims_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw claims with a null ID, as a quick data quality check on a batch."""
    return count_null_keys(read_table(spark, data_dir, CLAIMS.raw), "claim_id")


def claims_duplicate_ids(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the most frequently duplicated raw claim IDs, without normalizing them."""
    return _duplicate_claim_ids(read_table(spark, data_dir, CLAIMS.raw)).limit(count)


def _duplicate_claim_ids(raw_claims: DataFrame) -> DataFrame:
    return find_duplicate_keys(raw_claims, ["claim_id"]).orderBy(
        desc("copies"), "claim_id"
    )


def claims_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile candidate keys by counting null, blank, space-containing and distinct raw IDs."""
    return cleaning.profile_ids(_read_raw_tables(spark, data_dir))


def claims_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates, amounts and ages that fail to parse during cleaning."""
    return cleaning.profile_parse_failures(_read_raw_tables(spark, data_dir))


def claims_clean_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw claims into a typed table with one row per claim ID, and return it."""
    return _load_table(spark, data_dir, output_dir, CLAIMS, strict).clean


def claims_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the claims and return the quarantined raw rows with their rejection reasons.

    With ``strict``, any rejected row raises ``LoadValidationError`` and nothing is written.
    """
    return _load_table(spark, data_dir, output_dir, CLAIMS, strict).quarantine


def claims_validated_append(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: int
) -> DataFrame:
    """Append a batch's new claims to the clean table, and count the updates rejected so far.

    Existing claims are never overwritten. Rows that conflict with them are quarantined.
    """
    return CLAIMS.append(
        receive(spark, data_dir, CLAIMS.raw, output_dir), output_dir, delivery
    )


def demographics_clean_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw demographics into a typed table with one row per patient ID, and return it."""
    return _load_table(spark, data_dir, output_dir, DEMOGRAPHICS, strict).clean


def diagnoses_clean_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw diagnoses into a typed table without deduplicating, and return it."""
    return _load_table(spark, data_dir, output_dir, DIAGNOSES, strict).clean


def payments_clean_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw payments into a typed table without deduplicating, and return it."""
    return _load_table(spark, data_dir, output_dir, PAYMENTS, strict).clean


def claims_cleaning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Run the full cleaning job: profile claim keys, load all four tables and return row counts.

    Key reports are written to ``reports`` in the output directory, and the clean tables are
    registered in ``database`` for SQL clients. Each table's raw row count equals the sum of its
    loaded, rejected and duplicate rows. Tables are overwritten, so reruns are idempotent.
    """
    target_dir = resolve_output_folder(spark, output_dir)
    raw_claims = receive(spark, data_dir, CLAIMS.raw, target_dir)
    key_reports = {
        "claims_null_ids": count_null_keys(raw_claims, "claim_id"),
        "claims_duplicate_ids": _duplicate_claim_ids(raw_claims),
        "claims_keys_with_spaces": find_keys_with_spaces(
            raw_claims, cleaning.ID_COLUMNS
        ),
    }
    write_reports(spark, target_dir, key_reports)

    def load_and_count_rows(table: CleaningPipeline) -> DataFrame:
        load_result = _load_table(spark, data_dir, target_dir, table, strict=False)
        return with_label_columns(load_result.account(), table_name=table.clean.name)

    row_counts = parallel_map(spark, load_and_count_rows, cleaning.ALL_CLEANINGS)
    for table in cleaning.ALL_CLEANINGS:
        register_table(spark, database, target_dir, table.clean)
    return union_by_name(row_counts)


def write_claim_reports(
    spark: SparkSession, clean_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Read the clean tables, publish the claims view and write the five stakeholder reports."""
    claims, demographics, payments = (
        read_table(spark, clean_dir, table.clean)
        for table in (CLAIMS, DEMOGRAPHICS, PAYMENTS)
    )
    publish_view(patients.enrich_claims(claims, demographics), ENRICHED_VIEW, clean_dir)
    return write_reports(
        spark, output_dir, reports.build_stakeholder_reports(claims, payments)
    )


def claims_reporting_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Run the full reporting job: call ``write_claim_reports`` and return the union of its reports.

    If ``clean_dir`` is omitted, the required tables are first loaded into the output directory.
    """
    target_dir = resolve_output_folder(spark, output_dir)
    if clean_dir is None:
        parallel_map(
            spark,
            lambda table: _load_table(spark, data_dir, target_dir, table, strict=False),
            (CLAIMS, DEMOGRAPHICS, PAYMENTS),
        )
    return reports.union_reports(
        write_claim_reports(spark, clean_dir or target_dir, target_dir)
    )


def approved_by_service(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Sum the approved amounts of approved claims by service type."""
    return reports.sum_approved_amounts(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS)
    )


def monthly_claims(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Count claims per month of service."""
    return reports.count_claims_by_month(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS)
    )


def monthly_claims_growth(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compute month-over-month and year-over-year growth in claim counts."""
    return reports.compute_monthly_growth(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS)
    )


def service_mix(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Count claims per service type, to show what drives volume."""
    return reports.count_claims_by_service(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS)
    )


def top_procedures(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    count: int = 10,
    status: str | None = None,
) -> DataFrame:
    """Return the top procedures by approved total, with their claim counts and billed totals."""
    return reports.get_top_procedures_by_cost(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS), count, status
    )


def patient_payment_total(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Sum patients' out-of-pocket payments."""
    return reports.sum_patient_payments(
        _read_clean_table(spark, data_dir, clean_dir, PAYMENTS)
    )


def approx_claim_amount_percentiles(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of billed amounts per service type."""
    return reports.estimate_billed_percentiles(
        _read_clean_table(spark, data_dir, clean_dir, CLAIMS)
    )


def _load_enriched_claims(
    spark: SparkSession, data_dir: str, clean_dir: str | None
) -> DataFrame:
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (CLAIMS, DEMOGRAPHICS)
    )
    return patients.enrich_claims(*tables)


def claims_demographics(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Publish each claim with demographics, age band and flags as ``vw_claims_demographics``."""
    return publish_view(
        _load_enriched_claims(spark, data_dir, clean_dir),
        ENRICHED_VIEW,
        clean_dir or data_dir,
    )


def denial_rates_by_segment(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compare approvals, denials and amounts across age bands, states and plans."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (CLAIMS, DEMOGRAPHICS)
    )
    return patients.compute_denial_rates(*tables)


def claim_denial_model(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Train on earlier adjudicated claims and predict the denial probability of later ones."""
    return patients.predict_denial_risk(
        _load_enriched_claims(spark, data_dir, clean_dir), score_from
    )


def claims_latest_diagnosis(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Join each claim to the patient's latest diagnosis as of the service date."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (CLAIMS, DIAGNOSES)
    )
    return patients.join_latest_diagnosis(*tables)


def diagnosis_prevalence(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compute the share of patients with each diagnosis, by age band."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (DIAGNOSES, DEMOGRAPHICS)
    )
    return patients.compute_prevalence(*tables)


def claim_payment_reconciliation(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Reconcile claims with payments to flag approved-but-unpaid and denied-but-paid claims."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (CLAIMS, PAYMENTS)
    )
    return reconciliation.reconcile(*tables)


def payer_payment_delay(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Summarize the delay from service date to payment, by payer and service month."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in (CLAIMS, PAYMENTS)
    )
    return reconciliation.compute_payment_delays(*tables)


def claims_orphan_references(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Find patient and claim IDs in the clean tables that are missing from their parent table."""
    tables = (
        _read_clean_table(spark, data_dir, clean_dir, table)
        for table in cleaning.ALL_CLEANINGS
    )
    return reconciliation.find_orphan_references(*tables)


def patient_year_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Write and return claims, costs, out-of-pocket payments and diagnoses per patient and year."""
    patient_years = patients.summarize_patient_years(
        *(
            _read_clean_table(spark, data_dir, clean_dir, table)
            for table in cleaning.ALL_CLEANINGS
        )
    )
    return overwrite_table(
        spark, resolve_output_folder(spark, output_dir), PATIENT_YEARS, patient_years
    )
