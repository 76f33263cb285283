"""Streaming jobs that update the clean claims and payment totals from incoming raw files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.joins import semi_join
from martkit.operators.merging import LAST_BATCH
from martkit.operators.reuse import materialized
from martkit.operators.summaries import union_by_name
from martkit.operators.validation import (
    filter_accepted,
    reject_conflicts,
    deduplicate_with_conflicts,
)
from martkit.plans.claims.cleaning import CLAIMS, PAYMENTS
from martkit.plans.claims.reconciliation import compute_payer_totals
from martkit.sources.readers import read_table_stream
from martkit.sources.spec import Field, Partitioning, TableSpec, by_month
from martkit.sources.tables import Table
from martkit.streaming.intake import LAST_BATCH_FIELD, Batch, ingest_stream

# Stored claims are immutable, so they never change partition, and most months get no new claims.
STREAMED_CLAIMS = replace(CLAIMS.clean, partitioning=by_month("service_date"))
CLAIM_KEY = list(STREAMED_CLAIMS.key)

PAYMENT_TOTALS = TableSpec(
    name="payment_totals",
    comment="Running totals per payer and month of payment",
    fields=(
        Field("payer", "string", "In lower case"),
        Field("yr_mo", "string", "The month as YYYY-MM"),
        Field("payments", "bigint", "Repeated payments included"),
        Field("patient_paid", "decimal(28,2)", "What the patients bore"),
        LAST_BATCH_FIELD,
    ),
    key=("payer", "yr_mo"),
    partitioning=Partitioning("payment_year", "coalesce(int(left(yr_mo, 4)), 0)"),
)


def stream_claims_intake(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Clean and validate incoming claims, deduplicating by claim id across batches.

    If a later row conflicts with a stored claim, the claim is permanently deleted from the clean
    table and its earlier raw rows are quarantined along with the conflicting row.
    """
    claims = Table(spark, output_dir, STREAMED_CLAIMS)

    def merge_batch(batch: Batch) -> None:
        accepted = filter_accepted(batch.rows)
        history = semi_join(batch.remember(accepted, CLAIM_KEY), accepted, CLAIM_KEY)
        with (
            materialized(history) as prior_rows,
            materialized(
                _deduplicate_claims(prior_rows.unionByName(accepted))
            ) as deduplicated,
        ):
            conflicting_keys = deduplicated.filter("in_conflict").select(*CLAIM_KEY)
            existing_claims = _deduplicate_claims(prior_rows).filter("NOT in_conflict")
            claims_to_delete = existing_claims.join(
                conflicting_keys, CLAIM_KEY, "left_semi"
            )
            rows_to_quarantine = semi_join(prior_rows, claims_to_delete, CLAIM_KEY)
            validated = reject_conflicts(
                union_by_name([batch.rows, rows_to_quarantine]), deduplicated, CLAIM_KEY
            )
            batch.quarantine(output_dir, CLAIMS.raw, CLAIMS.rejects(validated))
            claims.upsert(
                deduplicated.filter("NOT in_conflict"), deletions=claims_to_delete
            )

    ingest_stream(
        CLAIMS.screen(read_table_stream(spark, data_dir, CLAIMS.raw)),
        claims,
        merge_batch,
    )
    return claims.read()


def _deduplicate_claims(validated: DataFrame) -> DataFrame:
    return deduplicate_with_conflicts(CLAIMS.clean.conform(validated), CLAIM_KEY)


def stream_payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update the payment count and patient-paid amount per payer and month."""
    totals = Table(spark, output_dir, PAYMENT_TOTALS)

    def merge_batch(batch: Batch) -> None:
        batch.quarantine(output_dir, PAYMENTS.raw, PAYMENTS.rejects(batch.rows))
        batch.add_to(totals, compute_payer_totals(PAYMENTS.passing(batch.rows)))

    ingest_stream(
        PAYMENTS.screen(read_table_stream(spark, data_dir, PAYMENTS.raw)),
        totals,
        merge_batch,
    )
    return totals.read().drop(LAST_BATCH)
