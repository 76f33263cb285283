"""Payment reconciliation and referential integrity checks for the clean claims tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lower, when, zeroifnull

from martkit.functions.dates import start_of_month, year_month
from martkit.functions.numbers import sum_money, sum_where
from martkit.functions.text import isin_ignore_case
from martkit.operators.joins import join_dimension
from martkit.operators.summaries import (
    exact_percentiles,
    with_label_columns,
    union_by_name,
)


def reconcile(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each claim to its payment totals and flag mismatches between status and payments."""
    payment_totals = payments.groupBy("claim_id").agg(
        count("*").alias("payments"),
        sum_money("patient_payment").alias("patient_paid"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    payment_count = zeroifnull("payments")
    finding = (
        when(
            isin_ignore_case("claim_status", "approved") & (payment_count == 0),
            "approved_unpaid",
        )
        .when(
            isin_ignore_case("claim_status", "denied") & (payment_count > 0),
            "denied_paid",
        )
        .otherwise("none")
    )
    return claims.join(payment_totals, "claim_id", "left").select(
        "claim_id",
        "approved_amount",
        payment_count.alias("payments"),
        "patient_paid",
        "first_payment_date",
        "last_payment_date",
        datediff("first_payment_date", "service_date").alias("days_to_first_payment"),
        finding.alias("finding"),
    )


def compute_payment_delays(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the exact median and p90 days from service to payment, by payer and service month."""
    delays = join_dimension(payments, claims, ["claim_id"], "inner").select(
        lower("payer").alias("payer"),
        start_of_month("service_date").alias("yr_mo"),
        datediff("payment_date", "service_date").alias("delay"),
    )
    summary = exact_percentiles(
        delays.dropna(subset=["delay"]),
        ["payer", "yr_mo"],
        "delay",
        {"median_days": 50, "p90_days": 90},
        F.sum("frequency").alias("payments"),
        sum_where(col("delay") < 0, "frequency").alias("early_payments"),
    )
    return summary.withColumn("yr_mo", year_month("yr_mo"))


def compute_payer_totals(payments: DataFrame) -> DataFrame:
    """Count payments and sum patient-paid amounts by payer and payment month."""
    totals = payments.groupBy(
        lower("payer").alias("payer"), start_of_month("payment_date").alias("yr_mo")
    ).agg(
        count("*").alias("payments"), sum_money("patient_payment").alias("patient_paid")
    )
    return totals.withColumn("yr_mo", year_month("yr_mo"))


def find_orphan_references(
    claims: DataFrame,
    demographics: DataFrame,
    diagnoses: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return foreign key values missing from their parent table, with orphan row counts."""

    def count_orphans(
        relationship: str, child_df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        counts = (
            child_df.groupBy(join_key).count().join(parent_df, join_key, "left_anti")
        )
        return with_label_columns(
            counts.toDF("missing_id", "orphan_rows"), link_name=relationship
        )

    return union_by_name(
        [
            count_orphans("claim_patient", claims, demographics, "patient_id"),
            count_orphans("diagnosis_patient", diagnoses, demographics, "patient_id"),
            count_orphans("payment_claim", payments, claims, "claim_id"),
        ]
    )
