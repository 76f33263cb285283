"""Enrichment and analysis of claims and diagnoses with patient demographics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log2,
    lower,
    rint,
    struct,
    when,
    year,
)

from martkit.functions import ColumnOrName, as_column
from martkit.functions.numbers import sum_money, safe_divide
from martkit.functions.text import isin_ignore_case
from martkit.operators.joins import join_dimension, join_as_of
from martkit.operators.learning import fit_logistic, probability
from martkit.operators.reuse import materialize
from martkit.operators.summaries import union_by_name

# The denial model bins billed amounts on a log2 scale, in steps of 0.25.
BINS_PER_DOUBLING = 4


def age_band(age: ColumnOrName) -> Column:
    """Map an age in years to its reporting band."""
    years = as_column(age)
    return (
        when(years <= 17, "00-17")
        .when(years <= 34, "18-34")
        .when(years <= 49, "35-49")
        .when(years <= 64, "50-64")
        .when(years >= 65, "65+")
        .otherwise("Unknown")
    )


def is_approved(amount: ColumnOrName, status: ColumnOrName) -> Column:
    """Return 1 if the approved amount is positive and the status is not denied, else 0."""
    return when(
        (as_column(amount) > 0) & ~isin_ignore_case(status, "denied"), 1
    ).otherwise(0)


def is_denied(amount: ColumnOrName, status: ColumnOrName) -> Column:
    """Return 1 if the approved amount is zero or the status is denied, else 0.

    This is not the negation of ``is_approved``: a null or negative amount alone sets neither flag.
    """
    return when(
        (as_column(amount) == 0) | isin_ignore_case(status, "denied"), 1
    ).otherwise(0)


def enrich_claims(claims: DataFrame, demographics: DataFrame) -> DataFrame:
    """Enrich claims with available patient demographics, age band and approval/denial flags."""
    return join_dimension(claims, demographics, ["patient_id"]).select(
        "claim_id",
        "patient_id",
        "service_date",
        "service_type",
        "procedure_code",
        "billed_amount",
        "approved_amount",
        "claim_status",
        "age",
        age_band("age").alias("age_band"),
        "gender",
        "state",
        "medicare_plan",
        is_approved("approved_amount", "claim_status").alias("is_approved"),
        is_denied("approved_amount", "claim_status").alias("is_denied"),
    )


def compute_denial_rates(claims: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute approvals, denials, denial rate and amounts by age band, state and plan.

    Each patient belongs to one segment, so claims are pre-aggregated by patient before the join.
    """
    claim_metrics = {
        "claims": lit(1),
        "approved_claims": is_approved("approved_amount", "claim_status"),
        "denied_claims": is_denied("approved_amount", "claim_status"),
        "billed": col("billed_amount"),
        "approved": col("approved_amount"),
    }
    patient_totals = claims.groupBy("patient_id").agg(
        *(F.sum(expr).alias(name) for name, expr in claim_metrics.items())
    )
    segments = patient_totals.join(demographics, "patient_id", "left").groupBy(
        age_band("age").alias("age_band"),
        lower("state").alias("state"),
        lower("medicare_plan").alias("medicare_plan"),
    )
    return segments.agg(
        F.sum("claims").alias("claims"),
        count("*").alias("patients"),
        F.sum("approved_claims").alias("approved_claims"),
        F.sum("denied_claims").alias("denied_claims"),
        safe_divide(F.sum("denied_claims"), F.sum("claims")).alias("denial_rate"),
        sum_money("billed").alias("billed_total"),
        sum_money("approved").alias("approved_total"),
    )


def join_latest_diagnosis(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Join each claim to the patient's latest coded diagnosis on or before the service date.

    Timestamp ties are broken by diagnosis code, then severity (both ascending, nulls last).
    """
    sort_key = struct(
        col("diagnosis_date") - col("diagnosis_date_ts"),
        "diagnosis_code",
        col("severity").isNull(),
        "severity",
    )
    latest_per_day = (
        diagnoses.dropna(subset=["diagnosis_code"])
        .groupBy("patient_id", "diagnosis_date")
        .agg(F.min(sort_key).alias("best"))
        .select("patient_id", "diagnosis_date", "best.diagnosis_code", "best.severity")
    )
    claim_dates = claims.select("claim_id", "patient_id", "service_date")
    joined = join_as_of(
        claim_dates, latest_per_day, "patient_id", "service_date", "diagnosis_date"
    )
    return joined.withColumn(
        "days_since_diagnosis", datediff("service_date", "diagnosis_date")
    )


def compute_prevalence(diagnoses: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute diagnosis prevalence by age band, with counts of severe or critical patients."""
    patients = demographics.select("patient_id", age_band("age").alias("age_band"))
    patient_diagnoses = (
        diagnoses.dropna(subset=["diagnosis_code"])
        .groupBy("patient_id", lower("diagnosis_code").alias("diagnosis_code"))
        .agg(
            bool_or(isin_ignore_case("severity", "severe", "critical")).alias(
                "was_severe"
            )
        )
    )
    counts = (
        join_dimension(patient_diagnoses, patients, ["patient_id"], "inner")
        .groupBy("age_band", "diagnosis_code")
        .agg(
            count("*").alias("patients"),
            count_if("was_severe").alias("severe_patients"),
        )
    )
    # There are only six age bands, so the per-band totals are always small enough to broadcast.
    band_totals = patients.groupBy("age_band").agg(count("*").alias("band_patients"))
    joined = counts.join(broadcast(band_totals), "age_band")
    return joined.withColumn("prevalence", safe_divide("patients", "band_patients"))


def predict_denial_risk(enriched_claims: DataFrame, score_from: date) -> DataFrame:
    """Train on adjudicated claims before ``score_from`` and score those on or after it.

    The features are service type, plan, age band and billed amount. The approved amount is
    excluded to avoid target leakage.
    """
    log2_billed = log2(greatest(F.abs("billed_amount"), lit(1)))
    has_bill = col("billed_amount").isNotNull()
    adjudicated = materialize(
        enriched_claims.filter(
            isin_ignore_case("claim_status", "approved", "denied")
        ).select(
            "claim_id",
            "service_date",
            isin_ignore_case("claim_status", "denied").cast("int").alias("denied"),
            lower("service_type").alias("service_type"),
            lower("medicare_plan").alias("medicare_plan"),
            "age_band",
            has_bill.alias("has_bill"),
            (rint(log2_billed * BINS_PER_DOUBLING) / BINS_PER_DOUBLING).alias(
                "bill_size"
            ),
            lit(1).alias("cases"),
        )
    )
    is_train = col("service_date") < score_from
    categorical_cols = ["service_type", "medicare_plan", "age_band", "has_bill"]
    model = fit_logistic(
        adjudicated.filter(is_train), "denied", "cases", categorical_cols, ["bill_size"]
    )
    return model.with_log_odds(adjudicated.filter(~is_train)).select(
        "claim_id", "denied", probability(col("log_odds")).alias("denial_probability")
    )


def summarize_patient_years(
    claims: DataFrame,
    demographics: DataFrame,
    diagnoses: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Aggregate claims, amounts and distinct diagnosis codes by patient and year.

    Payments are pre-aggregated by claim, and diagnoses are unioned with claims rather than
    joined to them, to avoid join fan-out and double counting.
    """
    payment_totals = payments.groupBy("claim_id").agg(
        sum_money("patient_payment").alias("paid")
    )
    claim_rows = claims.join(payment_totals, "claim_id", "left").withColumn(
        "care_year", year("service_date")
    )
    diagnosis_rows = diagnoses.select(
        "patient_id",
        year("diagnosis_date").alias("care_year"),
        lower("diagnosis_code").alias("code"),
    )
    patient_years = (
        union_by_name([claim_rows, diagnosis_rows.distinct()])
        .groupBy("patient_id", "care_year")
        .agg(
            count("claim_id").alias("claims"),
            F.sum(is_denied("approved_amount", "claim_status")).alias("denied_claims"),
            sum_money("billed_amount").alias("billed_total"),
            sum_money("approved_amount").alias("approved_total"),
            sum_money("paid").alias("patient_paid"),
            count("code").alias("diagnosis_codes"),
        )
    )
    return patient_years.join(demographics, "patient_id", "left").withColumn(
        "age_band", age_band("age")
    )
