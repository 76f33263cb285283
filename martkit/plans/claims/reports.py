"""Stakeholder reports built from the clean claims and payments tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, count, desc, lower

from martkit.functions.dates import start_of_month, year_month
from martkit.functions.numbers import growth_rate, sum_money
from martkit.functions.text import isin_ignore_case
from martkit.operators.sketches import money_quantiles
from martkit.operators.summaries import (
    group_ignoring_case,
    with_label_columns,
    union_by_name,
)

GROWTH_LAG_MONTHS = {"mom_growth": 1, "yoy_growth": 12}
BILLED_PERCENTILES = {"p50_billed": 0.5, "p90_billed": 0.9, "p99_billed": 0.99}

# Maps report-specific column names to the shared columns of the combined summary.
SUMMARY_COLUMN_MAPPING = {
    "service_type": "label",
    "yr_mo": "label",
    "procedure_code": "label",
    "approved_amount": "amount",
    "approved_total": "amount",
    "patient_pay_total": "amount",
}


def sum_approved_amounts(claims: DataFrame) -> DataFrame:
    """Sum the approved amounts of claims with approved status by service type, largest first."""
    approved_claims = claims.filter(isin_ignore_case("claim_status", "approved"))
    total_expr = sum_money("approved_amount").alias("approved_amount")
    totals = group_ignoring_case(approved_claims, "service_type", total_expr)
    return totals.orderBy(desc("approved_amount"), "service_type")


def count_claims_by_month(claims: DataFrame) -> DataFrame:
    """Count claims per service month, ordered by month with nulls first."""
    monthly_counts = claims.groupBy(
        start_of_month("service_date").alias("month")
    ).count()
    return (
        monthly_counts.select(year_month("month"), "count")
        .toDF("yr_mo", "claims")
        .orderBy("yr_mo")
    )


def compute_monthly_growth(claims: DataFrame) -> DataFrame:
    """Count dated claims per month, with MoM and YoY growth (null if the base month has none)."""
    dated_claims = claims.dropna(subset=["service_date"])
    monthly_counts = dated_claims.groupBy(
        start_of_month("service_date").alias("month")
    ).count()
    trend = monthly_counts.withColumnRenamed("count", "claims")
    for name, lag_months in GROWTH_LAG_MONTHS.items():
        lagged = monthly_counts.select(add_months("month", lag_months), "count").toDF(
            "month", name
        )
        trend = trend.join(lagged, "month", "left").withColumn(
            name, growth_rate("claims", name)
        )
    report = trend.select(
        year_month("month").alias("yr_mo"), "claims", *GROWTH_LAG_MONTHS
    )
    return report.orderBy("yr_mo")


def count_claims_by_service(claims: DataFrame) -> DataFrame:
    """Count claims per service type, ordered by count descending."""
    counts = group_ignoring_case(claims, "service_type", count("*").alias("claims"))
    return counts.orderBy(desc("claims"), "service_type")


def get_top_procedures_by_cost(
    claims: DataFrame, top_n: int = 10, status: str | None = None
) -> DataFrame:
    """Return the top procedures by approved total, optionally filtering claims by status."""
    if status is not None:
        claims = claims.filter(isin_ignore_case("claim_status", status))
    totals = group_ignoring_case(
        claims,
        "procedure_code",
        count("*").alias("claims"),
        sum_money("billed_amount").alias("billed_total"),
        sum_money("approved_amount").alias("approved_total"),
    )
    return totals.orderBy(desc("approved_total"), "procedure_code").limit(top_n)


def sum_patient_payments(payments: DataFrame) -> DataFrame:
    """Return one row with total out-of-pocket payments; the total is null if no amounts exist."""
    return payments.agg(sum_money("patient_payment").alias("patient_pay_total"))


def estimate_billed_percentiles(claims: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 billed amounts per service type."""
    normalized = claims.withColumn("service_type", lower("service_type"))
    return money_quantiles(
        normalized, ["service_type"], "billed_amount", BILLED_PERCENTILES, "claims"
    )


def build_stakeholder_reports(
    claims: DataFrame, payments: DataFrame
) -> dict[str, DataFrame]:
    """Build the five standard reports, keyed by name, each with its own sort order."""
    return {
        "approved_by_service": sum_approved_amounts(claims),
        "monthly_claims": count_claims_by_month(claims),
        "service_mix": count_claims_by_service(claims),
        "top_procedures": get_top_procedures_by_cost(claims),
        "patient_payment_total": sum_patient_payments(payments),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all stakeholder reports into one DataFrame, filling missing columns with nulls."""
    labeled_reports = (
        with_label_columns(df.withColumnsRenamed(SUMMARY_COLUMN_MAPPING), report=name)
        for name, df in reports.items()
    )
    return union_by_name(labeled_reports).select(
        "report", "label", "claims", "billed_total", "amount"
    )
