"""Schemas for the raw and clean claims, demographics, diagnoses and payments tables."""

from martkit.sources.spec import (
    Check,
    Field,
    TableSpec,
    max_length,
    not_null,
    staging_table_spec,
)

MAX_AGE = 255

CLAIMS_RAW = staging_table_spec(
    "claims_raw",
    "Claims as they were typed in",
    "claim_id",
    "patient_id",
    "service_date",
    "service_type",
    "procedure_code",
    "billed_amount",
    "claim_status",
    "approved_amount",
)
DEMOGRAPHICS_RAW = staging_table_spec(
    "demographics_raw",
    "Patients as they were typed in",
    "patient_id",
    "age",
    "gender",
    "state",
    "medicare_plan",
)
DIAGNOSES_RAW = staging_table_spec(
    "diagnoses_raw",
    "Diagnoses as they were typed in",
    "patient_id",
    "diagnosis_date",
    "diagnosis_code",
    "severity",
)
PAYMENTS_RAW = staging_table_spec(
    "payments_raw",
    "Payments as they were typed in",
    "claim_id",
    "payment_date",
    "payer",
    "patient_payment",
)

CLAIMS = TableSpec(
    name="claims_clean",
    comment="One row per claim",
    fields=(
        Field("claim_id", "string", "The claim's key"),
        Field("patient_id", "string", "Who was treated"),
        Field(
            "service_date_ts", "timestamp_ntz", "When; midnight if only a day was given"
        ),
        Field("service_date", "date", "The day of service"),
        Field("service_type", "string", "The kind of care"),
        Field("procedure_code", "string", "What was done"),
        Field("billed_amount", "decimal(18,2)", "The amount asked for"),
        Field(
            "claim_status", "string", "Approved, denied, pending or other, in any case"
        ),
        Field("approved_amount", "decimal(18,2)", "The amount granted"),
    ),
    key=("claim_id",),
    required=not_null("missing_id", "claim_id", "patient_id"),
    rules=(
        max_length(
            "too_long",
            claim_id=64,
            patient_id=64,
            service_type=100,
            procedure_code=32,
            claim_status=50,
        ),
    ),
)

DEMOGRAPHICS = TableSpec(
    name="demographics_clean",
    comment="One row per patient",
    fields=(
        Field("patient_id", "string", "The patient's key"),
        Field("age", "smallint", "In years"),
        Field("gender", "string", "As the patient stated it"),
        Field("state", "string", "A short area code"),
        Field("medicare_plan", "string", "The patient's plan"),
    ),
    key=("patient_id",),
    required=not_null("missing_id", "patient_id"),
    rules=(
        Check("age_out_of_range", f"age <= {MAX_AGE}"),
        max_length("too_long", patient_id=64, gender=6, state=3, medicare_plan=10),
    ),
)

DIAGNOSES = TableSpec(
    name="diagnoses_clean",
    comment="One row per recorded diagnosis; repeats stay",
    fields=(
        Field("patient_id", "string", "Who was diagnosed"),
        Field(
            "diagnosis_date_ts",
            "timestamp_ntz",
            "When; midnight if only a day was given",
        ),
        Field("diagnosis_date", "date", "The day of the diagnosis"),
        Field("diagnosis_code", "string", "What was found"),
        Field("severity", "string", "Mild, moderate, severe or critical, in any case"),
    ),
    required=not_null("missing_id", "patient_id"),
    rules=(max_length("too_long", patient_id=64, diagnosis_code=20, severity=20),),
)

PAYMENTS = TableSpec(
    name="payments_clean",
    comment="One row per payment on a claim; repeats stay",
    fields=(
        Field("claim_id", "string", "The claim that was paid"),
        Field(
            "payment_date_ts", "timestamp_ntz", "When; midnight if only a day was given"
        ),
        Field("payment_date", "date", "The day of the payment"),
        Field("payer", "string", "Who paid"),
        Field("patient_payment", "decimal(18,2)", "The amount that the patient bore"),
    ),
    required=not_null("missing_id", "claim_id"),
    rules=(max_length("too_long", claim_id=64, payer=25),),
)

PATIENT_YEARS = TableSpec(
    name="patient_years",
    comment="One row per patient and year with a claim or a diagnosis",
    fields=(
        Field("patient_id", "string", "Who was cared for"),
        Field(
            "care_year",
            "int",
            "The year of service or diagnosis; null for undated ones",
        ),
        Field("age_band", "string", "Unknown without demographics"),
        Field("medicare_plan", "string", "The patient's plan"),
        Field("claims", "bigint", "Claims of every status"),
        Field("denied_claims", "bigint", "Those denied, or granted exactly nothing"),
        Field("billed_total", "decimal(28,2)", "The amounts asked for"),
        Field("approved_total", "decimal(28,2)", "The amounts granted"),
        Field(
            "patient_paid",
            "decimal(28,2)",
            "What the patient bore for them, whenever paid",
        ),
        Field("diagnosis_codes", "bigint", "Different codes, regardless of case"),
    ),
    key=("patient_id", "care_year"),
)
