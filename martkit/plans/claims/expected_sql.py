"""Independent DuckDB SQL queries for the expected output of the claims jobs with default args."""


def _text(*columns: str) -> str:
    return ", ".join(f"nullif(trim(r.{name}, ' '), '') AS {name}" for name in columns)


def _timestamp_sql(column: str) -> str:
    trimmed = f"trim(r.{column}, ' ')"
    pattern = (
        r"(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"
    )
    formats = "['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT contains({trimmed}, '0000')
                    THEN try_strptime({trimmed}, {formats}) END"""


def _timestamp_and_date_sql(column: str) -> str:
    return f"{_timestamp_sql(column)} AS {column}_ts, {column}_ts::DATE AS {column}"


def _money_sql(column: str) -> str:
    cleaned = f"regexp_replace(r.{column}, '[^0-9.-]', '', 'g')"
    return f"if(regexp_matches({cleaned}, '[0-9]'), try_cast({cleaned} AS DECIMAL(18,2)), NULL)"


_AGE = "try_cast(regexp_replace(r.age, '[^0-9]', '', 'g') AS DOUBLE)"

_SCREENED_CLAIMS = f"""
    SELECT *, CASE WHEN claim_id IS NULL OR patient_id IS NULL THEN 'missing_id'
                   WHEN length(claim_id) > 64 OR length(patient_id) > 64
                     OR length(service_type) > 100 OR length(procedure_code) > 32
                     OR length(claim_status) > 50 THEN 'too_long' END AS fault
    FROM (SELECT {_text("claim_id", "patient_id")}, {_timestamp_and_date_sql("service_date")},
                 {_text("service_type", "procedure_code")},
                 {_money_sql("billed_amount")} AS billed_amount, {_text("claim_status")},
                 {_money_sql("approved_amount")} AS approved_amount, r AS raw
          FROM claims_raw r)"""
VALID_CLAIMS = (
    f"SELECT * EXCLUDE (raw, fault) FROM ({_SCREENED_CLAIMS}) WHERE fault IS NULL"
)
CLAIMS_CLEAN_LOAD = f"""
    FROM (SELECT DISTINCT * FROM ({VALID_CLAIMS}))
    QUALIFY count(*) OVER (PARTITION BY claim_id) = 1"""

CLAIMS_QUARANTINE = f"""
    SELECT unnest(raw), coalesce(fault, 'conflicting_id') AS reason FROM ({_SCREENED_CLAIMS})
    WHERE fault IS NOT NULL OR claim_id NOT IN (SELECT claim_id FROM ({CLAIMS_CLEAN_LOAD}))"""

_VALID_DEMOGRAPHICS = f"""
    SELECT * REPLACE (age::SMALLINT AS age)
    FROM (SELECT {_text("patient_id")}, {_AGE} AS age, {_text("gender", "state", "medicare_plan")}
          FROM demographics_raw r)
    WHERE length(patient_id) <= 64 AND coalesce(age, 0) <= 255 AND NOT coalesce(
        length(gender) > 6 OR length(state) > 3 OR length(medicare_plan) > 10, false)"""
DEMOGRAPHICS_CLEAN_LOAD = f"""
    FROM (SELECT DISTINCT * FROM ({_VALID_DEMOGRAPHICS}))
    QUALIFY count(*) OVER (PARTITION BY patient_id) = 1"""

DIAGNOSES_CLEAN_LOAD = f"""
    FROM (SELECT {_text("patient_id")}, {_timestamp_and_date_sql("diagnosis_date")},
                 {_text("diagnosis_code", "severity")} FROM diagnoses_raw r)
    WHERE length(patient_id) <= 64
      AND NOT coalesce(length(diagnosis_code) > 20 OR length(severity) > 20, false)"""

PAYMENTS_CLEAN_LOAD = f"""
    FROM (SELECT {_text("claim_id")}, {_timestamp_and_date_sql("payment_date")}, {_text("payer")},
                 {_money_sql("patient_payment")} AS patient_payment FROM payments_raw r)
    WHERE length(claim_id) <= 64 AND coalesce(length(payer), 0) <= 25"""

_CLAIMS = f"({CLAIMS_CLEAN_LOAD})"
_PATIENTS = f"({DEMOGRAPHICS_CLEAN_LOAD})"
_DIAGNOSES = f"({DIAGNOSES_CLEAN_LOAD})"
_PAYMENTS = f"({PAYMENTS_CLEAN_LOAD})"

CLAIMS_CLEANING_RUN = " UNION ALL ".join(
    f"""SELECT '{name}_clean' AS table_name, raw_rows, loaded_rows,
               raw_rows - kept AS rejected_rows, kept - loaded_rows AS repeated_rows
        FROM (SELECT (SELECT count(*) FROM {name}_raw) AS raw_rows,
                     (SELECT count(*) FROM {clean_sql}) AS loaded_rows,
                     (SELECT count(*) FROM {accepted_sql}) AS kept)"""
    for name, clean_sql, accepted_sql in (
        ("claims", _CLAIMS, f"({VALID_CLAIMS}) JOIN {_CLAIMS} USING (claim_id)"),
        (
            "demographics",
            _PATIENTS,
            f"({_VALID_DEMOGRAPHICS}) JOIN {_PATIENTS} USING (patient_id)",
        ),
        ("diagnoses", _DIAGNOSES, _DIAGNOSES),
        ("payments", _PAYMENTS, _PAYMENTS),
    )
)

CLAIMS_KEYS_WITH_SPACES = (
    "FROM claims_raw WHERE contains(concat(claim_id, patient_id), ' ')"
)

CLAIMS_NULL_IDS = "SELECT count(*) - count(claim_id) AS null_ids FROM claims_raw"

CLAIMS_DUPLICATE_IDS = """
    FROM (SELECT claim_id, count(*) AS copies FROM claims_raw GROUP BY ALL)
    WHERE copies > 1 ORDER BY copies DESC, claim_id NULLS FIRST LIMIT 50"""

CLAIMS_KEY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS total_rows,
               count(*) - count({key}) AS null_ids,
               count(*) FILTER (trim({key}, ' ') = '') AS blank_ids,
               count(*) FILTER (contains({key}, ' ')) AS spaced_ids,
               count(DISTINCT {key}) AS distinct_ids,
               count(DISTINCT nullif(trim({key}, ' '), '')) AS distinct_trimmed_ids
        FROM {table}"""
    for table, key in (
        ("claims_raw", "claim_id"),
        ("claims_raw", "patient_id"),
        ("demographics_raw", "patient_id"),
        ("diagnoses_raw", "patient_id"),
        ("payments_raw", "claim_id"),
    )
)

CLAIMS_PARSE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER (is_blank) AS blank_values, count(parsed) AS parsed_values,
               count(*) FILTER (NOT is_blank AND parsed IS NULL) AS failed_values
        FROM (SELECT coalesce(trim({column}, ' '), '') = '' AS is_blank, {parser(column)} AS parsed
              FROM {table} r)"""
    for table, column, parser in (
        ("claims_raw", "service_date", _timestamp_sql),
        ("claims_raw", "billed_amount", _money_sql),
        ("claims_raw", "approved_amount", _money_sql),
        ("demographics_raw", "age", lambda _: f"nullif({_AGE} <= 255, false)"),
        ("diagnoses_raw", "diagnosis_date", _timestamp_sql),
        ("payments_raw", "payment_date", _timestamp_sql),
        ("payments_raw", "patient_payment", _money_sql),
    )
)

APPROVED_BY_SERVICE = f"""
    SELECT min(service_type) AS service_type,
           sum(approved_amount)::DECIMAL(28,2) AS approved_amount
    FROM {_CLAIMS} c WHERE lower(claim_status) = 'approved' GROUP BY lower(c.service_type)"""

MONTHLY_CLAIMS = f"""
    SELECT left(service_date::VARCHAR, 7) AS yr_mo, count(*) AS claims FROM {_CLAIMS} GROUP BY 1"""

_MONTHLY_GROWTH = ", ".join(
    f"""(SELECT (2000000 * m.claims + e.claims) // (2 * e.claims) * 0.000001 - 1 FROM months e
         WHERE e.number = m.number - {lag_months})::DECIMAL(28,6) AS {name}"""
    for name, lag_months in (("mom_growth", 1), ("yoy_growth", 12))
)
MONTHLY_CLAIMS_GROWTH = f"""
    WITH months AS (
        SELECT *, yr_mo[:4]::INT * 12 + yr_mo[6:]::INT AS number FROM ({MONTHLY_CLAIMS})
    )
    SELECT yr_mo, claims, {_MONTHLY_GROWTH} FROM months m WHERE yr_mo IS NOT NULL"""

SERVICE_MIX = f"""
    SELECT min(service_type) AS service_type, count(*) AS claims
    FROM {_CLAIMS} c GROUP BY lower(c.service_type)"""

TOP_PROCEDURES = f"""
    SELECT min(procedure_code) AS procedure_code, count(*) AS claims,
           sum(billed_amount)::DECIMAL(28,2) AS billed_total,
           sum(approved_amount)::DECIMAL(28,2) AS approved_total
    FROM {_CLAIMS} c GROUP BY lower(c.procedure_code)
    ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10"""

PATIENT_PAYMENT_TOTAL = f"""
    SELECT sum(patient_payment)::DECIMAL(28,2) AS patient_pay_total FROM {_PAYMENTS}"""

CLAIMS_REPORTING_RUN = f"""
    SELECT 'top_procedures' AS report, procedure_code AS label, claims, billed_total,
           approved_total AS amount FROM ({TOP_PROCEDURES})
    UNION ALL SELECT 'approved_by_service', service_type, NULL, NULL, approved_amount
              FROM ({APPROVED_BY_SERVICE})
    UNION ALL SELECT 'monthly_claims', *, NULL, NULL FROM ({MONTHLY_CLAIMS})
    UNION ALL SELECT 'service_mix', *, NULL, NULL FROM ({SERVICE_MIX})
    UNION ALL SELECT 'patient_payment_total', NULL, NULL, NULL, * FROM ({PATIENT_PAYMENT_TOTAL})"""

_AGE_BAND = """CASE WHEN age IS NULL THEN 'Unknown' WHEN age <= 17 THEN '00-17'
                    WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49'
                    WHEN age <= 64 THEN '50-64' ELSE '65+' END"""
_REFUSED = "(lower(claim_status) IS NOT DISTINCT FROM 'denied')"

CLAIMS_DEMOGRAPHICS = f"""
    SELECT claim_id, patient_id, service_date, service_type, procedure_code, billed_amount,
           approved_amount, claim_status, age, {_AGE_BAND} AS age_band, gender, state,
           medicare_plan, if(NOT {_REFUSED} AND approved_amount > 0, 1, 0) AS is_approved,
           if({_REFUSED} OR approved_amount = 0, 1, 0) AS is_denied
    FROM {_CLAIMS} LEFT JOIN {_PATIENTS} USING (patient_id)"""

DENIAL_RATES_BY_SEGMENT = f"""
    SELECT age_band, lower(state) AS state, lower(medicare_plan) AS medicare_plan,
           count(*) AS claims, count(DISTINCT patient_id) AS patients,
           sum(is_approved)::BIGINT AS approved_claims, sum(is_denied)::BIGINT AS denied_claims,
           avg(is_denied) AS denial_rate, sum(billed_amount)::DECIMAL(28,2) AS billed_total,
           sum(approved_amount)::DECIMAL(28,2) AS approved_total
    FROM ({CLAIMS_DEMOGRAPHICS}) GROUP BY 1, 2, 3"""

CLAIMS_LATEST_DIAGNOSIS = f"""
    SELECT claim_id, c.patient_id, service_date, diagnosis_date, diagnosis_code, severity,
           (service_date - diagnosis_date)::INT AS days_since_diagnosis
    FROM {_CLAIMS} c LEFT JOIN (FROM {_DIAGNOSES} WHERE diagnosis_code IS NOT NULL) d
        ON d.patient_id = c.patient_id AND diagnosis_date <= service_date
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY diagnosis_date_ts DESC, diagnosis_code, severity NULLS LAST) = 1"""

DIAGNOSIS_PREVALENCE = f"""
    WITH banded AS (
        SELECT patient_id, {_AGE_BAND} AS age_band,
               count(*) OVER (PARTITION BY age_band) AS band_patients FROM {_PATIENTS}
    )
    SELECT age_band, lower(diagnosis_code) AS diagnosis_code,
           count(DISTINCT patient_id) AS patients,
           count(DISTINCT patient_id) FILTER (lower(severity) IN ('severe', 'critical'))
               AS severe_patients,
           band_patients, patients / band_patients AS prevalence
    FROM {_DIAGNOSES} JOIN banded USING (patient_id) WHERE diagnosis_code IS NOT NULL
    GROUP BY 1, 2, band_patients"""

CLAIM_PAYMENT_RECONCILIATION = f"""
    SELECT c.claim_id, approved_amount, count(p.claim_id) AS payments,
           sum(patient_payment)::DECIMAL(28,2) AS patient_paid,
           min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
           min(payment_date - service_date)::INT AS days_to_first_payment,
           CASE WHEN lower(claim_status) = 'approved' AND payments = 0 THEN 'approved_unpaid'
                WHEN lower(claim_status) = 'denied' AND payments > 0 THEN 'denied_paid'
                ELSE 'none' END AS finding
    FROM {_CLAIMS} c LEFT JOIN {_PAYMENTS} p ON p.claim_id = c.claim_id
    GROUP BY c.claim_id, approved_amount, claim_status"""

PAYER_PAYMENT_DELAY = f"""
    SELECT payer, yr_mo, len(delays) AS payments, early_payments,
           delays[(payments + 1) // 2] AS median_days, delays[(9 * payments + 9) // 10] AS p90_days
    FROM (SELECT lower(payer) AS payer, left(service_date::VARCHAR, 7) AS yr_mo,
                 list_sort(list((payment_date - service_date)::INT)) AS delays,
                 count(*) FILTER (payment_date < service_date) AS early_payments
          FROM {_PAYMENTS} JOIN {_CLAIMS} USING (claim_id)
          WHERE payment_date IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2)"""

PAYMENT_TOTALS_BY_PAYER = f"""
    SELECT lower(payer) AS payer, left(payment_date::VARCHAR, 7) AS yr_mo, count(*) AS payments,
           sum(patient_payment)::DECIMAL(28,2) AS patient_paid
    FROM {_PAYMENTS} GROUP BY 1, 2"""

CLAIMS_ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{relationship}' AS link_name, {join_key} AS missing_id, count(*) AS orphan_rows
        FROM {child_sql} ANTI JOIN {parent_sql} USING ({join_key}) GROUP BY ALL"""
    for relationship, child_sql, parent_sql, join_key in (
        ("claim_patient", _CLAIMS, _PATIENTS, "patient_id"),
        ("diagnosis_patient", _DIAGNOSES, _PATIENTS, "patient_id"),
        ("payment_claim", _PAYMENTS, _CLAIMS, "claim_id"),
    )
)

PATIENT_YEAR_SUMMARY = f"""
    WITH claimed AS (
        SELECT patient_id, coalesce(year(service_date), -1) AS yr, count(*) AS claims,
               sum(is_denied) AS denied, sum(billed_amount) AS billed,
               sum(approved_amount) AS approved, sum(paid) AS paid
        FROM ({CLAIMS_DEMOGRAPHICS}) LEFT JOIN
             (SELECT claim_id, sum(patient_payment) AS paid FROM {_PAYMENTS} GROUP BY 1)
             USING (claim_id) GROUP BY 1, 2
    ), diagnosed AS (
        SELECT patient_id, coalesce(year(diagnosis_date), -1) AS yr,
               count(DISTINCT lower(diagnosis_code)) AS codes FROM {_DIAGNOSES} GROUP BY 1, 2
    )
    SELECT patient_id, nullif(yr, -1)::INT AS care_year, {_AGE_BAND} AS age_band, medicare_plan,
           coalesce(claims, 0) AS claims, coalesce(denied, 0)::BIGINT AS denied_claims,
           billed::DECIMAL(28,2) AS billed_total, approved::DECIMAL(28,2) AS approved_total,
           paid::DECIMAL(28,2) AS patient_paid, coalesce(codes, 0) AS diagnosis_codes
    FROM claimed FULL JOIN diagnosed USING (patient_id, yr)
    LEFT JOIN {_PATIENTS} USING (patient_id)"""
