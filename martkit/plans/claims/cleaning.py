"""Cleaning pipelines and data profiling for the raw claims tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, when

from martkit.functions.dates import parse_timestamp
from martkit.functions.numbers import parse_money, parse_unsigned
from martkit.functions.text import blank_to_null
from martkit.operators.profiling import profile_key, profile_parsing
from martkit.operators.summaries import with_label_columns, union_by_name
from martkit.plans.claims import schema
from martkit.sources.loads import CleaningPipeline
from martkit.sources.spec import TableSpec

RawTables = Mapping[TableSpec, DataFrame]

ID_COLUMNS = ("claim_id", "patient_id")


def _trim_columns(*names: str) -> dict[str, Column]:
    return {name: blank_to_null(name) for name in names}


def _parse_amount_columns(*names: str) -> dict[str, Column]:
    return {name: parse_money(name) for name in names}


def _parse_timestamp_columns(name: str) -> dict[str, Column]:
    timestamp = parse_timestamp(name)
    return {f"{name}_ts": timestamp, name: to_date(timestamp)}


CLAIMS = CleaningPipeline(
    schema.CLAIMS_RAW,
    schema.CLAIMS,
    lambda: {
        **_trim_columns(
            "claim_id", "patient_id", "service_type", "procedure_code", "claim_status"
        ),
        **_parse_timestamp_columns("service_date"),
        **_parse_amount_columns("billed_amount", "approved_amount"),
    },
)
DEMOGRAPHICS = CleaningPipeline(
    schema.DEMOGRAPHICS_RAW,
    schema.DEMOGRAPHICS,
    lambda: {
        **_trim_columns("patient_id", "gender", "state", "medicare_plan"),
        "age": parse_unsigned("age"),
    },
)
DIAGNOSES = CleaningPipeline(
    schema.DIAGNOSES_RAW,
    schema.DIAGNOSES,
    lambda: {
        **_trim_columns("patient_id", "diagnosis_code", "severity"),
        **_parse_timestamp_columns("diagnosis_date"),
    },
)
PAYMENTS = CleaningPipeline(
    schema.PAYMENTS_RAW,
    schema.PAYMENTS,
    lambda: {
        **_trim_columns("claim_id", "payer"),
        **_parse_timestamp_columns("payment_date"),
        **_parse_amount_columns("patient_payment"),
    },
)
ALL_CLEANINGS = (CLAIMS, DEMOGRAPHICS, DIAGNOSES, PAYMENTS)


def profile_ids(raw_tables: RawTables) -> DataFrame:
    """Profile every id column in the raw tables."""
    return union_by_name(
        with_label_columns(
            profile_key(df, column), table_name=spec.name, column_name=column
        )
        for spec, df in raw_tables.items()
        for column in ID_COLUMNS
        if column in spec.columns
    )


def profile_parse_failures(raw_tables: RawTables) -> DataFrame:
    """Count blank, parsed and failed values for every raw column with a non-string target type."""
    profile_dfs = []
    for pipeline in ALL_CLEANINGS:
        typed_columns = pipeline.typed_columns()
        parse_exprs = {
            field.name: typed_columns[field.name]
            for field in pipeline.clean.fields
            if field.type != "string" and field.name in pipeline.raw.columns
        }
        if "age" in parse_exprs:
            parse_exprs["age"] = when(parse_exprs["age"] <= schema.MAX_AGE, True)
        profile_df = profile_parsing(raw_tables[pipeline.raw], parse_exprs)
        profile_dfs.append(with_label_columns(profile_df, table_name=pipeline.raw.name))
    return union_by_name(profile_dfs)
