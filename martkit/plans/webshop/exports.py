"""Parse export lines into transactions. Each line is validated independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    min_by,
    size,
    struct,
    when,
)

from martkit.functions.csv_fields import field_text, parse_field, split_record
from martkit.functions.numbers import sum_where
from martkit.operators.reuse import with_computed_once
from martkit.plans.webshop.schema import HEADER_PREFIX, RECORD_FIELDS, TRANSACTIONS
from martkit.sources.spec import REASON_COLUMN


def parse_and_validate_lines(
    lines: DataFrame, positions: Column | None = None
) -> DataFrame:
    """Add typed fields, an ``is_record`` flag and a rejection ``reason`` to each line.

    Empty lines and headers are not records and have a null reason. ``positions`` is an optional
    array of each field's zero-based index, for lines that do not use the default column order.
    """
    text, parts = col("line_text"), col("parts")
    is_record = text.isNotNull() & (text != "") & ~text.startswith(HEADER_PREFIX)
    text_columns = {
        f"{field.name}_text": field_text(
            get(parts, index if positions is None else positions[index])
        )
        for index, field in enumerate(RECORD_FIELDS)
    }
    typed_columns = {
        field.name: parse_field(f"{field.name}_text", field.type)
        for field in RECORD_FIELDS
    }
    reason = (
        when(~is_record, None)
        .when(parts.isNull(), "broken_quoting")
        .when(size(parts) != len(RECORD_FIELDS), "wrong_field_count")
        .when(col("transaction_id_text").isNull(), "missing_id")
    )
    for field in RECORD_FIELDS:
        if field.type != "string":
            parse_failed = (
                col(f"{field.name}_text").isNotNull() & col(field.name).isNull()
            )
            reason = reason.when(parse_failed, f"bad_{field.name}")
    parsed = (
        lines.withColumn("parts", split_record(text))
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    output_columns = {
        "record": struct(*typed_columns),
        "is_record": is_record,
        REASON_COLUMN: reason,
    }
    return with_computed_once(parsed, **output_columns).select(
        *lines.columns, "record.*", "is_record", REASON_COLUMN
    )


def filter_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the records that passed validation. Duplicate transactions are kept."""
    return parsed_lines.filter(col("is_record") & col(REASON_COLUMN).isNull())


def to_transactions(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid records, conformed to the transactions schema."""
    return TRANSACTIONS.conform(filter_valid_records(parsed_lines))


def clear_valid_line_text(parsed_lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on all but rejected lines to reduce intermediate storage."""
    return parsed_lines.withColumn(
        "line_text", when(isnotnull(REASON_COLUMN), col("line_text"))
    )


def build_audit_report(parsed_lines: DataFrame) -> DataFrame:
    """Count skipped, rejected and loaded lines, duplicates and mismatched totals per file.

    Grouping sets aggregate by file and by transaction in a single pass. Each transaction is
    attributed to the file where it first occurs, and a file's other loaded lines count as
    duplicates. This avoids sorting a transaction's lines, however many duplicates it has.
    """
    is_loaded = col("is_record") & col(REASON_COLUMN).isNull()
    has_total_mismatch = col("total_revenue") != col("units_sold") * col("unit_price")
    metric_conditions = {
        "skipped_lines": ~col("is_record"),
        "rejected_lines": col(REASON_COLUMN).isNotNull(),
        "loaded_lines": is_loaded,
        "wrong_totals": is_loaded & has_total_mismatch,
    }
    flagged_lines = parsed_lines.select(
        "line_id",
        "file_name",
        col("file_name").alias("file"),
        when(is_loaded, col("transaction_id")).alias("transaction"),
        *(condition.alias(name) for name, condition in metric_conditions.items()),
    )
    group_counts = flagged_lines.groupingSets(
        [["file"], ["transaction"]], "file", "transaction"
    ).agg(
        min_by("file_name", "line_id").alias("file_name"),
        *(count_if(name).alias(name) for name in metric_conditions),
    )
    file_counts = group_counts.groupBy("file_name").agg(
        count("transaction").alias("first_sightings"),
        *(
            sum_where(col("file").isNotNull(), name).alias(name)
            for name in metric_conditions
        ),
    )
    duplicate_count = (col("loaded_lines") - col("first_sightings")).alias(
        "repeated_lines"
    )
    return file_counts.select(
        "file_name",
        "skipped_lines",
        "rejected_lines",
        "loaded_lines",
        duplicate_count,
        "wrong_totals",
    )
