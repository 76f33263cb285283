"""Validation of rows against a table's rules and key constraints before they are written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from martkit.operators.joins import flag_matches, lookup_around_hot_keys
from martkit.operators.profiling import find_duplicate_keys
from martkit.operators.reuse import materialize
from martkit.sources.spec import REASON_COLUMN, Check, Rule, TableSpec, not_null

ParentTables = Mapping[str, DataFrame]

MISSING_KEY = "missing_key"
OUT_OF_RANGE = "out_of_range"
REPEATED_KEY = "repeated_key"
CONFLICTING_ID = "conflicting_id"
REFUSED_REVISION = "refused_revision"


class LoadValidationError(ValueError):
    """Raised when a strict load finds invalid rows. ``violations`` holds the count per rule."""

    def __init__(self, dataset_name: str, violations: Mapping[str, int]):
        self.violations = dict(sorted(violations.items()))
        details = ", ".join(
            f"{rule} ({count})" for rule, count in self.violations.items()
        )
        super().__init__(f"refused to load {dataset_name}: {details}")


def build_row_rules(df: DataFrame, spec: TableSpec) -> list[Rule]:
    """Build the row-level rules: required columns, key columns, declared rules and cast checks."""
    input_types = dict(df.dtypes)
    cast_conditions = [
        f"({field.name} IS NULL OR try_cast({field.name} AS {field.type}) IS NOT NULL)"
        for field in spec.fields
        if input_types.get(field.name, field.type) != field.type
    ]
    required_rules = [spec.required] if spec.required else []
    key_rules = [not_null(MISSING_KEY, *spec.key)] if spec.key else []
    cast_rules = (
        [Check(OUT_OF_RANGE, " AND ".join(cast_conditions))] if cast_conditions else []
    )
    return [*required_rules, *key_rules, *spec.rules, *cast_rules]


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows joined to their parent tables, and a boolean violation flag for each rule."""
    violation_flags = {}
    for rule in rules:
        if isinstance(rule, Check):
            violation_flags[rule.name] = ~expr(rule.condition)
        else:
            df = flag_matches(
                df, (parents or {})[rule.parent], [rule.column], rule.name
            )
            violation_flags[rule.name] = col(rule.column).isNotNull() & ~col(rule.name)
    return df, violation_flags


def with_reject_reason(
    df: DataFrame, spec: TableSpec, parents: ParentTables | None = None
) -> DataFrame:
    """Add ``reason``: the first table rule that the row violates, or null if the row is valid."""
    joined_df, violation_flags = _evaluate_rules(df, build_row_rules(df, spec), parents)
    reasons = [when(is_violated, name) for name, is_violated in violation_flags.items()]
    reason = coalesce(*reasons, lit(None).cast("string"))
    return joined_df.select(*df.columns, reason.alias(REASON_COLUMN))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return validated_df.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated_df.filter(col(REASON_COLUMN).isNotNull())


def raise_on_rejects(dataset_name: str, rejected_df: DataFrame) -> None:
    """Raise ``LoadValidationError`` if there are any rejected rows."""
    if violations := dict(rejected_df.groupBy(REASON_COLUMN).count().collect()):
        raise LoadValidationError(dataset_name, violations)


def find_violations(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Return each row once per rule that it violates, with the rule in ``rule_name``."""
    joined_df, violation_flags = _evaluate_rules(df, rules, parents)
    rule_names = array(
        *(when(is_violated, name) for name, is_violated in violation_flags.items())
    )
    return joined_df.select(
        *df.columns, explode(array_compact(rule_names)).alias("rule_name")
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Return one row per rule with ``checked_rows`` and ``violations``, in a single pass."""
    joined_df, violation_flags = _evaluate_rules(df, rules, parents)
    counts_df = joined_df.agg(
        F.count("*").alias("checked_rows"),
        *(
            count_if(is_violated).alias(name)
            for name, is_violated in violation_flags.items()
        ),
    )
    return counts_df.unpivot(
        "checked_rows", list(violation_flags), "rule_name", "violations"
    )


def reject_keys(
    validated_df: DataFrame,
    key_counts_df: DataFrame,
    key: Sequence[str],
    reason: Column,
) -> DataFrame:
    """Apply each key's reject reason, if any, to its rows that are not already rejected.

    ``key_counts_df`` has one row per key with its count in ``copies``; ``reason`` is evaluated on it.
    """
    key_reasons_df = key_counts_df.withColumn("finding", reason)
    joined_df = lookup_around_hot_keys(
        validated_df, key_reasons_df, key, isnull(REASON_COLUMN)
    )
    return joined_df.withColumn(REASON_COLUMN, coalesce(REASON_COLUMN, "finding")).drop(
        "finding"
    )


def validate_table(
    df: DataFrame, spec: TableSpec, parents: ParentTables | None = None
) -> DataFrame:
    """Apply ``with_reject_reason`` and also reject every row of a duplicate key.

    Uniqueness is first checked on the key columns alone, so full rows are shuffled by key only in
    the rare case that duplicates exist.
    """
    validated_df = with_reject_reason(df, spec, parents)
    if not spec.key:
        return validated_df
    duplicate_keys_df = find_duplicate_keys(df, spec.key)
    if duplicate_keys_df.isEmpty():
        return validated_df
    return reject_keys(
        validated_df, materialize(duplicate_keys_df), spec.key, lit(REPEATED_KEY)
    )


def deduplicate_with_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, adding the row count ``copies`` and the flag ``in_conflict``.

    A key's rows are identical if and only if their min equals their max. Both are partially
    aggregated before the shuffle, so a placeholder id on a third of the rows costs one row per task.
    """
    values = struct(*(name for name in df.columns if name not in key))
    min_max_df = df.groupBy(*key).agg(
        F.min(values).alias("lowest"),
        F.max(values).alias("highest"),
        F.count("*").alias("copies"),
    )
    in_conflict = col("lowest") != col("highest")
    return min_max_df.select(
        *key, "lowest.*", "copies", in_conflict.alias("in_conflict")
    )


def reject_conflicts(
    validated_df: DataFrame, deduplicated_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reject the rows whose key ``deduplicate_with_conflicts`` flagged as conflicting."""
    return reject_keys(
        validated_df, deduplicated_df, key, when(col("in_conflict"), CONFLICTING_ID)
    )
