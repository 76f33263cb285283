"""Null-safe joins, upserts and incremental merges for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martkit.sources.spec import TableSpec

LAST_BATCH = "last_batch"


def null_safe_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the key columns, treating nulls as equal."""
    aliases = {name: f"other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(other_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_keys(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other_df``, using a null-safe semi join."""
    return null_safe_join(df, other_df.select(*key), key, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``."""
    return null_safe_join(df, other_df.select(*key), key, "left_anti")


def upsert_rows(stored: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert ``updates`` into ``stored``. Supplied columns overwrite stored values, even with null.

    A column missing from ``updates`` keeps its stored value, or gets its default on insert.
    """
    unchanged_df = null_safe_anti_join(stored, updates, spec.key)
    update_cols = {name.lower() for name in updates.columns}
    missing_cols = [name for name in spec.columns if name not in update_cols]
    if not missing_cols:
        return unchanged_df.unionByName(spec.conform(updates))
    updated_df = null_safe_join(
        updates, stored.select(*spec.key, *missing_cols), spec.key, "inner"
    )
    inserted_df = null_safe_anti_join(updates, stored, spec.key)
    return unchanged_df.unionByName(spec.conform(updated_df)).unionByName(
        spec.conform(inserted_df)
    )


def add_totals(
    stored: DataFrame, additions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Idempotently add one batch's totals to the running totals.

    Both inputs have one row per key, with the latest included batch in ``last_batch``; all other
    columns are sums. A stored row that already includes the batch is left unchanged, so a
    partially applied batch can be retried safely.
    """
    is_stored = col("is_stored")
    combined_df = stored.withColumn("is_stored", lit(True)).unionByName(
        additions.withColumn("is_stored", lit(False))
    )
    batch = col(LAST_BATCH)
    already_applied = F.max(when(is_stored, batch)) >= F.max(when(~is_stored, batch))
    sums = [
        when(already_applied, F.sum(when(is_stored, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in stored.columns
        if name not in (*key, LAST_BATCH)
    ]
    return combined_df.groupBy(*key).agg(*sums, F.max(batch).alias(LAST_BATCH))
