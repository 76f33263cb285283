"""Validated loads that account for every input row: it is loaded, or quarantined with a reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martkit.operators.joins import (
    join_dimension,
    lookup_around_hot_keys,
    filter_to_key_range,
)
from martkit.operators.merging import null_safe_anti_join
from martkit.operators.reuse import run_in_parallel, materialize, materialized
from martkit.operators.summaries import union_by_name
from martkit.operators.validation import (
    CONFLICTING_ID,
    REFUSED_REVISION,
    ParentTables,
    filter_accepted,
    raise_on_rejects,
    reject_conflicts,
    filter_rejected,
    validate_table,
    deduplicate_with_conflicts,
    with_reject_reason,
)
from martkit.sources.changes import AtomicCommit, changing
from martkit.sources.readers import read_with_malformed_records
from martkit.sources.spec import DELIVERY, REASON_COLUMN, TableSpec
from martkit.sources.tables import Table, overwrite_tables_atomically

RAW = "raw"


def receive(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    folder: str,
    strict: bool = False,
) -> DataFrame:
    """Read a source table for a load, and quarantine malformed CSV records in ``folder``.

    With ``strict``, any malformed record raises ``LoadValidationError`` instead.
    """
    rows, malformed_tables = read_with_malformed_records(spark, data_dir, spec)
    for malformed_spec, records in malformed_tables.items():
        if strict:
            raise_on_rejects(
                spec.name, records.withColumn(REASON_COLUMN, lit("malformed_record"))
            )
        Table(spark, folder, malformed_spec).append_missing(records)
    return rows


def load_validated(
    rows: DataFrame,
    spec: TableSpec,
    folder: str,
    parents: ParentTables | None = None,
    strict: bool = False,
    change: AtomicCommit | None = None,
) -> DataFrame:
    """Atomically overwrite a table and its quarantine, and return the valid rows.

    With ``strict``, any rejected row raises ``LoadValidationError`` and nothing is written.
    """
    spark = rows.sparkSession
    validated = validate_table(rows, spec, parents)
    table = Table(spark, folder, spec)
    quarantine = Table(spark, folder, spec.quarantine.typed_like(validated))
    # Both writes use the validated rows, so materialize them to join the parent tables only once.
    materialization = materialized(validated) if parents else nullcontext(validated)
    with materialization as validated, changing(spark, folder, change) as commit:
        if strict:
            raise_on_rejects(spec.name, filter_rejected(validated))
        staged, _ = run_in_parallel(
            spark,
            lambda: table.replace(filter_accepted(validated), commit),
            lambda: quarantine.replace(filter_rejected(validated), commit),
        )
    return staged if change else table.read()


def append_validated(
    rows: DataFrame,
    spec: TableSpec,
    folder: str,
    delivery: int,
    parents: ParentTables | None = None,
    strict: bool = False,
    change: AtomicCommit | None = None,
) -> DataFrame:
    """Append and return the valid rows with new keys. The table needs a ``delivery`` column.

    Rejected rows are appended to the quarantine unless already there with the same reason. Keys
    loaded by an earlier batch are skipped and recorded in ``NAME_resent``, so replaying a batch is
    idempotent. Only the keys and batch IDs of existing rows are read. With ``strict``, any new
    reject raises ``LoadValidationError`` and nothing is written.
    """
    spark, key = rows.sparkSession, list(spec.key)
    table = Table(spark, folder, spec)
    resent = Table(spark, folder, spec.resent)
    quarantine = Table(spark, folder, spec.quarantine.typed_like(rows))
    existing = filter_to_key_range(table.read(), rows, key[0])
    existing_keys = existing.select(*key, zeroifnull(DELIVERY.name).alias("stored_by"))
    joined = join_dimension(rows, existing_keys, key).withColumn(
        DELIVERY.name, lit(delivery)
    )
    with materialized(joined) as batch, changing(spark, folder, change) as commit:
        new_rows = batch.filter(isnull("stored_by")).drop("stored_by")
        validated = materialize(validate_table(new_rows, spec, parents))
        dedup_columns = [
            name for name in quarantine.spec.columns if name != DELIVERY.name
        ]
        rejects = null_safe_anti_join(
            quarantine.spec.conform(filter_rejected(validated)),
            quarantine.read(),
            dedup_columns,
        )
        if strict:
            raise_on_rejects(spec.name, rejects)
        run_in_parallel(
            spark,
            lambda: table.append(filter_accepted(validated), change=commit),
            lambda: quarantine.append(rejects, change=commit),
            lambda: resent.append_missing(
                batch.filter(col("stored_by") < delivery), commit
            ),
        )
    return filter_accepted(validated)


def audit_deliveries(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Return the load status of every key ever received.

    Each row has the batch that loaded the key (``delivery``) or else its latest reject ``reason``,
    plus a ``resent`` flag.
    """
    loaded, rejects, resent = (
        Table(spark, folder, table_spec).read()
        for table_spec in (spec, spec.quarantine, spec.resent)
    )
    load_events = [
        loaded.select(*spec.key, DELIVERY.name, lit(1).alias("stored")),
        rejects.select(
            *spec.key, struct(DELIVERY.name, REASON_COLUMN).alias("rejection")
        ),
        resent.select(*spec.key, lit(1).alias("again")),
    ]
    return (
        union_by_name(load_events)
        .groupBy(*spec.key)
        .agg(
            F.max(DELIVERY.name).alias(DELIVERY.name),
            when(count("stored") == 0, F.max("rejection")[REASON_COLUMN]).alias(
                REASON_COLUMN
            ),
            (count("again") > 0).alias("resent"),
        )
    )


@dataclass(frozen=True)
class LoadResult:
    """The result of a cleaning load. ``copies`` counts each loaded row's input occurrences."""

    raw: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    copies: DataFrame

    def account(self) -> DataFrame:
        """Return one row of raw, loaded, rejected and duplicate counts, computed independently."""
        counts = {
            "raw_rows": self.raw.select(lit(1)),
            "loaded_rows": self.clean.select(lit(1)),
            "rejected_rows": self.quarantine.select(lit(1)),
            "repeated_rows": self.copies.select(col("copies") - 1),
        }
        combined = union_by_name(df.toDF(name) for name, df in counts.items())
        return combined.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))


@dataclass(frozen=True)
class CleaningPipeline:
    """A pipeline that converts an all-string staging table into a typed table.

    ``typed_columns`` returns an expression for each column of ``clean``. If that table has a key,
    rows that are identical after cleaning are deduplicated, and conflicting rows with the same key
    are all rejected.
    """

    raw: TableSpec
    clean: TableSpec
    typed_columns: Callable[[], Mapping[str, Column]]

    def screen(self, raw_rows: DataFrame) -> DataFrame:
        """Return typed rows with their source text in ``raw`` and a row-level reject ``reason``."""
        typed_exprs = [expr.alias(name) for name, expr in self.typed_columns().items()]
        rows = self.raw.conform(raw_rows).select(
            *typed_exprs, struct(*self.raw.columns).alias(RAW)
        )
        return with_reject_reason(rows, self.clean)

    def passing(self, validated: DataFrame) -> DataFrame:
        """Return the rows that pass row-level validation, conformed to the clean schema."""
        return self.clean.conform(filter_accepted(validated))

    def rejects(self, validated: DataFrame) -> DataFrame:
        """Return the raw values and reject reason of each rejected row."""
        return filter_rejected(validated).select(f"{RAW}.*", REASON_COLUMN)

    def clean_rows(self, raw_rows: DataFrame) -> DataFrame:
        """Return the clean rows that ``load`` would write, without writing anything."""
        rows = self.passing(self.screen(raw_rows))
        if not self.clean.key:
            return rows
        return self.clean.conform(
            deduplicate_with_conflicts(rows, self.clean.key).filter("NOT in_conflict")
        )

    def load(
        self, raw_rows: DataFrame, folder: str, strict: bool = False
    ) -> LoadResult:
        """Overwrite the clean table and its quarantine, so that reruns are idempotent.

        With ``strict``, any rejected row raises ``LoadValidationError`` and nothing is written.
        """
        spark = raw_rows.sparkSession
        validated = self.screen(raw_rows)
        rows = self.passing(validated)
        copies = raw_rows.select(lit(1).alias("copies"))
        if self.clean.key:
            deduplicated = materialize(deduplicate_with_conflicts(rows, self.clean.key))
            validated = reject_conflicts(validated, deduplicated, self.clean.key)
            rows = copies = deduplicated.filter("NOT in_conflict")
        if strict:
            raise_on_rejects(self.clean.name, self.rejects(validated))
        tables = {self.clean: rows, self.raw.quarantine: self.rejects(validated)}
        clean, quarantine = overwrite_tables_atomically(spark, folder, tables)
        return LoadResult(raw_rows, clean, quarantine, copies)

    def append(self, raw_rows: DataFrame, folder: str, delivery: int) -> DataFrame:
        """Append a batch's new keys to a keyed table; return the full table with ``refused_rows``.

        Existing rows are never updated. Duplicates are skipped, and a row that differs from the
        existing one is quarantined as ``refused_revision``. Replaying a batch is idempotent.
        """
        spark = raw_rows.sparkSession
        key = list(self.clean.key)
        table = Table(spark, folder, self.clean.with_fields(DELIVERY))
        quarantine = Table(spark, folder, self.raw.quarantine.with_fields(DELIVERY))
        validated = self.screen(raw_rows)
        typed_exprs = (
            col(field.name).try_cast(field.type).alias(field.name)
            for field in self.clean.fields
        )
        row_struct = struct(*typed_exprs)
        existing = table.read().select(*key, row_struct.alias("stored"))
        joined = deduplicate_with_conflicts(self.passing(validated), key).join(
            existing, key, "left"
        )
        with materialized(joined) as deduplicated, changing(spark, folder) as commit:
            has_conflict = col("in_conflict") | (row_struct != col("stored"))
            conflict_lookup = deduplicated.withColumn(
                "finding", when(has_conflict, struct("stored"))
            )
            flagged = lookup_around_hot_keys(
                validated, conflict_lookup, key, isnull(REASON_COLUMN)
            )
            reason = coalesce(
                REASON_COLUMN,
                when(row_struct != col("finding.stored"), REFUSED_REVISION),
                when(isnotnull("finding") & isnull("finding.stored"), CONFLICTING_ID),
            )
            audit_columns = {DELIVERY.name: lit(delivery)}
            new_rows = deduplicated.filter(
                "stored IS NULL AND NOT in_conflict"
            ).withColumns(audit_columns)
            rejects = self.rejects(
                flagged.withColumn(REASON_COLUMN, reason)
            ).withColumns(audit_columns)
            run_in_parallel(
                spark,
                lambda: table.append(new_rows, change=commit),
                lambda: quarantine.append_missing(rejects, commit),
            )
        revisions = self.screen(
            quarantine.read().filter(col(REASON_COLUMN) == REFUSED_REVISION)
        )
        revision_counts = revisions.groupBy(*key).agg(count("*").alias("refused_rows"))
        return (
            table.read().join(revision_counts, key, "left").fillna({"refused_rows": 0})
        )
