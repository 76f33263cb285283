"""Overwrite, append to and upsert into Parquet tables defined by a ``TableSpec``.

Every write is atomic, and writes that share the same ``change`` are committed together. A table
supports one writer at a time. A query that is running while files are swapped may fail and need to
be retried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, expr, lit

from martkit.operators.merging import (
    null_safe_join,
    upsert_rows,
    with_keys,
    null_safe_anti_join,
)
from martkit.operators.reuse import materialized, parallel_map
from martkit.operators.summaries import union_by_name
from martkit.sources.changes import AtomicCommit, changing, open_output
from martkit.sources.csv_files import write_csv
from martkit.sources.folders import Location, is_same_folder
from martkit.sources.readers import LAYOUT_FILE, read_table, resolve_stored_spec
from martkit.sources.spec import TableSpec

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# A partition is compacted once it has more than MOST_SMALL_FILES files under SMALL_FILE_BYTES.
MOST_SMALL_FILES = 16
SMALL_FILE_BYTES = 16 << 20

# Number of leading keys per file to probe against the changes before joining on all its keys.
LEADING_KEYS = 16


class Table:
    """A writable Parquet table in a folder.

    Opening creates an empty table if none exists and completes any interrupted commit. Data that
    this library did not write cannot be opened.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.location = open_output(spark, folder, f"{spec.name}.parquet")
        self.location.make_folder()
        self.path = self.location.path
        self.spec = resolve_stored_spec(spark, folder, spec)

    @property
    def was_written(self) -> bool:
        """Whether the table has ever been written, even with zero rows."""
        return (self.location / LAYOUT_FILE).exists()

    def read(self) -> DataFrame:
        """Read the table's current rows. Call again after each write."""
        return self._scan(self.path).select(*self.spec.columns)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        if not self.was_written:
            return self.read()
        partitions = [
            value for (value,) in df.select(self._partition).distinct().collect()
        ]
        return self._scan_partitions(partitions).select(*self.spec.columns)

    def replace(self, df: DataFrame, change: AtomicCommit | None = None) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the rows as written.

        If ``change`` is given, the returned DataFrame is readable only until that commit ends.
        """
        with changing(self.spark, self.folder, change) as commit:
            staging_dir = self._draft(df, commit)
            (staging_dir / LAYOUT_FILE).write_text(json.dumps(self._layout))
            commit.put(staging_dir, self.location.name)
        return self._scan(staging_dir.path if change else self.path).select(
            *self.spec.columns
        )

    def clear(self, change: AtomicCommit | None = None) -> None:
        """Truncate the table."""
        with changing(self.spark, self.folder, change) as commit:
            staging_dir = commit.draft()
            (staging_dir / LAYOUT_FILE).write_text(json.dumps(self._layout))
            commit.put(staging_dir, self.location.name)

    def seed_from(self, folder: str) -> None:
        """Initialize this table as a copy of the one in ``folder``, unless already written."""
        if self.was_written:
            return
        if is_same_folder(self.spark, folder, self.folder):
            raise ValueError(f"{self.path} cannot start as a copy of itself")
        self.replace(read_table(self.spark, folder, self.spec))

    def replace_partitions(
        self, df: DataFrame, change: AtomicCommit | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with changing(self.spark, self.folder, change) as commit:
            self._check_layout(commit)
            for partition in self._draft(df, commit).data():
                commit.put(partition, f"{self.location.name}/{partition.name}")

    def append(
        self,
        df: DataFrame,
        load_time: datetime | None = None,
        change: AtomicCommit | None = None,
    ) -> DataFrame | None:
        """Append rows, matching columns by name and filling missing columns with defaults.

        If ``change`` is given, return the appended rows, readable only until that commit ends.
        """
        with changing(self.spark, self.folder, change) as commit:
            self._check_layout(commit)
            staging_dir = self._swap([], self.spec.conform(df, load_time), commit)
        return (
            self._scan(staging_dir.path).select(*self.spec.columns) if change else None
        )

    def append_missing(self, df: DataFrame, change: AtomicCommit | None = None) -> None:
        """Idempotently append rows not yet in the table, preserving duplicates (EXCEPT ALL)."""
        df = self.spec.conform(df)
        self.append(
            df.exceptAll(self.read()) if self.was_written else df, change=change
        )

    def upsert(
        self,
        updates: DataFrame,
        deletions: DataFrame | None = None,
        change: AtomicCommit | None = None,
    ) -> None:
        """Insert new keys and overwrite the supplied columns of existing keys, even with null.

        Only the rows listed in ``deletions`` are deleted. The upsert is idempotent. A key must
        always map to the same partition.
        """
        if deletions is None:
            self.merge(updates, partial(upsert_rows, spec=self.spec), change)
            return

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            is_update = col("is_deleted").isNull()
            remaining = null_safe_anti_join(
                existing, changes.filter(~is_update), self.spec.key
            )
            return upsert_rows(
                remaining, changes.filter(is_update)[updates.columns], self.spec
            )

        self.merge(
            union_by_name([updates, deletions.withColumn("is_deleted", lit(True))]),
            apply_changes,
            change,
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        change: AtomicCommit | None = None,
    ) -> None:
        """Rewrite the files containing keys in ``changes`` as ``merge_fn(their rows, changes)``.

        Finding those files scans only the key columns of the affected partitions. The result is
        written once, and all other files are left untouched.
        """
        if not (self.spec.key and self.spec.partitioning):
            raise ValueError(
                f"{self.spec.name} needs a key and a partitioning to be updated"
            )
        with changing(self.spark, self.folder, change) as commit:
            self._check_layout(commit)
            with materialized(changes) as materialized_changes:
                if partitions := self._partitions_of(materialized_changes):
                    files = self._files_holding(materialized_changes, partitions)
                    self._swap(
                        files,
                        merge_fn(self._read_files(files), materialized_changes),
                        commit,
                    )

    def compact(self) -> None:
        """Compact the small files in partitions that have accumulated too many of them."""
        files_to_compact = []
        for partition in (
            self.location.data() if self.spec.partitioning else [self.location]
        ):
            small_files = partition.data(below_bytes=SMALL_FILE_BYTES)
            files_to_compact += (
                small_files if len(small_files) > MOST_SMALL_FILES else []
            )
        if files_to_compact:
            with changing(self.spark, self.folder) as commit:
                self._check_layout(commit)
                self._swap(
                    files_to_compact,
                    self._read_files(files_to_compact).hint("rebalance"),
                    commit,
                )

    @property
    def _layout(self) -> dict[str, object]:
        partition_column = self.spec.partitioning and self.spec.partitioning.column
        return {"folders": partition_column, "columns": self.spec.columns}

    def _check_layout(self, change: AtomicCommit) -> None:
        """Reject a partial write that would mix partitioning schemes or drop existing columns."""
        stored_layout = json.loads((self.location / LAYOUT_FILE).read_text() or "{}")
        if stored_layout == self._layout:
            return
        if stored_layout and stored_layout["folders"] != self._layout["folders"]:
            raise ValueError(
                f"{self.path} is partitioned differently and cannot be updated"
            )
        if dropped_columns := set(stored_layout.get("columns", ())) - set(
            self.spec.columns
        ):
            raise ValueError(
                f"updating {self.path} would lose its columns {sorted(dropped_columns)}"
            )
        change.put_note(f"{self.location.name}/{LAYOUT_FILE}", json.dumps(self._layout))

    @property
    def _partition(self) -> Column:
        return expr(self.spec.partitioning.expression).alias(
            self.spec.partitioning.column
        )

    def _partitions_of(self, changes: DataFrame) -> list[int]:
        """Return the partitions affected by ``changes``. Raise if it contains duplicate keys."""
        key_counts = (
            self.spec.conform(changes).groupBy(self._partition, *self.spec.key).count()
        )
        max_counts = (
            key_counts.groupBy(self.spec.partitioning.column)
            .agg(F.max("count"))
            .collect()
        )
        if any(max_count > 1 for _, max_count in max_counts):
            raise ValueError(
                f"the changes to {self.spec.name} hold a key more than once"
            )
        return [value for value, _ in max_counts]

    def _files_holding(
        self, changes: DataFrame, partitions: list[int]
    ) -> list[Location]:
        """Return exactly the files that contain a key in ``changes``.

        A large change set matches most files on their leading keys, which are few enough to
        broadcast. Only the remaining files need all their keys joined against the changes.
        """
        partition_column = self.spec.partitioning.column
        key = self.spec.key
        if not any(
            (self.location / f"{partition_column}={value}").exists()
            for value in partitions
        ):
            return []
        relative_path = concat(
            lit(f"{partition_column}="),
            partition_column,
            lit("/"),
            "_metadata.file_name",
        )
        existing = self._scan_partitions(partitions)
        changed_keys = self.spec.conform(changes).select(*key)
        existing_keys = existing.select(
            *key, relative_path.alias("file_name"), "_metadata.row_index"
        )

        def collect_file_names(df: DataFrame) -> set[str]:
            return {name for (name,) in df.select("file_name").distinct().collect()}

        leading_keys = existing_keys.filter(col("row_index") < LEADING_KEYS)
        matched_files = collect_file_names(
            null_safe_join(changed_keys, broadcast(leading_keys), key, "inner")
        )
        if remaining_files := collect_file_names(leading_keys) - matched_files:
            remaining_keys = existing_keys.filter(
                col("file_name").isin(*remaining_files)
            )
            matched_files |= collect_file_names(
                with_keys(remaining_keys, changed_keys, key)
            )
        return [self.location / name for name in sorted(matched_files)]

    def _swap(
        self, old_files: Iterable[Location], df: DataFrame, change: AtomicCommit
    ) -> Location:
        """Stage ``df`` to replace ``old_files`` on commit, and return the staging directory."""
        staging_dir = self._draft(df, change)
        for file in old_files:
            change.take_out(self.location.name + file.path.removeprefix(self.path))
        for entry in staging_dir.data():
            partition_exists = (self.location / entry.name).exists()
            for staged in entry.data() if partition_exists else [entry]:
                change.put(
                    staged,
                    self.location.name + staged.path.removeprefix(staging_dir.path),
                )
        return staging_dir

    def _draft(self, df: DataFrame, change: AtomicCommit) -> Location:
        """Stage ``df`` with few files per partition; rebalancing splits large partitions.

        Sorting lets scans skip row groups, which substitutes for an index.
        """
        df = self.spec.conform(df)
        partitioning = self.spec.partitioning
        staging_dir = change.draft()
        if not partitioning:
            df.write.parquet(staging_dir.path)
            return staging_dir
        with_partition = df.select("*", self._partition)
        with_file_group = with_partition.withColumn(
            "file_group", expr(partitioning.file_group or partitioning.column)
        )
        rebalanced_df = with_file_group.hint("rebalance", "file_group")
        sorted_df = rebalanced_df.sortWithinPartitions(
            partitioning.column, "file_group", *self.spec.key
        )
        sorted_df.drop("file_group").write.partitionBy(partitioning.column).parquet(
            staging_dir.path
        )
        return staging_dir

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema_with_partition).parquet(path)

    def _scan_partitions(self, partitions: list[int]) -> DataFrame:
        return self._scan(self.path).filter(
            col(self.spec.partitioning.column).isin(partitions)
        )

    def _read_files(self, files: Iterable[Location]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(
            *(file.path for file in files)
        )


def overwrite_table(
    spark: SparkSession, folder: str, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Overwrite a table with ``df`` and return the rows as written."""
    return Table(spark, folder, spec).replace(df)


def overwrite_tables_atomically(
    spark: SparkSession, folder: str, dfs_by_spec: Mapping[TableSpec, DataFrame]
) -> list[DataFrame]:
    """Overwrite several tables in parallel within a single atomic commit."""
    dfs_by_table = {Table(spark, folder, spec): df for spec, df in dfs_by_spec.items()}
    with changing(spark, folder) as commit:
        parallel_map(
            spark,
            lambda table: table.replace(dfs_by_table[table], commit),
            dfs_by_table,
        )
    return [table.read() for table in dfs_by_table]


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically write all reports, each to ``reports/NAME.parquet``, and return them by name.

    Sort order is preserved by reading the numbered part files back in order.
    """
    targets = {name: f"reports/{name}.parquet" for name in reports}
    paths = {
        name: open_output(spark, folder, target).path
        for name, target in targets.items()
    }

    def write_report(name: str) -> None:
        staging_dir = commit.draft()
        reports[name].write.parquet(staging_dir.path)
        commit.put(staging_dir, targets[name])

    def read_report(name: str) -> DataFrame:
        report_df = spark.read.schema(reports[name].schema).parquet(paths[name])
        return report_df.orderBy("_metadata.file_name", "_metadata.row_index")

    with changing(spark, folder) as commit:
        parallel_map(spark, write_report, reports)
    return {name: read_report(name) for name in reports}


def export_csv(spark: SparkSession, folder: str, spec: TableSpec, df: DataFrame) -> str:
    """Overwrite the ``NAME.csv`` directory with ``df`` as CSV files and return its path."""
    target = open_output(spark, folder, f"{spec.name}.csv")
    with changing(spark, folder) as commit:
        staging_dir = commit.draft()
        write_csv(spec.conform(df), staging_dir.path)
        commit.put(staging_dir, target.name)
    return target.path
