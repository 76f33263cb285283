"""Corpus-level line deduplication using only built-in DataFrame functions.

Line hashes are stored in levels of sorted runs, as in an LSM tree. Each batch of documents counts
its lines, uses sort-merge anti-joins to drop those already frequent in an existing run, and writes
the rest as a new run. When a level is full, its runs are compacted into one run of the next level.
A batch therefore writes only its own hashes, and the number of runs it reads is logarithmic in the
number of batches.

Runs are Parquet files bucketed and sorted by hash, so joining a batch to them shuffles only the
batch.
"""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from martkit.llm.documents import document_key, unique_column_name
from martkit.operators.joins import (
    join_dimension,
    lookup_around_hot_keys,
    hide_partitioning,
)
from martkit.operators.reuse import materialize
from martkit.sources.folders import Location, create_scratch_folder

MIN_DOCUMENTS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
RUN_COLUMNS = "line_hash binary, documents bigint"


def split_lines(text: Column) -> Column:
    """Split text into an array of lines. Null or empty text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def line_occurrences(documents: DataFrame) -> DataFrame:
    """Return ``document``, ``position`` and a 128-bit ``line_hash`` for each non-blank line.

    Lines are normalized before hashing by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    lines = documents.select(document_key().alias("document"), "text").select(
        "document", posexplode(split_lines(col("text"))).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    # lower() is much faster than translate(), but it would also change non-ASCII letters.
    normalized = when(octet_length("line") == length("line"), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    line_hash = unhex(md5(normalized)).alias("line_hash")
    return lines.filter(trimmed != "").select("document", "position", line_hash)


class LineIndex:
    """A persistent index of each line's document frequency, counted up to ``min_documents``.

    Every update writes a new run and then a new numbered manifest, so an interrupted job leaves the
    index unchanged. Compacted runs stay on disk for active readers; folders not listed in the
    latest manifest may be deleted. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.folder = Location(spark, folder)
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        manifests = [
            file for file in self.folder.children() if file.name.startswith("manifest-")
        ]
        state = json.loads(manifests[-1].read_text()) if manifests else {}
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"{folder} counts up to {state['min_documents']} documents"
            )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets: int = state.get("buckets", buckets or shuffle_partitions)
        self.levels: list[list[str]] = state.get("levels", [[]])
        self.batches: list[str] = state.get("batches", [])

    def add(self, name: str, occurrences: DataFrame) -> None:
        """Index the ``line_occurrences`` of new documents. No-op if the batch name exists."""
        if name in self.batches:
            return
        line_documents = occurrences.select("line_hash", "document").distinct()
        counts = line_documents.groupBy("line_hash").agg(count("*").alias("documents"))
        with self._opened(sum(self.levels, [])) as runs:
            for run in runs:
                frequent = run.filter(col("documents") >= self.min_documents).select(
                    "line_hash"
                )
                counts = counts.join(frequent.hint("merge"), "line_hash", "left_anti")
            levels = self._compacted(
                [[*self.levels[0], self._write_run(counts)], *self.levels[1:]]
            )
        self._commit(levels, [*self.batches, name])

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of each line seen in at least ``min_documents`` documents.

        ``documents`` is a lower bound: counting stops once a single run reaches the threshold.
        """
        with self._opened(sum(self.levels, [])) as runs:
            frequent = self._merged(runs).filter(col("documents") >= self.min_documents)
            return materialize(frequent)

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        current_level, *higher_levels = levels
        if len(current_level) < self.runs_per_level:
            return levels
        next_level, *remaining_levels = higher_levels or [[]]
        with self._opened(current_level) as runs:
            merged_run = self._write_run(self._merged(runs))
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _merged(self, runs: Sequence[DataFrame]) -> DataFrame:
        empty = self.spark.sql("SELECT X'' AS line_hash, 0L AS documents WHERE false")
        # Spark 4.1 treats a union of bucketed scans as bucketed, but does not merge the buckets.
        entries = reduce(
            DataFrame.union,
            (hide_partitioning(run, ["line_hash"]) for run in runs),
            empty,
        )
        return entries.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _commit(self, levels: list[list[str]], batches: list[str]) -> None:
        settings = {"min_documents": self.min_documents, "buckets": self.buckets}
        temp_manifest = self.folder / f"draft-{uuid.uuid4().hex}"
        temp_manifest.write_text(
            json.dumps({**settings, "levels": levels, "batches": batches})
        )
        temp_manifest.move_to(self.folder / f"manifest-{len(batches):09}.json")
        self.levels, self.batches = levels, batches

    def _write_run(self, counts: DataFrame) -> str:
        run_name = f"run-{uuid.uuid4().hex}"
        writer = counts.repartition(self.buckets, "line_hash").write
        with self._table_name() as table:
            bucketed = writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
            bucketed.saveAsTable(
                table, format="parquet", path=(self.folder / run_name).uri
            )
        return run_name

    @contextmanager
    def _opened(self, run_names: Sequence[str]) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack:
            tables = [stack.enter_context(self._table_name()) for _ in run_names]
            for table, run_name in zip(tables, run_names):
                self.spark.sql(
                    f"CREATE TABLE {table} ({RUN_COLUMNS}) USING parquet CLUSTERED BY (line_hash)"
                    f" SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                    path=(self.folder / run_name).uri,
                )
            yield [self.spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog, so runs are temporarily registered as
        external tables.
        """
        table = f"martkit_line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def frequent_lines(
    occurrences: DataFrame, min_documents: int, batches: int
) -> DataFrame:
    """Build a new index over a corpus in ``batches`` batches and return its frequent lines."""
    spark = occurrences.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark, "lines"), min_documents)
    document_batch_id = pmod(xxhash64("document"), lit(batches))
    for batch_id in range(batches):
        index.add(str(batch_id), occurrences.filter(document_batch_id == batch_id))
    return index.frequent()


def with_lines_removed(
    documents: DataFrame,
    output_col: str,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Add a struct ``output_col`` of the cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    A line found in at least ``min_documents`` documents is removed from all of them, regardless of
    how they are split into ``batches``. If ``index`` is given, its frequent lines are removed
    instead. Blank lines are always kept, and null text becomes an empty string. All rows are
    preserved; rows with the same ``doc_id`` (including null) and text count as one document.
    """
    occurrences = materialize(line_occurrences(documents))
    frequent = (
        index.frequent()
        if index
        else frequent_lines(occurrences, min_documents, batches)
    )
    key_col, dropped_col, lines_col = (
        unique_column_name(documents, f"{output_col}_{suffix}") for suffix in "abc"
    )
    lookup = frequent.withColumns({"copies": col("documents"), "finding": lit(True)})
    positions = (
        lookup_around_hot_keys(occurrences, lookup, ["line_hash"], lit(True))
        .filter("finding")
        .groupBy(col("document").alias(key_col))
        .agg(collect_set("position").alias(dropped_col))
    )
    joined = join_dimension(
        documents.withColumn(key_col, document_key()), positions, [key_col]
    )
    dropped_positions = coalesce(dropped_col, array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_positions
    )
    result = struct(
        array_join(transform(kept_positions, lambda i: col(lines_col)[i]), "\n").alias(
            "text"
        ),
        size(lines_col).cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
    )
    cleaned = joined.withColumn(lines_col, split_lines(col("text"))).withColumn(
        output_col, result
    )
    return cleaned.drop(key_col, dropped_col, lines_col)


def drop_frequent_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove frequent lines from ``text``, preserving all rows and columns.

    See ``with_lines_removed`` for the removal rules.
    """
    output_col = unique_column_name(documents, "cleaned")
    cleaned = with_lines_removed(documents, output_col, min_documents, index=index)
    return cleaned.withColumn("text", col(output_col)["text"]).drop(output_col)
