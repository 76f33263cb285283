"""Exactly-once batch ingestion from a file stream.

Structured Streaming discovers new files, applies row-level transformations and commits the rows to
a journal. Each journal batch is then merged into the target tables by a regular Spark batch job,
which can use window functions, upserts and adaptive skew handling. Unlike ``foreachBatch``, this
needs no Python callback server, and a lost table can be rebuilt from the journal. A run lists and
reads only the journal batches that it merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martkit.operators.merging import LAST_BATCH, add_totals
from martkit.sources.changes import changing
from martkit.sources.folders import Location
from martkit.sources.ledger import Ledger
from martkit.sources.spec import Field, Partitioning, TableSpec, by_hash
from martkit.sources.tables import Table

BATCH_COLUMN = "batch"
LAST_BATCH_FIELD = Field(LAST_BATCH, "int", "The latest batch that the totals include")


def stream_quarantine_spec(source_spec: TableSpec) -> TableSpec:
    """Return a source's streaming quarantine spec, separate from its batch quarantine table."""
    return replace(source_spec.quarantine, name=f"{source_spec.name}_stream_quarantine")


@dataclass(frozen=True)
class Batch:
    """The rows ingested by one run. Batches are numbered from 1 and merged in order."""

    number: int
    rows: DataFrame
    state: str

    def remember(
        self, df: DataFrame, key: Sequence[str], asked: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df`` to the stream's history and return prior rows that may match ``asked``.

        The history table is hash-partitioned by key and compacted as small files accumulate. Only
        the buckets for the keys in ``asked`` (default: ``df``) are read.
        """
        with_batch_id = df.withColumn(BATCH_COLUMN, lit(self.number))
        fields = tuple(
            Field(name, data_type) for name, data_type in with_batch_id.dtypes
        )
        spec = TableSpec(
            "history", "Earlier rows", fields, tuple(key), partitioning=by_hash(*key)
        )
        history = Table(df.sparkSession, self.state, spec)
        marker_file = f"_batches/{self.number}"
        if not (history.location / marker_file).exists():
            with changing(df.sparkSession, self.state) as commit:
                history.append(with_batch_id, change=commit)
                commit.put_note(f"{history.location.name}/{marker_file}")
            history.compact()
        candidates = history.read_near(df if asked is None else asked)
        return candidates.filter(col(BATCH_COLUMN) < self.number).drop(BATCH_COLUMN)

    def stamp(self, increments: DataFrame) -> DataFrame:
        """Tag the increments with this batch's ID, as required by ``add_totals``."""
        return increments.withColumn(LAST_BATCH, lit(self.number))

    def add_to(self, totals: Table, increments: DataFrame) -> None:
        """Idempotently add this batch's increments to a table of running totals."""
        totals.merge(self.stamp(increments), partial(add_totals, key=totals.spec.key))

    def quarantine(
        self, folder: str, source_spec: TableSpec, rejected: DataFrame
    ) -> None:
        """Overwrite this batch's partition of the streaming quarantine table with ``rejected``."""
        batch_partitioning = Partitioning(BATCH_COLUMN, str(self.number))
        spec = replace(
            stream_quarantine_spec(source_spec), partitioning=batch_partitioning
        )
        Table(rejected.sparkSession, folder, spec).replace_partitions(rejected)


def ingest_stream(
    stream: DataFrame, table: Table, merge_fn: Callable[[Batch], None]
) -> None:
    """Write all available stream data to the journal as one batch and pass it to ``merge_fn``.

    The journal is stored next to ``table``, which tracks the batches merged into it. Any that are
    missing, because a merge was interrupted or the table was overwritten, are replayed first with
    the same ID and rows, so ``merge_fn`` must be idempotent.
    """
    journal = _Journal(stream, f"{table.folder}/{table.spec.name}.intake")
    merged_batches = Ledger(stream.sparkSession, f"{table.path}/_merged_batches")
    for batch_id in range(len(merged_batches) + 1, journal.receive() + 1):
        merge_fn(journal.batch(batch_id))
        merged_batches.record(batch_id)


class _Journal:
    """An append-only log of all rows ingested from a stream, with a file manifest per batch."""

    def __init__(self, stream: DataFrame, state: str):
        self._stream = stream
        self._spark = stream.sparkSession
        self._state = state
        self._folder = Location(self._spark, f"{state}/journal")
        self._received = Ledger(self._spark, f"{state}/received")

    def receive(self) -> int:
        """Run the stream until all new files are ingested and return the latest batch ID.

        The sink's metadata log expires old entries to stay small, so files committed by an
        interrupted run are recorded in a manifest before the stream restarts.
        """
        last_batch_id = len(self._received)
        last_batch_id += self._note_files(last_batch_id + 1)
        writer = (
            self._numbered(last_batch_id + 1)
            .writeStream.partitionBy(BATCH_COLUMN)
            .option("retention", "7d")
        )
        query = writer.trigger(availableNow=True).start(
            self._folder.path,
            format="parquet",
            checkpointLocation=f"{self._state}/checkpoint",
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return last_batch_id + self._note_files(last_batch_id + 1)

    def batch(self, batch_id: int) -> Batch:
        """Read a batch from the files in its manifest, so Spark's size estimate is accurate."""
        file_names = json.loads(self._received[batch_id])
        paths = (
            f"{self._folder.path}/{BATCH_COLUMN}={batch_id}/{name}"
            for name in file_names
        )
        return Batch(
            batch_id,
            self._spark.read.schema(self._stream.schema).parquet(*paths),
            self._state,
        )

    def _note_files(self, batch_id: int) -> bool:
        """Record the files that the sink committed for a batch; return whether there are any."""
        if not (self._folder / "_spark_metadata").exists():
            return False
        committed = self._spark.read.schema(self._numbered(batch_id).schema).parquet(
            self._folder.path
        )
        path_suffixes = (
            file.partition(f"/journal/{BATCH_COLUMN}={batch_id}/")[2]
            for file in committed.inputFiles()
        )
        if file_names := sorted(filter(None, path_suffixes)):
            self._received.record(batch_id, json.dumps(file_names))
        return bool(file_names)

    def _numbered(self, batch_id: int) -> DataFrame:
        return self._stream.withColumn(BATCH_COLUMN, lit(batch_id))
