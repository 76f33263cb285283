"""Streaming job that updates each session's fastest-lap leaderboard from incoming laps.

Each lap is encoded as its time plus one bit in a bitmap covering a block of 64 lap numbers. Bitmaps
are merged with OR and times with MIN, so duplicates have no effect and prior laps are never reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    inline,
    shiftright,
    struct,
)

from martkit.functions.dates import duration_seconds
from martkit.operators.stretches import with_ranks
from martkit.plans.racing.laps import is_timed
from martkit.plans.racing.schema import ENTRANT_KEY, ENTRANT_FIELDS, LAPS, SESSION_KEY
from martkit.sources.readers import read_table_stream
from martkit.sources.spec import Field, TableSpec, by_hash
from martkit.sources.tables import Table
from martkit.streaming.intake import Batch, ingest_stream

LEADERBOARD = TableSpec(
    name="lap_leaderboard",
    comment="Each driver's fastest lap and place in each session",
    fields=(
        *ENTRANT_FIELDS,
        Field("timed_laps", "bigint", "Laps with a time above 0"),
        Field("best_seconds", "double", "The shortest of them"),
        Field("best_lap_number", "int", "The lowest lap number with that time"),
        Field("place", "int", "Drivers with equal times share a place"),
        Field(
            "best", "struct<lap_time_us:bigint,lap_number:int>", "The best lap, exactly"
        ),
        Field(
            "laps_seen", "array<struct<block:int,bits:bigint>>", "One bit per timed lap"
        ),
    ),
    key=ENTRANT_KEY,
    partitioning=by_hash(*SESSION_KEY),
)


def stream_lap_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update the fastest-lap leaderboard, reranking only sessions with new laps."""
    leaderboard = Table(spark, output_dir, LEADERBOARD)

    def merge_batch(batch: Batch) -> None:
        sessions = batch.rows.select(*SESSION_KEY).distinct()
        existing = leaderboard.read_near(batch.rows).join(
            sessions, list(SESSION_KEY), "left_semi"
        )
        existing_bitmaps = existing.select(*ENTRANT_KEY, inline("laps_seen"), "best")
        leaderboard.upsert(_rank_by_best_lap(existing_bitmaps.unionByName(batch.rows)))

    ingest_stream(
        _encode_lap_bitmaps(read_table_stream(spark, data_dir, LAPS)),
        leaderboard,
        merge_batch,
    )
    return leaderboard.read().drop("best", "laps_seen")


def _encode_lap_bitmaps(laps: DataFrame) -> DataFrame:
    return laps.filter(is_timed()).select(
        *ENTRANT_KEY,
        shiftright("lap_number", 6).alias("block"),
        expr("shiftleft(1L, lap_number & 63)").alias("bits"),
        struct("lap_time_us", "lap_number").alias("best"),
    )


def _rank_by_best_lap(lap_bitmaps: DataFrame) -> DataFrame:
    best_lap = F.min("best").alias("best")
    blocks = lap_bitmaps.groupBy(*ENTRANT_KEY, "block").agg(
        bit_or("bits").alias("bits"), best_lap
    )
    driver_stats = blocks.groupBy(*ENTRANT_KEY).agg(
        F.sum(bit_count("bits")).alias("timed_laps"),
        collect_list(struct("block", "bits")).alias("laps_seen"),
        best_lap,
    )
    with_best_time = driver_stats.withColumn("best_time", col("best.lap_time_us"))
    return with_ranks(with_best_time, SESSION_KEY, "best_time", "driver").withColumns(
        {
            "best_seconds": duration_seconds("best_time"),
            "best_lap_number": col("best.lap_number"),
        }
    )
