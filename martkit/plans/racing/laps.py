"""Lap times, consistency, pace and track positions.

All functions expect deduplicated laps. None requires all rows for a driver or a lap to fit in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from martkit.functions.dates import duration_seconds
from martkit.functions.numbers import MAX_BIGINT
from martkit.operators.joins import join_dimension
from martkit.operators.stretches import with_ranks
from martkit.operators.windows import ordered_window, cumulative_frame
from martkit.plans.racing.schema import ENTRANT_KEY, SESSION_KEY

SESSION_LAP_KEY = (*SESSION_KEY, "lap_number")

# A driver's running totals are computed in chunks of this many lap numbers.
LAPS_PER_CHUNK = 1024


def is_timed() -> Column:
    """Return a predicate that matches laps with a positive lap time."""
    return col("lap_time_us") > 0


def get_lap_times(laps: DataFrame) -> DataFrame:
    """Return each lap's recorded time in seconds, without filtering."""
    return laps.select(
        *ENTRANT_KEY, "lap_number", duration_seconds("lap_time_us").alias("lap_seconds")
    )


def compute_consistency(laps: DataFrame) -> DataFrame:
    """Compute the best, mean and sample standard deviation of timed laps per session and driver."""
    lap_time = when(is_timed(), col("lap_time_us"))
    return laps.groupBy(*ENTRANT_KEY).agg(
        count("*").alias("laps"),
        count(lap_time).alias("timed_laps"),
        duration_seconds(F.min(lap_time)).alias("best_seconds"),
        duration_seconds(avg(lap_time)).alias("mean_seconds"),
        duration_seconds(stddev_samp(lap_time)).alias("stddev_seconds"),
    )


def compute_relative_pace(laps: DataFrame) -> DataFrame:
    """Compute each driver's mean ratio to the field's per-lap median time and fastest lap count."""
    lap_time = col("lap_time_us")
    timed_laps = laps.filter(is_timed())
    ranked = with_ranks(timed_laps, SESSION_LAP_KEY, "lap_time_us", "driver")
    with_counts = join_dimension(
        ranked, ranked.groupBy(*SESSION_LAP_KEY).count(), SESSION_LAP_KEY, "inner"
    )
    median_rows = with_counts.filter(F.abs(2 * col("seat") - col("count") - 1) <= 1)
    lap_stats = median_rows.groupBy(*SESSION_LAP_KEY).agg(
        avg(lap_time).alias("median"), F.min("lowest").alias("best")
    )
    with_pace = join_dimension(
        ranked.select(*timed_laps.columns), lap_stats, SESSION_LAP_KEY
    ).withColumns(
        {"pace": lap_time / col("median"), "is_fastest": lap_time == col("best")}
    )
    return with_pace.groupBy(*ENTRANT_KEY).agg(
        count("*").alias("timed_laps"),
        avg("pace").alias("pace_ratio"),
        count_if("is_fastest").alias("fastest_laps"),
    )


def compute_track_positions(laps: DataFrame) -> DataFrame:
    """Compute elapsed time, position and gap to the leader after each lap.

    All three are null from a driver's first missing or untimed lap onward.
    """
    elapsed = col("elapsed")
    elapsed_times = _with_elapsed(laps.filter(col("lap_number") >= 1))
    with_sort_key = elapsed_times.withColumn(
        "clock", coalesce(elapsed, lit(MAX_BIGINT))
    )
    return with_ranks(with_sort_key, SESSION_LAP_KEY, "clock", "driver").select(
        *ENTRANT_KEY,
        "lap_number",
        duration_seconds(elapsed).alias("elapsed_seconds"),
        when(elapsed.isNotNull(), col("place")).cast("int").alias("track_position"),
        duration_seconds(elapsed - col("lowest")).alias("gap_seconds"),
    )


def _with_elapsed(laps: DataFrame) -> DataFrame:
    """Compute each driver's cumulative time, null from the first missing or untimed lap onward.

    Lap numbers are unique, so there are no gaps if the running count of timed laps equals the lap
    number.
    """
    chunk_key = [*ENTRANT_KEY, "stint"]
    laps = laps.withColumn("stint", floor(col("lap_number") / LAPS_PER_CHUNK))
    aggregates = {"timed": count_if(is_timed()), "time": F.sum("lap_time_us")}
    preceding_window = ordered_window(ENTRANT_KEY, "stint").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = (
        laps.groupBy(*chunk_key)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *chunk_key,
            *(
                F.sum(name).over(preceding_window).alias(f"earlier_{name}")
                for name in aggregates
            ),
        )
        .dropna(subset=["earlier_timed"])
    )
    chunk_window = cumulative_frame(ordered_window(chunk_key, "lap_number"))
    running_totals = laps.withColumns(
        {name: expr.over(chunk_window) for name, expr in aggregates.items()}
    )
    timed_count, total_time = (
        zeroifnull(f"earlier_{name}") + col(name) for name in aggregates
    )
    elapsed = when(timed_count == col("lap_number"), total_time).alias("elapsed")
    return running_totals.join(chunk_offsets, chunk_key, "left").select(
        *ENTRANT_KEY, "lap_number", elapsed
    )
