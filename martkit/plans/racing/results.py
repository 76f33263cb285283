"""Classifications, lap-level reports and season standings. All expect deduplicated results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from martkit.operators.stretches import with_ranks
from martkit.plans.racing.laps import get_lap_times
from martkit.plans.racing.schema import ENTRANT_KEY, RACE_SESSION_TYPE, SEASON_KEY


def get_classification(results: DataFrame) -> DataFrame:
    """Return the results with the finishing position cast to an integer."""
    return results.withColumn("finish_position", col("finish_position").try_cast("int"))


def join_results_and_laps(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Full outer join laps to results. A result without laps is preserved as a single row."""
    return get_lap_times(laps).join(
        get_classification(results), list(ENTRANT_KEY), "full"
    )


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute the standings per series and season. Drivers with equal points share a rank."""
    # Decimal sums do not depend on row order, so floating-point error cannot break ties.
    decimal_points = col("points").try_cast("decimal(32,16)")
    total_points = when(
        count(decimal_points) == count("points"),
        F.round(F.sum(decimal_points), 3).cast("double"),
    ).otherwise(F.round(F.sum("points"), 3))
    is_race = col("session_type") == RACE_SESSION_TYPE
    position = col("finish_position")
    totals = results.groupBy(*SEASON_KEY, "driver").agg(
        coalesce(total_points, lit(0.0)).alias("points"),
        count_if(is_race).alias("races"),
        count_if(is_race & (position == 1)).alias("wins"),
        count_if(is_race & position.between(1, 3)).alias("podiums"),
    )
    ranked = with_ranks(
        totals.withColumn("debit", -col("points")), SEASON_KEY, "debit", "driver"
    )
    return ranked.select(*totals.columns, col("place").cast("int").alias("standing"))
