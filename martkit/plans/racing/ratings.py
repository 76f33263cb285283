"""Estimate Bradley-Terry strengths from finishing orders.

Each pair of drivers with different positions in a race is a matchup (a "duel" in column names). A
driver of strength ``a`` beats one of strength ``b`` with probability ``a / (a + b)``. As a prior,
each driver also gets one win and one loss against a virtual opponent of strength 1, which makes the
solution finite and unique. At the fitted strengths, every driver's expected wins equal actual wins.

Matchups are counted from ranks without enumerating pairs, and the same algorithm handles series of
any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from martkit.operators.joins import join_dimension
from martkit.operators.reuse import materialized
from martkit.operators.stretches import with_ranks
from martkit.plans.racing.schema import EVENT_KEY
from martkit.plans.racing.strength_fit import DRIVERS_PER_BLOCK, fit_strengths


def compute_strength_ratings(
    results: DataFrame, block_drivers: int = DRIVERS_PER_BLOCK
) -> DataFrame:
    """Compute matchups, wins and strength per series and driver from deduplicated race results."""
    with materialized(
        _with_matchups(results.dropna(subset=["finish_position"]))
    ) as entries:
        return fit_strengths(entries, block_drivers)


def _with_matchups(results: DataFrame) -> DataFrame:
    """Add tie, matchup and win counts to each result, dropping results with no matchups."""
    position_key = [*EVENT_KEY, "finish_position"]
    ranked = with_ranks(
        results.select(*position_key, "driver"), EVENT_KEY, "finish_position", "driver"
    )
    tie_counts = ranked.groupBy(*position_key).agg(count("*").alias("tied"))
    field_sizes = ranked.groupBy(*EVENT_KEY).agg(count("*").alias("field"))
    matchup_count = col("field") - col("tied")
    return (
        join_dimension(
            join_dimension(ranked, tie_counts, position_key), field_sizes, EVENT_KEY
        )
        .withColumns(
            {"duels": matchup_count, "duels_won": matchup_count - col("place") + 1}
        )
        .filter("duels > 0")
        .select(*position_key, "driver", "tied", "duels", "duels_won")
    )
