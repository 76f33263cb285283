"""Fit Bradley-Terry strengths with iterative Spark jobs, each linear in the number of results.

Each iteration computes every driver's gradient (``surplus``: actual minus expected wins) and
updates the ratings (log-strengths) with a Newton step. The step is solved in fixed-size blocks of
similarly rated drivers. When matchups cross blocks, it only approximates the Newton step and is
scaled following Barzilai and Borwein (1988). Converged series are excluded from later iterations.
"""

from __future__ import annotations

import math
import sys
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from martkit.operators.joins import join_dimension
from martkit.operators.reuse import materialize, materialized
from martkit.operators.stretches import with_ranks
from martkit.operators.summaries import union_by_name
from martkit.plans.racing.schema import EVENT_KEY, DRIVER_KEY

# Pickle ``_solve_block`` by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRIVERS_PER_BLOCK = 64
MAX_ITERATIONS = 500

# Convergence tolerances for the gradient, normalized by its curvature.
NEARLY_SETTLED, SETTLED = 1e-2, 1e-10


class IntegrationGrid(NamedTuple):
    """Grid spacing and lower and upper margins for the integral in ``_compute_expected_losses``."""

    spacing: float
    below: float
    above: float


# Accurate to about 1e-7 and 1e-13, respectively.
COARSE = IntegrationGrid(0.5, 8.0, 3.0)
FINE = IntegrationGrid(0.3, 15.0, 3.6)


def fit_strengths(
    entries: DataFrame, block_drivers: int = DRIVERS_PER_BLOCK
) -> DataFrame:
    """Return matchups, wins and ``strength`` per driver from materialized per-race matchups."""
    with ExitStack() as stack:
        state = stack.enter_context(
            materialized(_initialize_state(entries, block_drivers))
        )
        (max_abs_rating,), grid = (
            state.agg(zeroifnull(F.max(F.abs("rating")))).first(),
            COARSE,
        )
        for _ in range(MAX_ITERATIONS):
            active = state.filter("NOT settled").drop("worst")
            with stack.pop_all(), materialized(
                _compute_rating_updates(entries, active, max_abs_rating, grid)
            ) as updates:
                updated_state = _apply_rating_updates(updates, grid == FINE).select(
                    *active.columns, "worst"
                )
                state = stack.enter_context(
                    materialized(
                        union_by_name([state.filter("settled"), updated_state])
                    )
                )
            unconverged = state.filter("NOT settled")
            max_residual, max_abs_rating = unconverged.agg(
                F.max("worst"), F.max(F.abs("rating"))
            ).first()
            if max_residual is None:
                strength = exp("rating").alias("strength")
                return materialize(
                    state.select(*DRIVER_KEY, "duels", "duels_won", strength)
                )
            grid = FINE if max_residual < NEARLY_SETTLED else grid
    raise ArithmeticError(f"the strengths did not settle in {MAX_ITERATIONS} passes")


def _initialize_state(entries: DataFrame, block_drivers: int) -> DataFrame:
    """Initialize each driver's rating, ``block``, index (``seat``) and within-block matchups."""
    wins = col("duels_won")
    losses = col("duels") - col("duels_won")
    driver_totals = (
        entries.groupBy(*DRIVER_KEY)
        .agg(F.sum("duels").alias("duels"), F.sum("duels_won").alias("duels_won"))
        .withColumn("rating", log((wins + 1) / (losses + 1)))
    )
    with_blocks = with_ranks(driver_totals, ["series_id"], "rating", "driver").select(
        *driver_totals.columns, "seat", ceil(col("seat") / block_drivers).alias("block")
    )
    starters = collect_list(struct("seat", "finish_position")).alias("starters")
    event_blocks = (
        join_dimension(entries, with_blocks, DRIVER_KEY, "inner")
        .groupBy(*EVENT_KEY, "block")
        .agg(starters)
    )
    pair_counts = (
        event_blocks.select("series_id", "starters", inline("starters"))
        .withColumn("other", explode("starters"))
        .filter("other.finish_position <> finish_position")
        .groupBy("series_id", "seat", col("other.seat").alias("rival"))
        .count()
    )
    opponents = collect_list(struct("rival", "count")).alias("rivals")
    opponents_by_driver = pair_counts.groupBy("series_id", "seat").agg(opponents)
    initial_history = dict.fromkeys(
        ("last_step", "last_scale", "last_surplus"), lit(0.0)
    )
    return with_blocks.join(
        opponents_by_driver, ["series_id", "seat"], "left"
    ).withColumns({**initial_history, "settled": lit(False)})


def _compute_rating_updates(
    entries: DataFrame, state: DataFrame, max_abs_rating: float, grid: IntegrationGrid
) -> DataFrame:
    """Add each driver's gradient including the prior (``surplus``) and Newton step (``move``)."""
    penalty_gradient = tanh(col("rating") / 2)
    driver_stats = state.join(
        _compute_expected_losses(entries, state, max_abs_rating, grid), list(DRIVER_KEY)
    )
    driver_stats = driver_stats.withColumns(
        {
            "pull": penalty_gradient,
            "anchoring": (1 - penalty_gradient * penalty_gradient) / 2 + 1e-12,
            "surplus": col("losses")
            - (col("duels") - col("duels_won"))
            - penalty_gradient,
        }
    )
    blocks = driver_stats.groupBy("series_id", "block")
    return blocks.applyInArrow(
        _solve_block, f"{driver_stats.schema.toDDL()}, move double"
    )


def _compute_expected_losses(
    entries: DataFrame, state: DataFrame, max_abs_rating: float, grid: IntegrationGrid
) -> DataFrame:
    """Compute the mean and variance of each driver's losses, for ``|rating| <= max_abs_rating``.

    ``b / (a + b)`` is the probability that an exponential variable with rate ``a`` exceeds one with
    rate ``b``: the integral of the first's PDF times the second's CDF. Summing the PDFs and CDFs of
    a pool of drivers once per log-time grid point therefore covers all of its matchups. A driver's
    opponents are the pool of the whole race minus the pool of drivers in the same position.
    """
    min_index = math.floor(-(max_abs_rating + grid.below) / grid.spacing)
    grid_indices = sequence(
        lit(min_index), lit(math.ceil((max_abs_rating + grid.above) / grid.spacing))
    )
    cumulative_hazard = exp(least(col("rating") + col("tick") * grid.spacing, lit(50)))
    pdf = cumulative_hazard * exp(-cumulative_hazard)
    cdf = -expm1(-cumulative_hazard)
    is_tied = col("tied") > 1
    pool_key = [*EVENT_KEY, "pool"]
    pools = array_compact(array(lit(math.inf), when(is_tied, col("finish_position"))))
    pool_members = join_dimension(entries, state, DRIVER_KEY, "inner").select(
        *EVENT_KEY, "driver", "rating", "tied", explode(pools).alias("pool")
    )
    pool_totals = (
        pool_members.withColumn("tick", explode(grid_indices))
        .groupBy(*pool_key, "tick")
        .agg(F.sum(cdf).alias("all_rung"), F.sum(pdf).alias("all_ringing"))
        .groupBy(*pool_key)
        .agg(collect_list(struct("tick", "all_rung", "all_ringing")).alias("ticks"))
    )
    weight = when(col("pool") == math.inf, 1).otherwise(-1) * pdf * grid.spacing

    def integrate(total_column: str, driver_term: Column) -> Column:
        return F.sum(
            weight * (col(total_column) - when(is_tied, 0).otherwise(driver_term))
        )

    return (
        join_dimension(pool_members, pool_totals, pool_key, "inner")
        .select(*pool_members.columns, inline("ticks"))
        .groupBy(*DRIVER_KEY)
        .agg(
            integrate("all_rung", cdf).alias("losses"),
            integrate("all_ringing", pdf).alias("variance"),
        )
    )


def _solve_block(block: pa.Table) -> pa.Table:
    """Add each driver's Newton step as ``move``, holding the ratings in other blocks fixed."""
    block = block.sort_by("seat")
    driver_index, rating, total_matchups, variance, penalty_curvature, gradient = (
        block[name].to_numpy()
        for name in ("seat", "rating", "duels", "variance", "anchoring", "surplus")
    )
    pair_counts = np.zeros((len(block), len(block)))
    for row, opponents in zip(pair_counts, block["rivals"].to_pylist()):
        for opponent in opponents or ():
            row[opponent["rival"] - driver_index[0]] = opponent["count"]
    coupling = pair_counts * (1 - np.tanh((rating[:, None] - rating) / 2) ** 2) / 4
    block_variance = coupling.sum(axis=1)
    diagonal = np.where(
        pair_counts.sum(axis=1) < total_matchups,
        np.maximum(variance, block_variance),
        block_variance,
    )
    newton_step = np.linalg.solve(
        np.diag(diagonal * (1 + 1e-12) + penalty_curvature) - coupling, gradient
    )
    return block.append_column("move", pa.array(newton_step))


def _apply_rating_updates(updates: DataFrame, allow_convergence: bool) -> DataFrame:
    """Apply the Newton steps, with a per-series shift relative to the virtual opponent.

    The step size may double between iterations, but is capped at half the previous size after a
    large overshoot.
    """
    newton_step, gradient, last_gradient, last_step = map(
        col, ("move", "surplus", "last_surplus", "last_step")
    )
    shift = -F.sum(col("pull") + col("anchoring") * newton_step) / F.sum("anchoring")
    slope_before = F.sum(last_step * last_gradient)
    slope_after = F.sum(last_step * gradient)
    barzilai_borwein_scale = F.max("last_scale") * try_divide(
        slope_before, slope_before - slope_after
    )
    last_step_size = F.max(F.abs(last_step))
    max_step_size = when(slope_after < -slope_before / 2, last_step_size / 2).otherwise(
        greatest(2 * last_step_size, lit(1.0))
    )
    scale = least(
        when(
            (F.max("block") > 1) & (barzilai_borwein_scale > 0), barzilai_borwein_scale
        ).otherwise(1.0),
        try_divide(
            max_step_size,
            greatest(F.max(newton_step) + shift, -F.min(newton_step) - shift),
        ),
    )
    max_residual = F.max(F.abs(gradient) / (1 + col("variance")))
    series_stats = updates.groupBy("series_id").agg(
        shift.alias("shift"), scale.alias("scale"), max_residual.alias("worst")
    )
    is_converged = (col("worst") < SETTLED) & lit(allow_convergence)
    step = when(is_converged, 0.0).otherwise(
        col("scale") * (newton_step + col("shift"))
    )
    return join_dimension(updates, series_stats, ["series_id"]).withColumns(
        {
            "rating": col("rating") + step,
            "last_step": step,
            "last_scale": col("scale"),
            "last_surplus": gradient,
            "settled": is_converged,
        }
    )
