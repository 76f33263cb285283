"""Partitioning of similarity join cells into tiles of bounded size.

Within a cell, every probe row must be compared with every indexed row. An oversized cell has both
sides hash-partitioned into splits, and each pair of splits forms a tile that any task can process.
Every pair of rows appears in exactly one tile, so no pair is dropped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martkit.operators.reuse import materialize

TILE_KEY = ("cell", "tile")


def with_tiles(df: DataFrame, tile_rows: int | Column) -> DataFrame:
    """Add a ``tile`` column, replicating each row once for every tile it belongs to.

    ``df`` must have ``cell``, ``node`` and the boolean ``probes``. Each tile gets at most roughly
    ``tile_rows`` rows per side; ``tile_rows`` may depend on ``cell``.
    """

    def count_splits(side_filter: Column) -> Column:
        return ceil(count_if(side_filter) / tile_rows)

    is_probe = col("probes")
    splits = df.groupBy("cell").agg(
        count_splits(is_probe).alias("across"), count_splits(~is_probe).alias("down")
    )
    # Oversized cells are rare. Materialize them so Spark knows their size and can broadcast them.
    oversized_cells = materialize(splits.filter("across > 1 OR down > 1"))
    grid_width, grid_height = (greatest(name, lit(1)) for name in ("across", "down"))
    split_id = pmod(
        xxhash64("node", "cell"), when(is_probe, grid_width).otherwise(grid_height)
    )
    probe_tiles = sequence(
        split_id, split_id + (grid_height - 1) * grid_width, grid_width
    )
    index_tiles = sequence(split_id * grid_width, (split_id + 1) * grid_width - 1)
    tile_id = explode(when(is_probe, probe_tiles).otherwise(index_tiles))
    return df.join(oversized_cells, "cell", "left").select(
        *df.columns, tile_id.alias("tile")
    )
