"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine similarity of at least ``t`` equals a distance of at most
``r = sqrt(2 - 2t)``. Each vector's home cell is the Voronoi cell of its nearest pivot. By the
triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at most
``2r`` farther away than its own, and it is replicated to such cells. Cells are then joined
independently, with oversized cells split into tiles.

Every replica adds a shuffled row, so cells are as large as task memory allows. Each task then splits
its tile into inner cells by the same rule, which prunes more pairs without further replication.

The result is exact for any choice of pivots, but pruning depends on the data. Clustered vectors are
replicated to few cells. Uniformly distributed high-dimensional vectors are replicated to half of
them, and the cost degrades to that of a blocked all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    floor,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martkit.llm.components import connected_components, union_sets
from martkit.llm.tiles import TILE_KEY, with_tiles
from martkit.operators.joins import join_dimension, lookup_around_hot_keys
from martkit.operators.reuse import materialize, materialized

MIN_PIVOTS = 16
MAX_PIVOTS = 4096

# Maximum number of inner cells per tile, and minimum average number of vectors per inner cell.
INNER_PIVOTS = 64
INNER_CELL_ROWS = 256

# Maximum number of cosine similarities that a task holds in memory at once.
BLOCK_COSINES = 1 << 19

# Bounds on the rounding error of a computed distance and of a computed cosine.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-9


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    pivots: int | None = None,
    tile_bytes: int = 64 << 20,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its
    own id). Identical vectors are deduplicated before the join and weighted by their count, and
    links are counted without being enumerated. Each side of a tile takes at most about
    ``tile_bytes`` in double precision, regardless of dimension. ``pivots`` defaults to one per
    ``tile_bytes`` of distinct vectors, clamped to between 16 and 4,096.

    Rows with a null id never link, nor do vectors that are null, empty or zero, or contain a null,
    NaN or infinity. Vectors of different dimensions never link. Duplicate rows link with each
    other; rows with the same id but different vectors are treated as separate rows.
    """
    rows = embeddings.select(
        "vec_id",
        when(col("vec_id").isNotNull() & _is_finite_nonzero(), col("embedding")).alias(
            "vector"
        ),
    )
    # Materialize the generated node ids before use, so that a task retry cannot change them.
    distinct_df = materialize(
        rows.dropna(subset=["vector"])
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    (total_bytes,) = distinct_df.agg(
        zeroifnull(F.sum(_row_bytes(size("vector"))))
    ).first()
    num_pivots = pivots or max(MIN_PIVOTS, math.ceil(total_bytes / tile_bytes))
    pivots_by_dim = _sample_pivots(distinct_df, min(num_pivots, MAX_PIVOTS))
    with materialized(
        _with_cell_assignments(distinct_df, pivots_by_dim, _cosine_to_radius(threshold))
    ) as assignments:
        matches = materialize(_join_within_cells(assignments, threshold, tile_bytes))
    summary = _summarize_vector_links(distinct_df, matches)
    component = coalesce("finding.component_id", "vec_id")
    return lookup_around_hot_keys(
        rows, summary, ["vector"], isnotnull("vector")
    ).select(
        "vec_id",
        zeroifnull("finding.n_links").alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _cosine_to_radius(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _row_bytes(dim: Column) -> Column:
    """Estimate the in-memory size of a vector row: ``dim`` doubles plus its ids and counts."""
    return 8 * dim + 64


def _is_finite_nonzero() -> Column:
    """Check that ``embedding`` is finite, nonzero and has no null elements.

    NaN sorts above infinity, so the minimum and maximum are enough to check finiteness.
    """
    min_val = array_min("embedding")
    max_val = array_max("embedding")
    no_nulls = ~exists("embedding", lambda value: value.isNull())
    return (
        no_nulls
        & (min_val > -math.inf)
        & (max_val < math.inf)
        & ((min_val < 0) | (max_val > 0))
    )


def _sample_pivots(distinct_df: DataFrame, num_pivots: int) -> dict[int, np.ndarray]:
    """Sample pivots by hash and return them as unit vectors, keyed by dimension."""
    sample = (
        distinct_df.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(num_pivots)
        .toArrow()
    )
    vectors = sorted((row.values.to_numpy() for row in sample["vector"]), key=len)
    return {
        dim: _l2_normalize(_rescale_vectors(np.stack(list(group))))
        for dim, group in groupby(vectors, len)
    }


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, which is exact and keeps squares in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _rescale_vectors(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))


def _find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's home cell and a mask of the cells that may contain a neighbour."""
    distance = _pairwise_distances(unit_vectors, pivots)
    home = distance.argmin(axis=1)
    min_distance = distance.min(axis=1, keepdims=True)
    margin = 2 * (radius + DISTANCE_TOLERANCE)
    is_candidate = distance - min_distance <= margin
    # In Euclidean space, the distance to the hyperplane bisecting two pivots prunes more cells.
    pivot_distance = _pairwise_distances(pivots[home], pivots) + DISTANCE_TOLERANCE
    is_candidate &= distance**2 - min_distance**2 <= margin * pivot_distance
    return home, is_candidate


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells it is replicated to."""
    home, is_candidate = _find_candidate_cells(unit_vectors, pivots, radius)
    # Replicate in only one direction per pair of cells, chosen by parity to balance cell sizes.
    target = np.arange(len(pivots))
    source = home[:, None]
    can_replicate = (target != source) & (
        (target < source) == ((target + source) % 2 == 0)
    )
    return home, is_candidate & can_replicate


def _with_cell_assignments(
    distinct_df: DataFrame, pivots: Mapping[int, np.ndarray], radius: float
) -> DataFrame:
    """Add the ``home`` cell and replica cells (``visited``). Each dimension has separate cells."""

    def assign_batch(rows: pa.RecordBatch, dim: int) -> pa.RecordBatch:
        dim_pivots = pivots.get(dim, np.eye(1, dim))
        home, replica_mask = assign_cells(
            _l2_normalize(_to_scaled_matrix(rows["vector"])), dim_pivots, radius
        )
        offsets = np.concatenate([[0], replica_mask.sum(axis=1).cumsum()])
        replica_cells = pa.ListArray.from_arrays(
            offsets, replica_mask.nonzero()[1] + dim * MAX_PIVOTS
        )
        with_home = rows.append_column("home", pa.array(home + dim * MAX_PIVOTS))
        return with_home.append_column("visited", replica_cells)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = BLOCK_COSINES // max([1, *map(len, pivots.values())])
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims).tolist():
                group = batch.filter(dims == dim)
                yield from (
                    assign_batch(group.slice(i, step), dim)
                    for i in range(0, len(group), step)
                )

    vectors = distinct_df.select("node", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, home bigint, visited array<bigint>"
    return vectors.mapInArrow(assign_partition, schema)


def _join_within_cells(
    assignments: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return the link count and local component root of each linked ``node``, per tile.

    Each vector is indexed in its home cell and probes both that cell and its replica cells.
    """
    cells = concat(array("home", "home"), "visited")
    replicated = assignments.select(
        "*", posexplode(cells).alias("stop", "cell")
    ).select(
        "cell",
        "node",
        "copies",
        "vector",
        (col("stop") > 0).alias("probes"),
        (col("stop") > 1).alias("guest"),
    )

    def sort_and_join(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("probes"), threshold)

    tile_rows = ceil(tile_bytes / _row_bytes(floor(col("cell") / MAX_PIVOTS)))
    tiles = with_tiles(replicated, tile_rows).groupBy(*TILE_KEY)
    return tiles.applyInArrow(sort_and_join, "node bigint, other bigint, links bigint")


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, is_replica = (
        tile[name].to_numpy() for name in ("node", "copies", "guest")
    )
    num_entries = len(tile) - int(tile["probes"].to_numpy().sum())
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probes, entries, is_match in _iter_matching_blocks(
        _to_scaled_matrix(tile["vector"]), num_entries, threshold
    ):
        # Two vectors with the same home cell probe each other; count their link only once.
        is_match &= is_replica[probes, None] | (nodes[probes, None] > nodes[entries])
        link_counts[probes] += np.einsum("pe,e->p", is_match, copies[entries])
        link_counts[entries] += np.einsum("pe,p->e", is_match, copies[probes])
        # Skip pairs that are already connected, as most are in a dense near-duplicate cluster.
        to_merge = np.flatnonzero(is_match & (roots[probes, None] != roots[entries]))
        roots = union_sets(
            roots, probes[to_merge // len(entries)], entries[to_merge % len(entries)]
        )
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def inner_blocks(
    unit_vectors: np.ndarray, num_entries: int, radius: float
) -> Iterator[tuple]:
    """Yield blocks of probe and entry indices that cover each pair within ``radius`` exactly once.

    The first ``num_entries`` vectors are the index entries, and the rest are the probes.
    """
    if not num_entries:
        return
    pivots = unit_vectors[
        : num_entries : max(INNER_CELL_ROWS, math.ceil(num_entries / INNER_PIVOTS))
    ]
    chunks = np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) * len(pivots) / BLOCK_COSINES)
    )
    assignments = (_find_candidate_cells(chunk, pivots, radius) for chunk in chunks)
    home, is_candidate = map(np.concatenate, zip(*assignments))
    for cell in np.unique(home[:num_entries]):
        entries = np.flatnonzero(home[:num_entries] == cell)
        probes = num_entries + np.flatnonzero(is_candidate[num_entries:, cell])
        step = max(1, BLOCK_COSINES // len(entries))
        yield from (
            (probes[i : i + step], entries) for i in range(0, len(probes), step)
        )


def _iter_matching_blocks(
    vectors: np.ndarray, num_entries: int, threshold: float
) -> Iterator[tuple]:
    """Yield the candidate probes, entries and match mask for blocks from ``inner_blocks``."""
    unit_vectors = _l2_normalize(vectors)
    # Single precision is twice as fast. It only prefilters probes, with a margin for rounding error.
    unit_f32 = unit_vectors.astype(np.float32)
    lower_bound = threshold - (unit_vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for probes, entries in inner_blocks(
        unit_vectors, num_entries, _cosine_to_radius(threshold)
    ):
        candidates = probes[
            (unit_f32[entries] @ unit_f32[probes].T).max(axis=0) >= lower_bound
        ]
        if not len(candidates):
            continue
        cosines = unit_vectors[candidates] @ unit_vectors[entries].T
        is_match = cosines >= threshold - COSINE_TOLERANCE
        # Rounding in a matrix product depends on its shape, so recheck borderline pairs individually.
        borderline = np.flatnonzero(is_match & (cosines < threshold + COSINE_TOLERANCE))
        for i, j in zip(*np.divmod(borderline, len(entries))):
            is_match[i, j] = (
                _cosine_similarity(vectors[candidates[i]], vectors[entries[j]])
                >= threshold
            )
        yield candidates, entries, is_match


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )


def _summarize_vector_links(distinct_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each duplicated or linked vector with its link count and component as ``finding``."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(connected_components(matches), "node")
    linked_vectors = materialize(
        distinct_df.join(linked_nodes, "node", "left")
        .select(
            "vector",
            "copies",
            "first_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_vectors.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    finding = struct("n_links", "component_id").alias("finding")
    return join_dimension(linked_vectors, component_ids, ["component"]).select(
        "vector", "copies", finding
    )
