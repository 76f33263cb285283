"""Hamming distance self-join on 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign any thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold of at least
one partition (Qin et al., 2018). Thresholds can therefore be chosen per fingerprint, skipping a
partition where it has many candidates and searching a larger radius in another. The partitioning
and estimates affect only the cost; every matching pair is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import EDGE_SCHEMA, reduce_to_stars
from martkit.llm.tiles import TILE_KEY, with_tiles

BITS = 64

# Candidate counts are estimated from histograms over partition slices of at most this many bits.
SLICE_BITS = 11

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 32

# Approximate maximum number of probes that a task generates at once.
PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into slices, with the fingerprint distribution per slice.

    ``shares[s][v, d]`` is the fraction of fingerprints that differ from ``v`` in ``d`` bits of
    slice ``s``.
    """

    slices: Sequence[Sequence[int]]
    shares: Sequence[np.ndarray]
    population: int

    @property
    def bits(self) -> list[int]:
        """The positions of the partition's bits."""
        return [bit for bits in self.slices for bit in bits]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the search cost of each fingerprint at thresholds -1, 0, 1 and so on.

        The cost covers probes and candidate verification, and assumes independent slices.
        """
        levels = self.shares[0].shape[1]
        distance_pmf = np.eye(1, levels).repeat(len(fingerprints), axis=0)
        for bits, shares in zip(self.slices, self.shares):
            slice_pmf = shares[_pack_bits(fingerprints, bits)]
            convolved = [
                (distance_pmf[:, : d + 1] * slice_pmf[:, d::-1]).sum(axis=1)
                for d in range(levels)
            ]
            distance_pmf = np.column_stack(convolved)
        probe_counts = np.array(
            [math.comb(len(self.bits), d) for d in range(levels)], float
        )
        total_costs = (
            self.population * distance_pmf + PROBE_COST * probe_counts
        ).cumsum(axis=1)
        return np.column_stack([np.zeros(len(fingerprints)), total_costs])


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges that connect distinct ``node`` values within ``max_distance`` of each other.

    Each task reduces its verified pairs to star graphs, preserving connectivity. ``num_partitions``
    is the number of bit partitions, and defaults to the cheapest choice for the same number of
    uniformly distributed fingerprints.
    """
    partitions = plan_partitions(fingerprints, max_distance, num_partitions)
    keyed = fingerprints.select("node").mapInArrow(
        lambda batches: _entries_and_probes(batches, partitions, max_distance),
        "cell bigint, node bigint, probes boolean",
    )
    tiles = (
        with_tiles(keyed, tile_rows)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "probes")
    )
    return tiles.mapInArrow(
        lambda batches: reduce_to_stars(_verify_candidates(batches, max_distance)),
        EDGE_SCHEMA,
    )


def plan_partitions(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> list[BitPartition]:
    """Partition the bits and compute their histograms, in two passes over all fingerprints."""
    pair_counts = _sum_batch_counts(fingerprints, _bit_pair_counts).reshape(
        BITS + 1, BITS + 1
    )
    population = int(pair_counts[BITS, BITS])
    num_partitions = num_partitions or _choose_partition_count(population, max_distance)
    groups = group_correlated_bits(
        pair_counts[:BITS, :BITS] / max(1, population), num_partitions
    )
    partition_slices = [
        [
            part.tolist()
            for part in np.array_split(bits, math.ceil(len(bits) / SLICE_BITS))
        ]
        for bits in groups
    ]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        packed = (
            _pack_bits(values, bits) for slices in partition_slices for bits in slices
        )
        return np.concatenate(
            [np.bincount(codes, minlength=1 << SLICE_BITS) for codes in packed]
        )

    histograms = iter(
        _sum_batch_counts(fingerprints, compute_histograms).reshape(-1, 1 << SLICE_BITS)
    )
    return [
        BitPartition(
            slices,
            [_distance_distribution(next(histograms), max_distance) for _ in slices],
            population,
        )
        for slices in partition_slices
    ]


def _choose_partition_count(population: int, max_distance: int) -> int:
    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        thresholds = [
            (max_distance + 1 + i) // num_partitions - 1 for i in range(num_partitions)
        ]
        num_probes = sum(
            math.comb(width, d)
            for threshold in thresholds
            for d in range(threshold + 1)
        )
        return (
            num_partitions + num_probes
        ) * PROBE_COST + num_probes * population / 2**width

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(joint_probs: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    ``joint_probs[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated
    bits concentrates skew in a partition that can be skipped, and keeps the others selective.
    """
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-12
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the lowest-cost valid thresholds for each fingerprint, with one row per partition.

    ``costs[p][f, u]`` is the cost of threshold ``u - 1``. The ``u`` values of all partitions must
    sum to the distance plus one; dynamic programming allocates this budget across the partitions.
    """
    num_rows, levels = costs[0].shape
    min_cost = np.full((num_rows, levels), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = [
            cost[:, : budget + 1] + min_cost[:, budget::-1] for budget in range(levels)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_rows, levels - 1)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(num_rows), remaining]
        remaining = remaining - allocated
        thresholds.append(allocated - 1)
    return np.stack(thresholds[::-1])


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to every batch and sum the resulting fixed-length count arrays."""
    totals = count_fn(np.empty(0, np.int64))

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(sum(count_fn(batch[0].to_numpy()) for batch in batches))
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = fingerprints.select("node").mapInArrow(
        count_batches, "slot bigint, count bigint"
    )
    summed = partial_counts.groupBy("slot").agg(F.sum("count")).toArrow()
    totals[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals


def _bit_pair_counts(values: np.ndarray) -> np.ndarray:
    """Count co-occurrences of set bits. A 65th bit, always set, counts the fingerprints."""
    bits = np.column_stack(
        [values[:, None] >> np.arange(BITS) & 1, np.ones(len(values))]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _pack_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << offset for offset, bit in enumerate(bits))


def _enumerate_bit_masks(bits: Iterable[int], num_set: int) -> np.ndarray:
    """Return all masks with exactly ``num_set`` of the given bits set, as signed 64-bit integers."""
    masks = [sum(1 << bit for bit in subset) for subset in combinations(bits, num_set)]
    return np.array(masks, np.uint64).view(np.int64)


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(histogram))[:, None]
    by_distance = (
        histogram[values ^ _enumerate_bit_masks(range(SLICE_BITS), d)]
        for d in range(max_distance + 1)
    )
    return np.column_stack([counts.sum(axis=1) for counts in by_distance]) / max(
        1, histogram.sum()
    )


def _entries_and_probes(
    batches: Iterable[pa.RecordBatch],
    partitions: Sequence[BitPartition],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries and probes for each fingerprint.

    The join key, ``cell``, is a fingerprint with the bits outside one partition cleared.
    """

    def generate_rows(
        values: np.ndarray, mask: np.ndarray, flip_masks: np.ndarray, is_probe: bool
    ):
        step = max(1, PROBE_BATCH_SIZE // max(1, len(flip_masks)))
        for start in range(0, len(values), step):
            nodes = values[start : start + step]
            cells = ((nodes & mask)[:, None] ^ flip_masks).ravel()
            flags = np.full(len(cells), is_probe)
            yield pa.record_batch(
                {"cell": cells, "node": nodes.repeat(len(flip_masks)), "probes": flags}
            )

    for batch in batches:
        values = batch[0].to_numpy()
        allocation = allocate_thresholds(
            [partition.costs(values) for partition in partitions]
        )
        for partition, thresholds in zip(partitions, allocation):
            bits = partition.bits
            mask = _enumerate_bit_masks(bits, len(bits))
            yield from generate_rows(values, mask, _enumerate_bit_masks(bits, 0), False)
            for distance in range(thresholds.max(initial=-1) + 1):
                yield from generate_rows(
                    values[thresholds >= distance],
                    mask,
                    _enumerate_bit_masks(bits, distance),
                    True,
                )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each probe with its tile's entries, vectorized per batch, and yield matching pairs.

    Entries must precede probes within a tile. The entries of a batch's last tile are carried over
    to the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*carryover, batch])
        cell, tile, nodes, is_probe = (
            rows[name].to_numpy() for name in (*TILE_KEY, "node", "probes")
        )
        is_tile_start = np.concatenate(
            [[True], (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1])]
        )
        starts = np.flatnonzero(is_tile_start)
        tile_index = is_tile_start.cumsum() - 1
        entry_counts = np.bincount(tile_index[~is_probe], minlength=len(starts))
        carryover = rows.slice(starts[-1], entry_counts[-1]).to_batches()
        probes = nodes[is_probe]
        cursor = starts[tile_index[is_probe]]
        end = (starts + entry_counts)[tile_index[is_probe]]
        while (has_next := cursor < end).any():
            probes = probes[has_next]
            cursor = cursor[has_next] + 1
            end = end[has_next]
            candidates = nodes[cursor - 1]
            distance = np.bitwise_count((probes ^ candidates).view(np.uint64))
            is_match = (distance <= max_distance) & (candidates < probes)
            yield probes[is_match], candidates[is_match]
