"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if
the document contains the whole item. Items are therefore partitioned by size, as in LSH Ensemble
(Zhu et al., 2016), and each partition scans a document in overlapping windows of twice its maximum
item size. Within a partition, the containment threshold implies a minimum Jaccard similarity with
some window, which determines the number of hash functions. An item that shares a MinHash value with
any window is a candidate, and is verified against the document's actual shingles.

The benchmark is sent to the executors in blocks of bounded size. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, size

from martkit.llm.batches import to_utf8_bytes, apply_text_udf
from martkit.llm.documents import ngram_hashes, ngrams, normalized_words, word_hashes
from martkit.operators.reuse import materialize

# Index overhead per item in bytes, excluding its text, at the default settings.
ITEM_BYTES = 2000

# Long documents are hashed in overlapping chunks of at least this many shingles.
SHINGLE_CHUNK_SIZE = 1 << 13


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and resource limits for the contamination search.

    A document is contaminated if it contains at least ``threshold`` of an item's distinct shingles.
    If they fall within one passage of the item's length, the false negative probability is below
    ``miss_chance``; it is slightly higher for scattered shingles. Each index is limited to about
    ``block_bytes``, and a larger benchmark requires one pass over the documents per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 256 << 20

    def hash_count(self, num_shingles: int, span: int) -> int:
        """Return the number of hash functions needed to find an item in windows of ``2 * span``."""
        intersection_size = self.threshold * num_shingles
        jaccard = intersection_size / (num_shingles + 2 * span - intersection_size)
        return math.ceil(math.log(self.miss_chance) / math.log1p(-jaccard))

    def shingle_hashes(self, words: Sequence[str]) -> np.ndarray:
        """Return the hashes of all shingles, in order."""
        return ngram_hashes(
            word_hashes(" ".join(words).encode().split()), self.shingle_words
        )


class SizePartition:
    """MinHash index of the items whose shingle count is in ``(span / 2, span]``."""

    def __init__(
        self, span: int, shingles: Mapping[int, np.ndarray], config: SearchConfig
    ):
        self.span = span
        self.hash_count = config.hash_count(min(map(len, shingles.values())), span)
        multipliers = _hash_multipliers(self.hash_count)
        minhashes = np.concatenate(
            [np.outer(hashes, multipliers).min(0) for hashes in shingles.values()]
        )
        order = minhashes.argsort()
        self.minima = minhashes[order]
        self.items = np.repeat(np.array(list(shingles), np.int32), self.hash_count)[
            order
        ]
        # Prefilter that rejects most of a document's hash values with a single lookup.
        self.occupied = np.zeros(max(1 << 18, 8 << len(minhashes).bit_length()), bool)
        self.occupied[self._slots(minhashes)] = True

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) >> 8 & len(self.occupied) - 1

    def candidates(self, signatures: np.ndarray) -> Iterator[int]:
        """Yield the indices of items that share a MinHash value with any window signature."""
        values = signatures[:, : self.hash_count].ravel()
        values = values.compress(self.occupied.take(self._slots(values)))
        starts = self.minima.searchsorted(values)
        for start in set(
            starts[self.minima.take(starts, mode="clip") == values].tolist()
        ):
            end = self.minima.searchsorted(self.minima[start], "right")
            yield from self.items[start:end].tolist()


class BenchmarkIndex:
    """Search index over one block of benchmark items, given as ``(id, text)`` pairs."""

    def __init__(self, items: Sequence[tuple[object, str]], config: SearchConfig):
        self.search = config
        self.items = [
            (item_id, " ".join(normalized_words(text))) for item_id, text in items
        ]
        by_span = defaultdict(dict)
        for item_index, (_, text) in enumerate(self.items):
            if len(shingles := np.unique(config.shingle_hashes(text.split()))):
                by_span[1 << (len(shingles) - 1).bit_length()][item_index] = shingles
        self.partitions = [
            SizePartition(span, by_span[span], config) for span in sorted(by_span)
        ]
        self.multipliers = _hash_multipliers(
            max((p.hash_count for p in self.partitions), default=0)
        )

    def matches(self, text: str) -> list[tuple[object, float]]:
        """Return the id and exact containment score of each item found in the text."""
        words = normalized_words(text)
        n = self.search.shingle_words
        candidates = [self.items[i] for i in sorted(self._candidates(words))]
        if not candidates:
            return []
        item_shingles = [
            set(ngrams(item_text.split(), n)) for _, item_text in candidates
        ]
        shared_shingles = set().union(*item_shingles).intersection(ngrams(words, n))
        scores = (
            len(shingles & shared_shingles) / len(shingles)
            for shingles in item_shingles
        )
        scored = zip((item_id for item_id, _ in candidates), scores)
        return [
            (item_id, score)
            for item_id, score in scored
            if score >= self.search.threshold
        ]

    def _candidates(self, words: Sequence[str]) -> set[int]:
        shingles = self.search.shingle_hashes(words)
        candidates = set()
        overlap = max((partition.span for partition in self.partitions), default=0)
        step = max(SHINGLE_CHUNK_SIZE, overlap)
        for start in range(0, len(shingles), step):
            minima = np.outer(
                shingles[start : start + step + overlap], self.multipliers
            )
            span = 1
            for partition in self.partitions:
                minima = _block_minima(minima, partition.span // span)
                span = partition.span
                signatures = (
                    np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima
                )
                candidates.update(partition.candidates(signatures))
        return candidates


def _hash_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` hash multipliers. Each is odd, so it permutes 64-bit values."""
    return np.random.PCG64(0).random_raw(count) | np.uint64(1)


def _block_minima(values: np.ndarray, block_size: int) -> np.ndarray:
    num_blocks = len(values) // block_size
    minima = (
        values[: num_blocks * block_size]
        .reshape(num_blocks, block_size, values.shape[1])
        .min(axis=1)
    )
    remainder = values[num_blocks * block_size :]
    return np.vstack([minima, remainder.min(axis=0)]) if len(remainder) else minima


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    Matching ignores case and punctuation. Null or empty texts and items shorter than a shingle
    never match. Ids, including nulls, are passed through unchanged, and duplicate documents or
    items produce duplicate matches.
    """
    results = (
        documents.select("doc_id", inline(matches))
        for matches in _iter_match_columns(benchmark, config)
    )
    return reduce(DataFrame.union, results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches, preserving all columns."""
    for block_index, matches in enumerate(_iter_match_columns(benchmark, config)):
        # Materialize between blocks so that a task never holds several indexes in memory.
        documents = (materialize(documents) if block_index else documents).filter(
            size(matches) == 0
        )
    return documents


def _iter_match_columns(benchmark: DataFrame, config: SearchConfig) -> Iterator[Column]:
    """Yield a column of matches in ``text`` per benchmark block. Always yields at least one."""
    items = benchmark.select("item_id", to_utf8_bytes(col("text")))
    return_type = f"array<struct<item_id: {items.dtypes[0][1]}, containment: double>>"
    block, size_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if size_bytes >= config.block_bytes:
            yield apply_text_udf(
                BenchmarkIndex(block, config).matches, return_type, col("text")
            )
            block, size_bytes = [], 0
        block.append((item_id, text.decode(errors="replace")))
        size_bytes += len(text) + ITEM_BYTES
    yield apply_text_udf(
        BenchmarkIndex(block, config).matches, return_type, col("text")
    )
