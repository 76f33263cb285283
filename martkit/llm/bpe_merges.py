"""BPE merges: merge the lowest-ranked adjacent pair first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

NO_TOKEN = 2**31 - 1


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece to token ids. A heap keeps this near-linear even for millions of bytes."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


class PairMergeTable:
    """Lookup table from token pairs to merged tokens, for vectorized BPE over short pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[NO_TOKEN << 32 | NO_TOKEN] = NO_TOKEN
        self._pairs, self._merged = np.array(sorted(merges.items())).T.copy()
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's packed 32-bit token ids. Each iteration applies one merge per piece.

        All pieces share one linked list, separated by sentinel nodes that never merge.
        """
        offsets = np.cumsum([0, *map(len, pieces)])
        ids = np.insert(
            self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)], offsets, NO_TOKEN
        )
        sentinels = offsets + np.arange(len(offsets))
        indices = np.arange(len(ids))
        prev_idx = indices - 1
        next_idx = np.minimum(indices + 1, indices[-1])

        def get_candidates(idx: np.ndarray) -> np.ndarray:
            pairs = ids[idx] << 32 | ids[next_idx[idx]]
            table_idx = self._pairs.searchsorted(pairs)
            return (
                np.where(
                    self._pairs[table_idx] == pairs, self._merged[table_idx], NO_TOKEN
                )
                << 32
                | idx
            )

        candidates = get_candidates(indices)
        while len(
            best := (minima := np.minimum.reduceat(candidates, sentinels))[
                minima >> 32 != NO_TOKEN
            ]
        ):
            idx = best & 0xFFFFFFFF
            right_idx = next_idx[idx]
            ids[idx], ids[right_idx], candidates[right_idx] = (
                best >> 32,
                NO_TOKEN,
                NO_TOKEN << 32,
            )
            next_idx[idx] = next_idx[right_idx]
            prev_idx[next_idx[idx]] = idx
            candidates[idx], candidates[prev_idx[idx]] = get_candidates(
                idx
            ), get_candidates(prev_idx[idx])
        is_token = ids != NO_TOKEN
        packed = ids[is_token].astype(np.int32).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((4 * is_token.cumsum()[sentinels]).tolist())
        ]
