"""Byte-level BPE: encode text to token ids and decode ids to bytes.

Text is pre-tokenized into pieces with a regex, and each piece is encoded independently. Long texts
are split into overlapping chunks that are pre-tokenized in parallel across the cluster. A chunk may
start mid-piece, but once one of its boundaries aligns with the preceding text, all its later
boundaries are correct too. Chunks are stitched at that boundary before the pieces are encoded, so
token ids never depend on the chunk size.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, filterfalse, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from martkit.llm.batches import map_partition_rows
from martkit.llm.bpe_merges import PairMergeTable, merge_bytes
from martkit.llm.documents import document_key
from martkit.llm.unicode_age import restrict_to_unicode_16

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default ranks.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pieces a chunk boundary can affect, e.g. by splitting 'll into ' and l.
UNSETTLED_PIECES = 2

# Per-task cache limits: the number of distinct pieces and the maximum length of a cached piece.
REMEMBERED_PIECES = 400_000
REMEMBERED_LENGTH = 64

PIECES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ids (lower ids merge first) and a pre-tokenization pattern.

    The pattern's matches must cover any input, and it must not use lookbehind or capture groups.
    Letter and digit classes follow Unicode 16.
    """

    ranks: Mapping[bytes, int]
    pattern: str = PATTERN

    def decoder(self) -> Callable[[np.ndarray], bytes | None]:
        """Build a function that decodes token ids to bytes, or to None if any id is unknown."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

        def decode(ids: np.ndarray) -> bytes | None:
            if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(tokens):
                return None
            token_bytes = tokens.take(ids)
            # Arrow stores the values of a new binary array contiguously in its last buffer.
            return (
                None
                if token_bytes.null_count
                else bytes(token_bytes.buffers()[2][: token_bytes.total_values_length])
            )

        return decode


def load_vocabulary(path: str | None = None, pattern: str = PATTERN) -> Vocabulary:
    """Read a local file of base64 tokens and ranks, by default from ``TOKENIZER_DIR``."""
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    fields = ranks_path.read_bytes().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{ranks_path} is not byte-level: it lacks a token for some byte"
        )
    return Vocabulary(ranks, pattern)


class Encoder(dict):
    """Per-task BPE encoder. Indexing by a piece returns its packed token ids and caches them."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.pattern = regex.compile(vocabulary.pattern)
        self._pairs: PairMergeTable | None = None

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_bytes(piece.encode(), self.ranks)).tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces."""
        restricted_text = restrict_to_unicode_16(text)
        pieces = self.pattern.findall(restricted_text, concurrent=False)
        if restricted_text == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def encode_pieces(self, pieces: Iterable[str]) -> np.ndarray:
        """Encode the pieces and concatenate their token ids in order."""
        packed = map(self.__getitem__, pieces)
        ids = bytearray()
        while batch := b"".join(islice(packed, PIECES_AT_ONCE)):
            ids += batch
        return np.frombuffer(ids, np.int32)

    def encode_all(
        self, rows: Iterable[tuple[object, Sequence[str]]]
    ) -> Iterator[tuple]:
        """Encode ``(key, pieces)`` pairs into ``(key, token_ids)`` pairs.

        Uncached pieces are merged in batches across rows, which is several times faster.
        """
        buffer, uncached, num_pieces = [], set(), 0
        for row in chain(rows, [None]):
            if row:
                buffer.append(row)
                uncached.update(filterfalse(self.__contains__, row[1]))
                num_pieces += len(row[1]) + 1
            if not row or num_pieces >= PIECES_AT_ONCE:
                self._learn(uncached)
                yield from ((key, self.encode_pieces(pieces)) for key, pieces in buffer)
                buffer, uncached, num_pieces = [], set(), 0

    def _learn(self, pieces: Iterable[str]) -> None:
        cacheable = (
            piece.encode() for piece in pieces if len(piece) <= REMEMBERED_LENGTH
        )
        if to_merge := list(
            islice(filterfalse(self.ranks.__contains__, cacheable), PIECES_AT_ONCE)
        ):
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self._pairs = self._pairs or PairMergeTable(self.ranks)
            self.update(zip(map(bytes.decode, to_merge), self._pairs.merge(to_merge)))

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids without chunking."""
        return self.encode_pieces(self.split(text))

    def settled_lengths(self, chunk: str) -> list[int]:
        """Return the lengths of the chunk's pieces that subsequent text cannot affect."""
        return list(map(len, self.split(chunk)[:-UNSETTLED_PIECES]))

    def stitch(
        self, text: str, chunks: Iterable[tuple[int, Sequence[int]]]
    ) -> Iterator[int]:
        """Yield all piece boundaries, given each chunk's start offset and ``settled_lengths``.

        If a piece extends past an overlap, the text is rescanned until it realigns with a chunk.
        """
        text = restrict_to_unicode_16(text)
        yield (position := 0)
        for start, lengths in [*chunks, (len(text), ())]:
            offsets = list(accumulate(lengths, initial=start))
            while (
                position <= offsets[-1]
                and offsets[bisect_left(offsets, position)] != position
            ):
                yield (position := self.pattern.match(text, position).end())
            yield from offsets[bisect_left(offsets, position) + 1 :]
            position = max(position, offsets[-1])


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without special tokens.

    With ``round_trip``, the same task also decodes the ids into a binary ``decoded`` column. Null
    and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with a null
    or duplicate ``doc_id`` are kept. Single-chunk texts need no stitching and are not shuffled.
    """
    text = coalesce(make_valid_utf8("text"), lit(""))
    texts_df = documents.select("doc_id", text.alias("text"))
    output_schema = (
        f"doc_id {texts_df.dtypes[0][1]}, token_ids array<int>"
        + ", decoded binary" * round_trip
    )
    is_long = octet_length("text") > chunk_chars

    def to_output_rows(encoded: Iterable[tuple]) -> Iterable[tuple]:
        decode = vocabulary.decoder()
        return (
            ((doc_id, ids, decode(ids)) for doc_id, ids in encoded)
            if round_trip
            else encoded
        )

    def encode_unchunked(rows: Iterable[tuple]) -> Iterable[tuple]:
        encoder = Encoder(vocabulary)
        return to_output_rows(
            encoder.encode_all((doc_id, encoder.split(text)) for doc_id, text in rows)
        )

    def encode_chunked(rows: Iterable[tuple]) -> Iterable[tuple]:
        encoder = Encoder(vocabulary)
        encoded = (
            (doc_id, copies, _encode_chunks(chunks, encoder))
            for doc_id, copies, chunks in rows
        )
        return to_output_rows(
            (doc_id, ids) for doc_id, copies, ids in encoded for _ in range(copies)
        )

    chunks_df = _split_chunks(
        texts_df.filter(is_long), vocabulary, chunk_chars, overlap
    )
    # collect_set deduplicates the chunks produced by duplicate rows.
    grouped_df = chunks_df.groupBy("document").agg(
        count_if(col("start") == 0).alias("copies"),
        array_sort(collect_set(struct("start", "own", "lengths"))).alias("chunks"),
    )
    stitched_df = map_partition_rows(
        encode_chunked,
        output_schema,
        grouped_df.select("document.doc_id", "copies", "chunks"),
    )
    return map_partition_rows(
        encode_unchunked, output_schema, texts_df.filter(~is_long)
    ).union(stitched_df)


def _encode_chunks(chunks: Sequence[dict], encoder: Encoder) -> np.ndarray:
    """Stitch a document's chunks together and encode its pieces in bounded batches."""
    text = "".join(chunk["own"] for chunk in chunks)
    chunk_splits = ((chunk["start"], array("i", chunk["lengths"])) for chunk in chunks)
    pieces = (
        text[start:end] for start, end in pairwise(encoder.stitch(text, chunk_splits))
    )
    batches = iter(lambda: list(islice(pieces, PIECES_AT_ONCE)), [])
    return np.concatenate([ids for _, ids in encoder.encode_all(enumerate(batches))])


def _split_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split documents into chunks and pre-tokenize them, one row per ``document`` and ``start``.

    ``own`` is the chunk's text without the overlap, and ``lengths`` holds its packed piece lengths.
    """

    def generate_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for document, text in rows:
            for start in range(0, len(text), chunk_chars):
                yield document, start, text[start : start + chunk_chars + overlap]

    def pretokenize_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        encoder = Encoder(vocabulary)
        for document, start, chunk in rows:
            lengths = array("i", encoder.settled_lengths(chunk))
            yield document, start, chunk[:chunk_chars], lengths.tobytes()

    keyed_df = texts_df.select(document_key(), "text")
    key_schema = f"document {keyed_df.dtypes[0][1]}, start int"
    chunks_df = map_partition_rows(
        generate_chunks, f"{key_schema}, chunk string", keyed_df
    ).repartition("document", "start")
    return map_partition_rows(
        pretokenize_chunks, f"{key_schema}, own string, lengths binary", chunks_df
    )


def decode_to_bytes(vocabulary: Vocabulary, token_ids: Column) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8 for a partial text.

    Return null if the array is null or contains a null or out-of-vocabulary id.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = vocabulary.decoder()
        for batch in batches:
            rows = (
                ids.values.fill_null(-1).to_numpy() if ids.is_valid else None
                for ids in batch
            )
            yield pa.array(
                [None if ids is None else decode(ids) for ids in rows], pa.binary()
            )

    return arrow_udf(decode_batches, "binary")(token_ids)
