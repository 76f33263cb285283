"""Shared helpers for document operators: row keys, tokenization and n-gram hashing."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when, xxhash64
from xxhash import xxh3_64_intdigest

WORD_PATTERN = re.compile(r"\w+")

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def document_key() -> Column:
    """Return a non-null key that identifies documents even if ``doc_id`` is null or duplicated."""
    # Nullable fields match the schema of a stored key, avoiding a cast and a second shuffle on join.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct(col("doc_id").alias("doc_id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def normalized_words(text: str) -> list[str]:
    """Split text into NFKC-normalized, case-folded words, dropping punctuation and whitespace."""
    return WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).casefold().replace("_", " ")
    )


def ngrams(words: Sequence, n: int) -> Iterator[tuple]:
    """Return an iterator over all word n-grams, in order."""
    return zip(*(islice(words, offset, None) for offset in range(n)))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of each n-gram."""
    num_ngrams = max(0, len(hashes) - n + 1)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
    return combined
