"""Near-duplicate document detection using SimHash fingerprints.

Texts are read once. Fingerprints are deduplicated before the search, so any number of exact
duplicates costs one graph node. Only fingerprints and ids are shuffled until documents are dropped.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when
from xxhash import xxh64_intdigest

from martkit.llm.batches import apply_bytes_udf
from martkit.llm.components import connected_components
from martkit.llm.documents import document_key, ngrams, unique_column_name
from martkit.llm.hamming import BITS, hamming_links
from martkit.operators.joins import join_dimension, lookup_around_hot_keys
from martkit.operators.reuse import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Number of shingle hashes per batch when counting set bits.
SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, ASCII letters are lowercased, and repeated shingles all
    count. Text with too few words forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(b" ".join, ngrams(words, min(shingle_words, len(words))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Rows with a null or duplicate id are grouped by their own text; a group
    whose ids are all null has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    # Most documents have a unique fingerprint and are already canonical, so they need no lookup.
    canonical = when(expr("copies > 1 OR own <> first"), col("first.document"))
    groups = _find_canonical_documents(fingerprints, max_distance).withColumn(
        "finding", canonical
    )
    return lookup_around_hot_keys(fingerprints, groups, ["node"], lit(True)).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        coalesce("finding", "document")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` group, preserving all columns.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is
    kept.
    """
    groups = _find_canonical_documents(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    key_col = unique_column_name(documents, "document")
    canonical_keys = groups.filter("own = first").select(
        col("first.document").alias(key_col)
    )
    # Duplicate rows are combined map-side, and the join reuses the deduplication shuffle.
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = apply_bytes_udf(
        lambda text: compute_simhash(text, shingle_words), "bigint", col("text")
    )
    return materialize(
        documents.select(document_key().alias("document"), simhash.alias("node"))
    )


def _find_canonical_documents(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find the canonical document for each fingerprint and for its connected component.

    Returns one row per fingerprint with its row count (``copies``), its canonical document
    (``own``) and its component's canonical document (``first``).
    """
    sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
    counts = fingerprints.groupBy("node").agg(
        count("*").alias("copies"), F.min(sort_key).alias("own")
    )
    with materialized(counts) as nodes:
        # Materialize the edges so that no task needs two Python workers at once.
        with materialized(hamming_links(nodes, max_distance)) as edges:
            components = connected_components(edges)
        labeled = nodes.join(components, "node", "left").select(
            "node", "copies", "own", coalesce("component", "node").alias("component")
        )
        canonical = labeled.groupBy("component").agg(F.min("own").alias("first"))
        return materialize(
            join_dimension(labeled, canonical, ["component"]).drop("component")
        )
