"""Test SimHash against Spark's XXH64, and the pigeonhole search against brute force."""

from itertools import combinations, product

import numpy as np
import pytest

from martkit.llm import hamming, jobs, simhash
from martkit.llm.components import connected_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    expected_component_labels,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_executed_plan, settings

FINGERPRINTS_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\\x20\\x09-\\x0D]+', 0) AS w FROM {documents}
), hashes AS (
    SELECT doc_id, explode(if(size(w) = 0, array(0L), transform(
        sequence(1, greatest(size(w) - 2, 1)),
        at -> xxhash64(array_join(slice(w, at, 3), ' '))))) AS h FROM words
), bits AS (
    SELECT doc_id, if(2 * sum(bit_get(h, place)) > count(*), shiftleft(1L, place), 0L) AS bit
    FROM hashes LATERAL VIEW explode(sequence(0, 63)) AS place GROUP BY doc_id, place
)
SELECT doc_id, lpad(lower(hex(bit_or(bit))), 16, '0') FROM bits GROUP BY doc_id
"""


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate a dense cluster varying in 13 bits, near-neighbour chains, and isolated values."""
    rng = np.random.default_rng(1)
    bits = np.int64(1) << np.arange(64)
    isolated = rng.integers(-(2**63), 2**63, 300)
    cluster = isolated[0] ^ ((rng.random((400, 13)) < 0.5) * bits[3::5]).sum(axis=1)
    bit_flips = bits[rng.integers(64, size=(60, 8, 4))] * (rng.random((60, 8, 4)) < 0.6)
    chains = isolated[:60, None] ^ np.bitwise_xor.accumulate(
        np.bitwise_xor.reduce(bit_flips, 2), 1
    )
    return np.unique(
        np.concatenate([isolated, cluster, chains.ravel(), [0, 3, -1, -(2**63)]])
    )


def create_nodes_df(spark, fingerprints):
    return table(spark, [(value,) for value in fingerprints.tolist()], "node bigint")


def test_job_matches_sql_fingerprints_and_brute_force_search(
    spark, tiny_data, tmp_path
):
    base_words = generate_text(1, 1500).split()
    variants = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]])
        for n in range(0, 1500, 50)
    ]
    edge_case_df = table(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *variants, generate_text(2, 70_000)], 1000),
        DOCUMENTS_SCHEMA,
    )
    input_df = (
        jobs.read_corpus_table(spark, tiny_data, "documents")
        .select("doc_id", "text")
        .union(edge_case_df)
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(spark.sql(FINGERPRINTS_SQL, documents=input_df).collect())
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (int(fingerprints[a], 16) ^ int(fingerprints[b], 16)).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected_labels = expected_component_labels(fingerprints, edges)
    actual = collect_sorted_rows(jobs.simhash_near_duplicates(spark, str(tmp_path)))
    assert actual == [
        (doc_id, fingerprints[doc_id], expected_labels[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "partitions"), [(2, None), (2, 2), (3, 6), (1, 1), (0, None)]
)
def test_components_match_brute_force_across_partitions_tiles_and_batches(
    spark, distance, partitions
):
    fingerprints = generate_clustered_fingerprints()
    pair_indices = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    expected = expected_component_labels(
        fingerprints.tolist(), fingerprints[pair_indices].tolist()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges_df = hamming.hamming_links(
            create_nodes_df(spark, fingerprints), distance, partitions, tile_rows=16
        )
        actual = dict(connected_components(edges_df).collect())
    assert {node: actual.get(node, node) for node in expected} == expected


def test_dynamic_programming_finds_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(1).random((4, 50, 5)).cumsum(axis=2)
    thresholds = hamming.allocate_thresholds(list(costs))
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all() and thresholds.min() == -1
    valid_allocations = [
        candidate for candidate in product(range(5), repeat=4) if sum(candidate) == 4
    ]
    for row, allocation in enumerate(thresholds.T + 1):
        min_cost = min(
            costs[range(4), row, candidate].sum() for candidate in valid_allocations
        )
        assert costs[range(4), row, allocation].sum() == pytest.approx(min_cost)


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = np.random.default_rng(1)
    correlated_bits = list(range(0, 63, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = rng.integers(
        -(2**63), 2**63, 4000
    ) & ~mask | mask * rng.integers(2, size=4000)
    partitions = hamming.plan_partitions(
        create_nodes_df(spark, fingerprints), max_distance=2
    )
    assert sorted(partitions[0].bits) == correlated_bits
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    thresholds = hamming.allocate_thresholds(
        [partition.costs(fingerprints) for partition in partitions]
    )
    assert {tuple(sorted(allocation)) for allocation in thresholds.T.tolist()} == {
        (-1, 0, 1)
    }
    assert (thresholds[0] == -1).all()


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (8, None),
        (9, " "),
    ]
    input_df = with_clashing_columns(
        table(spark, [*rows, *[(None, text_c)] * 2], DOCUMENTS_SCHEMA)
    )
    groups = collect_sorted_rows(
        simhash.simhash_groups(input_df), "doc_id", "component_id"
    )
    assert groups == [
        *[(None, None)] * 2,
        (None, 3),
        *[(3, 3)] * 3,
        (5, 3),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (3, text_a.upper()),
        (3, text_b),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_groups(create_documents_df(spark, [])).collect() == []


def test_texts_are_shuffled_only_once(spark, tiny_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.drop_near_duplicates(
            jobs.read_corpus_table(spark, tiny_data, "documents")
        )
        assert (
            get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
        )
