"""Test the embedding similarity join against a brute-force comparison of all pairs."""

from math import inf, nan

import numpy as np
import pytest

from martkit.llm import expected_sql, jobs
from martkit.llm.embedding_dedup import (
    BLOCK_COSINES,
    assign_cells,
    embedding_groups,
    inner_blocks,
)
from tests.llm.corpus import expected_component_labels, table, with_clashing_columns
from tests.support import assert_matches_sql, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(
    num_vectors: int, dim: int, num_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=num_vectors)
    ]
    return (centroids + noise * rng.normal(size=(num_vectors, dim))).astype(np.float32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("size", "options"), [(4, {"pivots": 40}), (32, {"tile_bytes": 12_800})]
)
def test_edges_and_components_match_brute_force(spark, size, options):
    vectors = generate_clustered_vectors(500, size, 40, 0.27)
    vectors[100:200] = vectors[7]
    vectors[200:350] = vectors[9] + generate_clustered_vectors(150, size, 150, 1) * 0.05
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(500, dtype=bool)
    component_ids = expected_component_labels(
        range(500), np.argwhere(adjacency).tolist()
    )
    result_df = embedding_groups(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), **options
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(500)
    ]


def test_clustered_vectors_probe_few_cells_with_full_recall():
    unit_vectors = normalize_vectors(generate_clustered_vectors(2000, 32, 20, 0.2))
    cell_ids, probe_mask = assign_cells(
        unit_vectors, unit_vectors[:100], radius=0.1**0.5
    )
    assert probe_mask.sum(axis=1).mean() < 6
    left, right = np.nonzero(
        (unit_vectors @ unit_vectors.T >= 0.95) & (cell_ids[:, None] != cell_ids)
    )
    assert (
        len(left)
        and (
            probe_mask[left, cell_ids[right]] != probe_mask[right, cell_ids[left]]
        ).all()
    )


def test_inner_blocks_prune_most_pairs_and_cover_each_similar_pair_once():
    unit_vectors = normalize_vectors(generate_clustered_vectors(9000, 4, 9000, 0))
    num_indexed = 8000
    pair_counts = np.zeros((len(unit_vectors) - num_indexed, num_indexed), np.int8)
    for probes, candidates in inner_blocks(unit_vectors, num_indexed, radius=0.1**0.5):
        assert len(probes) * len(candidates) <= BLOCK_COSINES
        pair_counts[np.ix_(probes - num_indexed, candidates)] += 1
    assert pair_counts.max() == 1 and pair_counts.mean() < 0.3
    assert pair_counts[
        unit_vectors[num_indexed:] @ unit_vectors[:num_indexed].T >= 0.95
    ].all()


def test_finds_all_edges_in_dense_cluster_spanning_inner_cells(spark):
    vectors = generate_clustered_vectors(3000, 16, 300, 0.25)
    vectors[:1000] = vectors[0] + generate_clustered_vectors(1000, 16, 1000, 1) * 0.15
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(3000, dtype=bool)
    component_ids = expected_component_labels(
        range(3000), np.argwhere(adjacency).tolist()
    )
    result_df = embedding_groups(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), pivots=2
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(3000)
    ]


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match(spark, tmp_path):
    unmatched_vectors = [
        None,
        None,
        [],
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, nan],
    ]
    unmatched_vectors += [
        [1.0, nan],
        [inf, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
        [1.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    vectors = [[3e38, 0.0], [1e-44, 0.0], [1.0, -0.0], *unmatched_vectors]
    table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = jobs.embedding_near_duplicates(spark, str(tmp_path))
    assert collect_sorted_rows(result_df)[:4] == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (3, 0, 3, True),
    ]
    assert_matches_sql(result_df, str(tmp_path), expected_sql.EMBEDDING_NEAR_DUPLICATES)


def test_handles_threshold_boundary_duplicate_rows_and_null_ids(spark):
    axis = [1.0, 0.0, 0.0, 0.0, 0.0]
    at_threshold = [19.0, 5.0, 3.0, 2.0, 1.0]
    below_threshold = [19.0, -5.0, -3.0, -2.0, -1.000001]
    rows = [
        (1, axis),
        (2, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (None, axis),
    ]
    assert collect_sorted_rows(
        embedding_groups(with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA)))
    ) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, small_data):
    result_df = jobs.embedding_near_duplicates(spark, small_data)
    assert_matches_sql(result_df, small_data, expected_sql.EMBEDDING_NEAR_DUPLICATES)
