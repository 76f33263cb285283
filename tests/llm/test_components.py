"""Test connected components and tiling of skewed cells."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, when

from martkit.llm.components import EDGE_SCHEMA, connected_components
from martkit.llm.tiles import with_tiles
from martkit.sources.folders import Location, get_shared_folder
from tests.llm.corpus import expected_component_labels, table
from tests.support import collect_sorted_rows, settings

# Keep a small graph distributed across many tasks to simulate a large one.
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_labels_path_star_and_random_graphs_across_partitions(spark):
    rng = Random(1)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**63 - 1, -(2**63) + n) for n in range(200)),
        *(tuple(rng.sample(range(2000, 2400), 2)) for _ in range(220)),
    ]

    def list_staging_dirs():
        return {
            child.name
            for child in Location(spark, get_shared_folder(spark)).children()
            if "staging" in child.name
        }

    initial_staging_dirs = list_staging_dirs()
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        result_df = connected_components(
            table(spark, edges * 2, EDGE_SCHEMA).repartition(8)
        )
    assert dict(collect_sorted_rows(result_df)) == expected_component_labels(
        set().union(*edges), edges
    )
    assert list_staging_dirs() == initial_staging_dirs


@pytest.mark.parametrize("links", [[], [(5, 5)]])
def test_empty_or_self_loop_only_graph_has_no_components(spark, links):
    assert connected_components(table(spark, links, EDGE_SCHEMA)).isEmpty()


def test_skewed_cell_splits_into_bounded_tiles_covering_each_pair_once(spark):
    rows = [(1, n, n >= 300) for n in range(500)] + [(2, 1, False), (2, 2, True)]
    rows += [(3, n, True) for n in range(120)]
    tiles_df = with_tiles(
        table(spark, rows, "cell bigint, node bigint, probes boolean"), 50
    )
    join_sides_df = tiles_df.groupBy("cell", "tile").agg(
        *(
            collect_list(when(col("probes") == is_probe, col("node")))
            for is_probe in (False, True)
        )
    )
    pair_counts = Counter()
    for cell, _, index_nodes, probe_nodes in join_sides_df.collect():
        assert max(len(index_nodes), len(probe_nodes)) < 75
        pair_counts.update(
            (cell, left, right) for left in index_nodes for right in probe_nodes
        )
    assert len(pair_counts) == pair_counts.total() == 300 * 200 + 1
