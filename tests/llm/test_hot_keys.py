"""Test that no task receives all rows of a hot key, even with AQE and auto-broadcast disabled.

In each table, a third of the rows share the same synthetic text, line, page or vector.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from martkit.llm import embedding_dedup, jobs, line_dedup, simhash, warc
from martkit.operators.joins import lookup_around_hot_keys
from tests.support import collect_sorted_rows, settings

NUM_DUPLICATES = 800
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture
def numbers(spark):
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        yield spark.range(3 * NUM_DUPLICATES, numPartitions=8).selectExpr(
            "id", "id * sign(id % 3) AS n"
        )


def max_rows_per_task(df: DataFrame) -> int:
    arrow_table = df.withColumn("task", spark_partition_id()).toArrow()
    return max(arrow_table["task"].value_counts().field("counts").to_pylist())


def test_duplicate_texts_are_labelled_across_tasks(numbers):
    groups_df = simhash.simhash_groups(
        numbers.selectExpr("id AS doc_id", "md5(string(n)) AS text")
    )
    assert max_rows_per_task(groups_df) < NUM_DUPLICATES
    assert collect_sorted_rows(
        groups_df.groupBy("component_id").count().filter("count > 1")
    ) == [(0, NUM_DUPLICATES)]


def test_duplicate_and_null_vectors_are_labelled_across_tasks(numbers):
    vector_expr = (
        "if(id % 3 = 1, NULL, transform(sequence(1, 32), i -> float(hash(n, i))))"
    )
    vectors_df = numbers.selectExpr("id AS vec_id", f"{vector_expr} AS embedding")
    groups_df = embedding_dedup.embedding_groups(vectors_df)
    assert max_rows_per_task(groups_df) < NUM_DUPLICATES
    assert collect_sorted_rows(groups_df.groupBy("n_links").count()) == [
        (0, 2 * NUM_DUPLICATES),
        (NUM_DUPLICATES - 1, NUM_DUPLICATES),
    ]


def test_duplicate_lines_are_joined_across_tasks(numbers, monkeypatch):
    joined_dfs = []

    def spy_on_lookup(*args):
        joined_dfs.append(lookup_around_hot_keys(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(line_dedup, "lookup_around_hot_keys", spy_on_lookup)
    docs_df = numbers.selectExpr("id AS doc_id", "string(n) AS text")
    cleaned_df = line_dedup.with_lines_removed(docs_df, "cleaned", batches=1)
    assert max_rows_per_task(*joined_dfs) < NUM_DUPLICATES
    assert cleaned_df.agg(F.sum("cleaned.n_dropped")).first()[0] == NUM_DUPLICATES


def test_duplicate_pages_are_archived_across_tasks(spark, numbers, tmp_path):
    pages_df = numbers.selectExpr(
        "id AS page_id", "'u' AS url", "repeat(md5(string(n)), 40) AS html"
    )
    warc.write_archives(pages_df, str(tmp_path / "archives"), jobs.CAPTURED_AT)
    records_df = warc.read_archives(spark, str(tmp_path / "archives"))
    file_stats = (
        records_df.groupBy("file").agg(count("*"), count("refers_to_id")).collect()
    )
    assert max(num_records for _, num_records, _ in file_stats) < NUM_DUPLICATES
    assert sum(num_revisits for *_, num_revisits in file_stats) == NUM_DUPLICATES - 1
