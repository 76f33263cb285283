"""Test frequent line removal and the underlying LSM-style index."""

import re

import pyarrow.parquet as pq
import pytest

from martkit.llm import expected_sql, jobs
from martkit.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    line_occurrences,
    with_lines_removed,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows, get_executed_plan


def test_job_matches_reference_sql_without_python_udfs(spark, small_data):
    result_df = jobs.frequent_line_removal(spark, small_data)
    assert_matches_sql(result_df, small_data, expected_sql.FREQUENT_LINE_REMOVAL)
    occurrences_df = line_occurrences(
        jobs.read_corpus_table(spark, small_data, "documents")
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(result_df) + get_executed_plan(occurrences_df),
    )


def test_normalizes_only_ascii_case_and_surrounding_whitespace(spark, tmp_path):
    variants = ["Menü Bar", " menü bar\r", "\x0bMENü BAR\t\x0c"]
    texts = [f"own {n}\n{variants[n % 3]}\n\n \nnine\nnine" for n in range(9)]
    texts += ["menü bar", "MENÜ BAR\nmenü  bar\n\xa0menü bar", *EDGE_CASE_TEXTS]
    texts.append("\n".join(f"line {n}\nmenü bar" for n in range(60_000)))
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.frequent_line_removal(spark, str(tmp_path))
    counts = [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "n_lines", "n_dropped")
    ]
    assert counts[:12] == [*[(6, 1)] * 9, (1, 1), (3, 0), (1, 0)] and counts[-1] == (
        120_000,
        60_000,
    )
    assert_matches_sql(result_df, str(tmp_path), expected_sql.FREQUENT_LINE_REMOVAL)


def test_counts_duplicate_rows_once_and_preserves_columns(spark):
    rows = [
        *[(1, "twin\nshared")] * 3,
        (1, "shared\nown"),
        (None, "x\nshared\ny"),
        (None, None),
    ]
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    cleaned_df = drop_frequent_lines(input_df, min_documents=3)
    assert cleaned_df.columns == input_df.columns
    expected = [(None, ""), (None, "x\ny"), (1, "own"), *[(1, "twin")] * 3]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        with_lines_removed(create_documents_df(spark, []), "out", batches=3).collect()
        == []
    )


def batch(spark, batch_id):
    return table(
        spark,
        [(batch_id, f"always\nown {batch_id}\npair {batch_id // 2}")],
        DOCUMENTS_SCHEMA,
    )


def test_index_runs_are_sorted_compacted_and_exclude_known_frequent_lines(
    spark, tmp_path
):
    index_dir = tmp_path / "it's an index"
    run_counts = []
    for batch_id in range(5):
        index = LineIndex(
            spark, str(index_dir), min_documents=2, runs_per_level=2, buckets=2
        )
        for _ in range(2):
            index.add(f"day {batch_id}", line_occurrences(batch(spark, batch_id)))
        run_counts.append([len(level) for level in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    for file in index_dir.glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert pq.read_table(index_dir / index.levels[0][0]).num_rows == 2
    cleaned_df = drop_frequent_lines(
        batch(spark, 3).union(batch(spark, 4)), index=index
    )
    assert collect_sorted_rows(cleaned_df) == [(3, "own 3"), (4, "own 4\npair 2")]
    assert not spark.catalog.listTables(pattern="martkit_line_run_*")
    with pytest.raises(ValueError, match="counts up to 2"):
        LineIndex(spark, str(index_dir), min_documents=3)


def test_interrupted_batch_is_not_committed_and_runs_are_joined_without_shuffle(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    plans = []
    assert index.frequent().isEmpty()
    index.add("first", line_occurrences(batch(spark, 0)))
    original_write_run = index._write_run

    def write_then_fail(counts_df):
        plans.append(get_executed_plan(counts_df))
        original_write_run(counts_df)
        raise InterruptedError

    monkeypatch.setattr(index, "_write_run", write_then_fail)
    with pytest.raises(InterruptedError):
        index.add("second", line_occurrences(batch(spark, 2)))
    assert re.search(r"SortMergeJoin .* LeftAnti", plans[0])
    assert (
        "Exchange" not in plans[0].rpartition("Sort [")[2]
        and "Bucketed: true" in plans[0]
    )
    reopened_index = LineIndex(spark, str(tmp_path), min_documents=2)
    reopened_index.add("second", line_occurrences(batch(spark, 2)))
    assert reopened_index.frequent().count() == 1
