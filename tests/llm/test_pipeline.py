"""Test the corpus pipeline on synthetic documents that exercise every stage."""

from hashlib import sha256

import pytest

import corpus_pipeline
from martkit.llm import jobs
from martkit.operators.reuse import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 60)
CLEAN_TEXTS = {n: generate_text(n, 40 + 5 * n) for n in range(40)}


def write_corpus(spark, folder, documents, labels=()):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in documents
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = {
        n: f"{text}\n{FOOTER}" if n % 3 else text for n, text in CLEAN_TEXTS.items()
    }
    texts |= {
        n: "!! ".join(generate_text(n, 50).split()).upper() for n in range(100, 115)
    }
    # This duplicates an earlier document only after the footer is removed.
    texts[200] = f"{FOOTER}\n{CLEAN_TEXTS[3]}"
    texts[300] = f"{generate_text('before', 500)} {ITEM} {generate_text('after', 500)}"
    labels = [(n, int(n < 100)) for n in texts if n < 112]
    return write_corpus(
        spark, tmp_path_factory.mktemp("planted"), texts.items(), labels
    )


def test_pipeline_outputs_exactly_the_clean_texts(spark, planted):
    actual = collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, planted), "doc_id", "decoded_sha256"
    )
    assert actual == [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_TEXTS.items()
    ]


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted):
    edge_case_rows = [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, generate_text("long", 50_000)] * 2
    ]
    docs_df = jobs.read_corpus_table(spark, planted, "documents").union(
        table(spark, edge_case_rows, DOCUMENTS_SCHEMA)
    )
    docs_df, removed_ids = with_clashing_columns(docs_df), []
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, planted))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in set(collect_sorted_rows(docs_df, "doc_id"))
                - set(collect_sorted_rows(filtered_df, "doc_id"))
            )
        )
        docs_df = filtered_df
    assert removed_ids == [list(range(100, 115)), [], [200], [300]]
    rows = collect_sorted_rows(docs_df, "text", "n_chars")
    assert len(set(rows)) == len(rows) and all(
        len(text) == n_chars for text, n_chars in rows
    )
    assert tokenize(spark, docs_df, planted).count() == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
