"""Test containment search against a brute-force comparison of benchmark items and documents."""

import re
from random import Random

from martkit.llm import jobs
from martkit.llm.decontamination import (
    SHINGLE_CHUNK_SIZE,
    BenchmarkIndex,
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_executed_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(documents, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    item_shingles = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := get_shingles(text))
    ]
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in documents]
    scored_pairs = (
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return sorted(match for match in scored_pairs if match[2] >= 0.8)


def test_job_matches_brute_force_without_shuffle(spark, small_data):
    documents, items = (
        jobs.read_corpus_table(spark, small_data, name).select(key, "text").collect()
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    result_df = jobs.benchmark_contamination(spark, small_data)
    assert collect_sorted_rows(result_df) == brute_force_matches(documents, items) != []
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_finds_partial_items_of_varying_size_with_single_or_multiple_blocks(spark):
    rng = Random(1)
    items = [
        (n, generate_text(f"item {n}", size))
        for n, size in enumerate([5, 6, 9, 14, 21, 37, 70, 600] * 2)
    ]
    texts = []
    for n in range(200):
        words = rng.choice(items)[1].split()
        passage = " ".join(words[round(len(words) * rng.uniform(0, 0.3)) :])
        texts.append(
            f"{generate_text(n, rng.randrange(900))} {passage} {generate_text(-n, rng.randrange(90))}"
        )
    expected = brute_force_matches(enumerate(texts), items)
    assert (
        60 < len(expected) < 160
        and min(containment for *_, containment in expected) == 0.8
    )
    for config in (SearchConfig(), SearchConfig(block_bytes=15_000)):
        args = (
            create_documents_df(spark, texts),
            table(spark, items, BENCHMARK_SCHEMA),
            config,
        )
        assert collect_sorted_rows(find_contamination(*args)) == expected
        retained_ids = {
            doc_id
            for (doc_id,) in collect_sorted_rows(drop_contaminated(*args), "doc_id")
        }
        assert retained_ids == set(range(200)) - {doc_id for doc_id, *_ in expected}


def test_finds_item_at_any_offset_in_long_text():
    item = generate_text("item", 14)
    filler = generate_text("filler", 3 * SHINGLE_CHUNK_SIZE).split()
    index = BenchmarkIndex([(1, item), (2, generate_text("other", 40))], SearchConfig())
    for offset in (
        0,
        *range(SHINGLE_CHUNK_SIZE - 14, SHINGLE_CHUNK_SIZE + 2),
        len(filler),
    ):
        assert index.matches(" ".join([*filler[:offset], item, *filler[offset:]])) == [
            (1, 1.0)
        ]
    assert index.matches(" ".join(filler)) == []


def test_index_partition_hash_count_depends_on_item_size():
    index = BenchmarkIndex(
        [(n, generate_text(n, num_words)) for n, num_words in enumerate((20, 21, 36))],
        SearchConfig(),
    )
    assert [
        (partition.span, partition.hash_count) for partition in index.partitions
    ] == [(16, 31), (32, 62)]


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = "What is the boiling point of pure water?"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        *[(50, "“WHAT is\nthe boiling-point of pure water”")] * 2,
    ]
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    benchmark_df = with_clashing_columns(
        table(spark, [(None, item), (2, None), (3, ""), (4, "one")], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(find_contamination(input_df, benchmark_df)) == [
        (None, None, 1.0),
        *[(50, None, 1.0)] * 2,
    ]
    cleaned_df = drop_contaminated(input_df, benchmark_df)
    assert (cleaned_df.columns, cleaned_df.count()) == (
        input_df.columns,
        len(EDGE_CASE_TEXTS),
    )
    assert drop_contaminated(input_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(input_df.limit(0), benchmark_df).isEmpty()
