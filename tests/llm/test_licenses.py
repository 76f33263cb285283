"""Test the license scanner against a brute-force comparison of passages and templates."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from martkit.llm import jobs, licenses
from martkit.llm.license_templates import LICENSE_TEXTS, default_templates
from martkit.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_executed_plan

SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_detects_every_template_embedded_in_text(scanner):
    for name, template in default_templates():
        prefix = f"{generate_text(name, 30)}\n"
        best_match = scanner.scan(f"{prefix}{template}\n{generate_text(1, 30)}")[0]
        assert best_match == (name, 1.0, len(prefix), len(prefix) + len(template))


def test_distinguishes_modified_license_in_comment_from_similar_licenses(scanner):
    text = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Example Ltd")
        .lower()
    )
    comment_body = "\n".join(f" * {line}" for line in text.splitlines())
    matches = scanner.scan(
        f"/*\n{comment_body}\n */\nint x;\nRELEASED under the MIT Licence"
    )
    assert [match.license for match in matches] == ["MIT", "BSD-3-Clause"]
    assert 0.95 < matches[1].dice < 1


def test_length_filter_has_no_false_negatives():
    rng = Random(1)

    def generate_words(max_words):
        return rng.choices("abcd", k=rng.randint(1, max_words))

    def compute_dice(left, right):
        bigram_counts = Counter(pairwise(left)), Counter(pairwise(right))
        return (
            2
            * (bigram_counts[0] & bigram_counts[1]).total()
            / max(1, len(left) + len(right) - 2)
        )

    outcomes = Counter()
    for _ in range(400):
        templates, lines = [generate_words(14) for _ in range(5)], [
            generate_words(5) for _ in range(7)
        ]
        threshold = rng.choice((0.5, 0.7, 0.8))
        passages = [
            sum(lines[start:end], []) for start, end in combinations(range(8), 2)
        ]
        best_score = max(
            compute_dice(passage, template)
            for passage in passages
            for template in templates
        )
        custom_scanner = LicenseScanner(
            [("T", " ".join(template)) for template in templates], threshold
        )
        matches = custom_scanner.scan("\n".join(map(" ".join, lines)))
        assert [match.dice for match in matches[:1]] == [best_score] * (
            best_score >= threshold
        )
        outcomes[bool(matches)] += 1
    assert min(outcomes.values()) > 50


def test_breaks_ties_by_name_and_ignores_invalid_templates():
    templates = [("B", "x y z"), ("A", "x y z"), ("C", "x"), ("D", None), (None, "x y")]
    assert LicenseScanner(templates).scan("x y z") == [("A", 1.0, 0, 5)]
    assert LicenseScanner([]).scan("x y z") == []


def test_rejects_too_many_templates(monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_WORDS", 100)
    with pytest.raises(ValueError, match="too many templates"):
        LicenseScanner()


def test_job_detects_sample_notices_without_false_positives(spark, small_data):
    documents = collect_sorted_rows(
        jobs.read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted(name for notice, name in SAMPLE_NOTICES.items() if notice in text),
        )
        for doc_id, text in documents
    ]
    result_df = jobs.license_scan(spark, small_data)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == expected and any(
        names for _, names in expected
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows_and_long_texts(spark):
    notice = "Released under the MIT License.\n"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{generate_text(1, 200_000)}\n{notice}"),
        *[(99, notice * 3000)] * 2,
    ]
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    actual = collect_sorted_rows(
        scan_licenses(input_df).selectExpr(
            "doc_id", "license", "dice", "size(matches) AS n"
        )
    )
    unmatched_rows = [(n, None, None, 0) for n in range(len(EDGE_CASE_TEXTS))]
    assert actual == [
        (None, "MIT", 1.0, 1),
        *unmatched_rows,
        *[(99, "MIT", 1.0, 3000)] * 2,
    ]
    assert scan_licenses(input_df.limit(0)).collect() == []
