"""Test the quality classifier's optimizer, held-out accuracy and edge case handling."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from martkit.llm import jobs, nbsvm, quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_executed_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate all-caps, pipe-delimited or repetitive text, depending on the seed."""
    words = generate_text(seed, 60).split()
    repeated_words = [word for word in words[:5] for _ in range(12)]
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(repeated_words))[
        seed % 3
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 5 + 3 * n)
        for n in range(80)
    ]
    return create_documents_df(spark, texts), table(
        spark, [(n, int(n % 4 > 0)) for n in range(80)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality_model(*training)


def test_log_count_ratios_compare_feature_frequencies_between_classes():
    examples = [np.array(features) for features in ([1, 2], [1, 2], [1, 3], [1, 3])]
    ratios = nbsvm.log_count_ratios(examples, np.array([1, 1, 0, 0]))
    assert ratios[:4] == pytest.approx([0, 0, np.log(3), -np.log(3)])


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-4)
    monkeypatch.setattr(nbsvm, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(1)
    features = rng.random((60, 12)) < 0.4
    labels = (features[:, :4].sum(axis=1) + rng.normal(0, 0.6, 60) > 1.5).astype(int)
    examples = [np.flatnonzero(row) for row in features]
    ratios = nbsvm.log_count_ratios(examples, labels)[:12]
    vectors = (
        features
        * ratios
        / np.maximum(np.linalg.norm(features * ratios, axis=1), 1e-9)[:, None]
    )
    signed_vectors = np.column_stack([vectors, np.ones(60)]) * (2 * labels - 1)[:, None]
    duals = np.zeros(60)
    gram = signed_vectors @ signed_vectors.T
    for _ in range(20_000):
        duals = np.clip(duals + (1 - gram @ duals) / np.trace(gram), 0, 1)
    fitted_model = nbsvm.fit_hinge(examples, labels, cost=1.0)
    assert [*(fitted_model.weights[:12] / ratios), fitted_model.bias] == pytest.approx(
        duals @ signed_vectors, abs=0.02
    )


def test_classifier_is_accurate_on_held_out_documents(spark, small_data):
    scores_df = jobs.quality_scores(spark, small_data)
    assert scores_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores_df.join(
        jobs.read_corpus_table(spark, small_data, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == jobs.read_corpus_table(spark, small_data, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.9
    assert get_executed_plan(scores_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scores_df)


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, tiny_data, tmp_path
):
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = jobs.read_corpus_table(spark, tiny_data, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = jobs.read_corpus_table(spark, tiny_data, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(jobs.quality_scores(spark, str(tmp_path)))
    assert actual == collect_sorted_rows(jobs.quality_scores(spark, tiny_data))


def test_filter_drops_unseen_low_quality_texts_and_preserves_columns(spark, model):
    rows = [
        (1, generate_low_quality_text(101)),
        (2, generate_low_quality_text(102)),
        (3, generate_low_quality_text(103)),
        (None, generate_text("a", 50)),
    ]
    rows += [(4, generate_text("long", 200_000)), *[(5, generate_text("b", 9))] * 2]
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    filtered_df = quality.filter_by_quality_score(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (n, "score") for n in (None, 4, 5, 5)
    ]


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        f"{generate_text(1, 30_000)} {generate_low_quality_text(3)}",
    ]
    scores_df = create_documents_df(spark, texts).withColumn(
        "text", quality.quality_score(model, col("text"))
    )
    scores = [score for _, score in collect_sorted_rows(scores_df)]
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] < scores[-2]


def test_training_ignores_duplicate_conflicting_invalid_and_unmatched_labels(
    spark, training, model
):
    docs_df, labels_df = training
    extra_docs_df = table(
        spark, [(90, "x"), (91, "y"), (92, "z"), (None, "w")], DOCUMENTS_SCHEMA
    )
    invalid_labels_df = table(
        spark,
        [(90, 0), (90, 1), (91, None), (92, 7), (None, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    input_dfs = (
        docs_df.union(docs_df).union(extra_docs_df),
        labels_df.union(labels_df).union(invalid_labels_df),
    )
    retrained_model = quality.fit_quality_model(*map(with_clashing_columns, input_dfs))
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.slope == model.slope
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_predicts_prior_with_fewer_than_two_classes(spark, training, labels, score):
    constant_model = quality.fit_quality_model(
        training[0], table(spark, labels, LABELS_SCHEMA)
    )
    assert constant_model.probability(
        quality.text_features(b"any text")
    ) == pytest.approx(score)


def test_training_sample_respects_max_examples_and_max_ngrams(training, monkeypatch):
    monkeypatch.setattr(quality, "fit_classifier", lambda examples, *_: examples)
    assert len(quality.fit_quality_model(*training, max_examples=7)) == 7
    assert (
        1000
        < sum(map(len, quality.fit_quality_model(*training, max_ngrams=2000)))
        <= 2000
    )
