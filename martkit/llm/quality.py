"""Document quality scoring with a Naive Bayes SVM.

The model is fitted on a bounded sample of the labeled documents and has a fixed size of 8 MB.
Scoring reads each text once in full, depends only on the text, and requires no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from martkit.llm.batches import apply_bytes_udf
from martkit.llm.documents import HASH_MULTIPLIER, ngram_hashes, word_hashes
from martkit.llm.nbsvm import FEATURES, Classifier, fit_classifier
from martkit.operators.reuse import materialized

# Minimum score for a document to pass the quality filter.
THRESHOLD = 0.3

# Word shapes map capitals to "A", other letters to "a" and digits to "0"; the rest is unchanged.
SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def text_features(text: bytes) -> np.ndarray:
    """Extract the distinct hashed word n-grams (n = 1-2) and word-shape n-grams (n = 1-4).

    Shapes generalize to words missing from the training sample. A word that repeats the previous
    one gets a sentinel shape, since binary features could not otherwise capture repetition.
    """
    words = word_hashes(text.lower().split())
    char_classes = _unique_values(np.frombuffer(text.translate(SHAPES), np.uint8))
    shapes = ~word_hashes(char_classes.tobytes().split())
    shapes[1:][words[1:] == words[:-1]] = HASH_MULTIPLIER
    ngrams = [ngram_hashes(words, length) for length in (1, 2)]
    ngrams += [ngram_hashes(shapes, length) for length in (1, 2, 3, 4)]
    buckets = (np.concatenate(ngrams) >> np.uint64(40)).astype(np.int32) & (
        FEATURES - 1
    )
    return _unique_values(np.sort(buckets))


def _unique_values(values: np.ndarray) -> np.ndarray:
    differs_from_previous = np.ones(len(values), bool)
    differs_from_previous[1:] = values[1:] != values[:-1]
    return values.compress(differs_from_previous)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    max_ngrams: int = 25_000_000,
    cost: float = 1.0,
) -> Classifier:
    """Train a binary text classifier on ``documents`` joined to ``labels`` by ``doc_id``.

    Labeled documents are sampled in hash order, up to ``max_examples`` documents and ``max_ngrams``
    total features (100 MB by default). Training runs locally in the calling process. Null ids,
    labels other than 0 or 1 and ids with conflicting labels are ignored, and duplicate rows count
    once. With fewer than two classes, every text scores the smoothed positive rate, which is 0.5
    when there are no labels.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    consistent_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = apply_bytes_udf(text_features, "array<int>", col("text"))
    examples = sample.select("draw", "label", features.alias("features"))
    deduplicated = examples.groupBy("draw", "label").agg(
        F.min("features").alias("features")
    )
    with materialized(deduplicated) as training_examples:
        table = _limit_to_ngram_budget(training_examples, max_ngrams).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    feature_rows = [row.values.to_numpy() for row in table["features"]]
    return fit_classifier(
        [feature_rows[i] for i in order], table["label"].to_numpy()[order], cost
    )


def _limit_to_ngram_budget(examples: DataFrame, max_ngrams: int) -> DataFrame:
    sizes = (
        examples.select("draw", size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_ngrams
    ]
    return (
        examples.filter(col("draw") < int(over_budget[0]))
        if len(over_budget)
        else examples
    )


def quality_score(model: Classifier, text: Column) -> Column:
    """Return the predicted probability of label 1. Null text is scored as an empty string."""
    return apply_bytes_udf(
        lambda data: model.probability(text_features(data)), "double", text
    )


def filter_by_quality_score(
    documents: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return documents.filter(quality_score(model, col("text")) >= threshold)
