"""Preprocess raw documents into token ids for training.

Each stage consumes the output of the previous one, and all but the last preserve the schema.
``run_pipeline`` materializes each result to shared storage, so losing an executor requires
recomputing at most part of one stage.

Every stage treats null text as empty, passes other nulls and extra columns through unchanged, and
returns empty output for empty input. Duplicate rows are processed identically until the
near-duplicate stage keeps one of them.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martkit.llm import decontamination, jobs, line_dedup, quality, simhash
from martkit.operators.reuse import materialize, materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents scoring below 0.3."""
    return quality.filter_by_quality_score(
        docs, jobs.train_quality_model(spark, sf_dir)
    )


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are kept."""
    cleaned_df = line_dedup.drop_frequent_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_frequent_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's intermediate files are deleted as soon as the next stage is materialized.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))
