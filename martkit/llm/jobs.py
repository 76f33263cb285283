"""Jobs that run the corpus operators on full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from martkit.llm import (
    bpe,
    chat,
    decontamination,
    embedding_dedup,
    html_extraction,
    licenses,
    line_dedup,
    quality,
    simhash,
    warc,
)
from martkit.llm.nbsvm import Classifier
from martkit.operators.reuse import materialize
from martkit.sources.folders import resolve_output_folder

CAPTURED_AT = datetime(2024, 12, 31)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory, preserving any extra columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, folder: str) -> Classifier:
    """Train the quality classifier on the documents in ``folder``, excluding held-out labels."""
    labels_df = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return quality.fit_quality_model(
        read_corpus_table(spark, folder, "documents"), labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    score = quality.quality_score(train_quality_model(spark, data_dir), col("text"))
    scored_df = documents_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at cosine similarity >= 0.95."""
    return embedding_dedup.embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read them back.

    Returns each record's payload size, SHA-1 digest and type (response or revisit).
    """
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records_df = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url", "file")
    )
    resolved_df = warc.resolve_revisits(materialize(records_df), list(payload_columns))
    return resolved_df.select(
        "page_id", *payload_columns, "record_type", "refers_to", "problem"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items by five-word shingle containment of at least 80%."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents_df, benchmark_df)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group at Hamming distance <= 2."""
    groups_df = simhash.simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def tokenize_documents(
    documents: DataFrame, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of the decoded bytes."""
    return bpe.encode_documents(
        documents, bpe.load_vocabulary(ranks_file), round_trip=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded bytes."""
    tokens_df = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks_file
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokens_df.select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents.

    Returns each document's total and dropped line counts and the SHA-256 of the remaining text.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return line_dedup.with_lines_removed(documents_df, "cleaned").select(
        "doc_id",
        "cleaned.n_lines",
        "cleaned.n_dropped",
        sha2("cleaned.text", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its character count."""
    tree = html_extraction.fit_block_classifier(
        html_extraction.build_training_blocks(spark)
    )
    text = html_extraction.extract_main_text(tree, col("html"))
    texts_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their match offsets."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    ranks_file: str | None = None,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Tokenize each conversation and build a loss mask that selects the assistant's tokens."""
    template = chat.ChatTemplate(learn_to_stop=learn_to_stop)
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(
        turns_df, bpe.load_vocabulary(ranks_file), template
    )
