"""Test BPE encoding against tiktoken and check that decoding round-trips exactly."""

from hashlib import sha256
from itertools import accumulate
from random import Random
from unittest.mock import Mock

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martkit.llm import bpe, jobs
from martkit.llm.unicode_age import restrict_to_unicode_16
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    "  \n\t''lvresdA1!é🙂\x1c\xa0\u088f\U00011de0", max_size=80
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY | st.text())
def test_encoding_matches_tiktoken(vocabulary, expected_ids, text):
    assert bpe.Encoder(vocabulary).encode(text).tolist() == expected_ids(text)


def test_character_classes_match_tiktoken():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        encoding = tiktoken.Encoding(
            "test", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = set(bytes(encoding.encode_ordinary(text)).decode())
        assert not expected ^ set(
            regex.findall(char_class, restrict_to_unicode_16(text))
        )


def test_recent_unicode_letters_and_digits_match_tiktoken(vocabulary, expected_ids):
    text = "it\u088f's \U000323b0'll 1\U00011de0'd"
    assert bpe.Encoder(vocabulary).encode(text).tolist() == expected_ids(text)


def test_batch_encoding_matches_tiktoken_when_cache_overflows(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 3000)
    monkeypatch.setattr(bpe, "PIECES_AT_ONCE", 1000)
    rng = Random(1)
    alphabets = ("ab", "aeinrst ", "=-. ", "01", "é語🙂a ")
    texts = [
        "".join(rng.choices(alphabets[n % 5], k=rng.randrange(90))) for n in range(4000)
    ]
    encoder = bpe.Encoder(vocabulary)
    actual = encoder.encode_all((text, encoder.split(text)) for text in texts)
    assert [(text, ids.tolist()) for text, ids in actual] == [
        (t, expected_ids(t)) for t in texts
    ]
    assert len(encoder) <= 4000


@settings(deadline=None, max_examples=1000)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 12), st.integers(0, 12))
def test_stitched_boundaries_are_independent_of_chunking(
    vocabulary, text, chunk_size, overlap
):
    encoder = bpe.Encoder(vocabulary)
    starts = range(0, len(text), chunk_size)
    chunks = [
        (start, encoder.settled_lengths(text[start : start + chunk_size + overlap]))
        for start in starts
    ]
    expected_boundaries = accumulate(map(len, encoder.split(text)), initial=0)
    assert list(encoder.stitch(text, chunks)) == list(expected_boundaries)


def test_stitching_prose_reuses_chunk_boundaries(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    text = generate_text(1, 5000)
    chunks = [
        (start, encoder.settled_lengths(text[start : start + 564]))
        for start in range(0, len(text), 500)
    ]
    encoder.pattern = Mock(wraps=encoder.pattern)
    assert len(list(encoder.stitch(text, chunks))) > 5000
    assert encoder.pattern.match.call_count == bpe.UNSETTLED_PIECES


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 300, "overlap": 20}])
def test_edge_case_and_long_documents_round_trip(
    spark, vocabulary, expected_ids, chunking
):
    long_word = "".join(Random(1).choices("abcé", k=40_000))
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", long_word, generate_text(1, 30_000)]
    rows = [
        *enumerate(texts),
        (16, texts[-1]),
        (16, long_word),
        (None, texts[-1]),
        (None, "a"),
    ]
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    encoded_df = bpe.encode_documents(input_df, vocabulary, **chunking)
    decoded_df = encoded_df.withColumn(
        "text", bpe.decode_to_bytes(vocabulary, col("token_ids"))
    )
    actual = [(doc_id, ids, bytes(text)) for doc_id, ids, text in decoded_df.collect()]
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decoding_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [50_256],
        [lead_byte_id, vocabulary.ranks[b"\xa9"]],
    ]
    input_df = table(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = collect_sorted_rows(
        input_df.withColumn("ids", bpe.decode_to_bytes(vocabulary, col("ids")))
    )
    assert [data for _, data in decoded] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
        "é".encode(),
    ]


def test_job_hashes_token_ids_and_decoded_bytes(spark, small_data, expected_ids):
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_data)) == expected


def test_empty_input_returns_no_rows(spark):
    assert jobs.tokenize_documents(create_documents_df(spark, [])).collect() == []


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not byte-level"):
        bpe.load_vocabulary(str(tmp_path / "ranks"))
