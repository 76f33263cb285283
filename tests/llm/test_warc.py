"""Test WARC round trips and reading of synthetic, deliberately corrupted archives."""

import gzip
import zlib
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from martkit.llm import expected_sql, jobs
from martkit.llm.warc import read_archives, resolve_revisits, write_archives
from martkit.llm.warc_format import (
    build_chunked_response,
    parse_http_payload,
    parse_records,
    serialize_record,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"


@given(st.binary(max_size=300), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_http_payload(build_chunked_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n0123456789\r\n2 \r\n\r\n\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789\r\n",
        ),
        (b"2\nab\n0\n\n", b"ab"),
        (b"5\r\nab\r\n0\r\n\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"-2\r\nab\r\n0\r\n\r\n", None),
    ],
)
def test_parser_handles_chunk_extensions_trailers_and_malformed_framing(body, payload):
    assert (
        parse_http_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n" + body
        )
        == payload
    )


def test_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD * 40,
        WARC_LIKE_PAYLOAD * 40,
        generate_text(1, 20_000),
    ]
    rows = [
        (page_id, f"https://example.org/é{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        rows[5],
        (None, None, generate_text(2, 300)),
        (-(2**63), "a\r\nb", ""),
    ]
    output_dir = str(tmp_path / "out put")
    pages_df = with_clashing_columns(table(spark, rows, PAGES_SCHEMA))
    write_archives(
        pages_df, output_dir, jobs.CAPTURED_AT, segment_bytes=700, file_bytes=7000
    )
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 30
    records = resolve_revisits(read_archives(spark, output_dir)).collect()
    actual = [
        (row.page_id, row.url, bytes(row.payload).decode(), row.problem)
        for row in records
    ]
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), html or "", None)
        for page_id, url, html in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, output_dir, jobs.CAPTURED_AT)


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    pages_df = table(spark, [(1, "https://example.org/", "x" * 250)], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path / "out"), jobs.CAPTURED_AT, segment_bytes=200)
    compressed = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    ((first_headers, first_block),), ((last_headers, last_block),) = map(
        parse_records, members
    )
    assert (first_headers["warc-type"], first_headers["warc-segment-number"]) == (
        "response",
        "1",
    )
    assert (last_headers["warc-type"], last_headers["warc-date"]) == (
        "continuation",
        "2024-12-31T00:00:00Z",
    )
    assert (
        last_headers["warc-segment-origin-id"]
        == first_headers["warc-record-id"]
        != last_headers["warc-record-id"]
    )
    assert int(last_headers["warc-segment-total-length"]) == len(
        first_block + last_block
    )


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    if segment_number == 1:
        headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    else:
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(headers | segment_headers, block)


def test_reader_orders_and_validates_segments_and_reports_corruption(spark, tmp_path):
    records = [
        *(
            segment("good", n, b"%d," % n, 27 if n == 12 else None)
            for n in (*range(1, 13), 5)
        ),
        *(segment("gap", 1, b"a"), segment("gap", 3, b"c", 2)),
        *(segment("headless", 2, b"b", 1), segment("endless", 1, b"a")),
        *(segment("short", 1, b"a"), segment("short", 2, b"b", 3)),
        *(
            segment("twice", 1, b"a"),
            segment("twice", 2, b"b", 2),
            segment("twice", 2, b"c", 2),
        ),
        serialize_record(
            {"WARC-Record-ID": "http", "Content-Type": "application/http"}, b"no head"
        ),
    ]
    Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    valid_record = b"WARC/1.0\r\nwarc-record-id: before\r\n the cut\r\nCONTENT-LENGTH:2\r\n\r\nok\r\n\r\n"
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(valid_record) * 2)[:-30])
    (tmp_path / "noise.warc").write_bytes(b"no archive")
    (tmp_path / "empty.warc").write_bytes(b"")
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        *[(None, None, "damaged_file")] * 2,
        ("before the cut", b"ok", None),
        ("endless", None, "missing_segment"),
        ("gap", None, "missing_segment"),
        ("good", b"1,2,3,4,5,6,7,8,9,10,11,12,", None),
        ("headless", None, "missing_segment"),
        ("http", None, "broken_http"),
        ("short", None, "wrong_length"),
        ("twice", None, "conflicting_segments"),
    ]


def test_large_duplicate_pages_become_revisits_of_the_last_page(spark, tmp_path):
    texts = (
        ["é" * 500] * 3 + ["x" * 999] * 2 + [None, ""] + [generate_text(1, 9000)] * 40
    )
    pages_df = table(
        spark,
        [(page_id, None, text) for page_id, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    report_df = jobs.warc_round_trip(spark, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "page_id", "payload_bytes", "record_type", "refers_to"
    )[:6] == [
        (0, 1000, "revisit", 2),
        (1, 1000, "revisit", 2),
        (2, 1000, "response", None),
        (3, 999, "response", None),
        (4, 999, "response", None),
        (5, 0, "response", None),
    ]
    assert_matches_sql(report_df, str(tmp_path), expected_sql.WARC_ROUND_TRIP)


def test_job_matches_sql_for_populated_and_empty_input(spark, small_data, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (small_data, str(tmp_path)):
        assert_matches_sql(
            jobs.warc_round_trip(spark, data_dir),
            data_dir,
            expected_sql.WARC_ROUND_TRIP,
        )
