"""WARC archive writer and reader with support for segmented records.

An oversized record is stored as a first segment plus continuation records, which may span files.
The reader parses each file independently, groups segments by origin id, sorts them by segment
number, validates the total length, and then decodes the chunked transfer encoding. Unsegmented
records are never shuffled. All files are read and written by Spark, so any storage it supports
works, and output from failed tasks is never committed.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    regexp_replace,
    sequence,
    sha1,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from martkit.llm.batches import to_utf8_bytes, map_partition_rows
from martkit.llm.documents import unique_column_name
from martkit.llm.warc_format import (
    CorruptArchiveError,
    build_chunked_response,
    parse_http_payload,
    parse_records,
    serialize_record,
    parse_int64,
)
from martkit.operators.joins import join_dimension, lookup_around_hot_keys
from martkit.operators.reuse import materialized
from martkit.sources.folders import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_CHUNK_BYTES = 4096
GZIP_LEVEL = 3

# A gzip member under 16 MiB ends in a zero byte: the most significant byte of its length field.
MEMBER_BYTES = 8 << 20

HEADER_SCHEMA = "record_id string, record_type string, page_id bigint, url string, refers_to_id string"
RECORD_SCHEMA = f"{HEADER_SCHEMA}, file string, payload binary, problem string"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    file_bytes: int = 64 << 20,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Each file holds at most
    roughly ``file_bytes`` before compression. Null html becomes an empty payload, and a null id or
    URL is omitted from its record. Duplicate rows produce duplicate records. ``captured_at`` must
    be in UTC.
    """
    payloads = pages.select(
        "page_id", "url", to_utf8_bytes(col("html")).alias("payload")
    )
    with_digest = payloads.withColumn("digest", sha1("payload"))
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    content_key = concat_ws(":", "digest", xxhash64("payload"))
    with_id = with_digest.withColumn(
        "record_id", _uuid_urn(to_json(struct("page_id", "url", "digest")))
    )
    keyed_pages = with_id.withColumn("content", content_key)
    is_dedup_candidate = F.length("payload") >= min_revisit_bytes
    duplicate_payloads = (
        keyed_pages.filter(is_dedup_candidate)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("last"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("content", "copies", col("last.record_id").alias("finding"))
    )
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def build_gzip_members(pages: Iterable[tuple]) -> Iterator[tuple[bytes]]:
        for page in pages:
            for record in _build_page_records(*page, warc_date, segment_bytes):
                for pos in range(0, len(record), MEMBER_BYTES):
                    yield (
                        zlib.compress(record[pos : pos + MEMBER_BYTES], GZIP_LEVEL, 31)[
                            :-1
                        ],
                    )

    with materialized(duplicate_payloads) as responses:
        records = lookup_around_hot_keys(
            keyed_pages, responses, ["content"], is_dedup_candidate
        ).select(
            "page_id",
            make_valid_utf8("url"),
            "payload",
            "digest",
            "record_id",
            nullif("finding", "record_id"),
        )
        # The text writer passes bytes through; the NUL separator restores each member's last byte.
        lines = map_partition_rows(build_gzip_members, "value binary", records).select(
            col("value").cast("string")
        )
        writer = lines.write.option(
            "maxRecordsPerFile", max(1, file_bytes // segment_bytes)
        )
        writer.text(folder, compression="none", lineSep="\0")
    output_folder = Location(pages.sparkSession, folder)
    for file in output_folder.children():
        if file.name.endswith(".txt"):
            file.move_to(output_folder / f"{file.name.removesuffix('.txt')}.warc.gz")


def _uuid_urn(name: Column) -> Column:
    """Build a deterministic, name-based UUID URN so that retried tasks write the same ids."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    refers_to_id: str | None,
    warc_date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "revisit" if refers_to_id else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    }
    if refers_to_id:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": refers_to_id,
        }
        yield serialize_record(fields | revisit_fields, b"")
        return
    fields["Content-Type"] = "application/http; msgtype=response"
    block = build_chunked_response(payload, HTTP_CHUNK_BYTES)
    offsets = range(0, len(block), segment_bytes)
    fields["WARC-Segment-Number"] = 1 if len(offsets) > 1 else None
    yield serialize_record(fields, block[:segment_bytes])
    for number, offset in enumerate(offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{number}').urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if offset == offsets[-1] else None,
        }
        yield serialize_record(
            continuation_fields, block[offset : offset + segment_bytes]
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``, ``file``,
    ``payload`` and ``problem``. The payload is null for revisits (see ``resolve_revisits``) and for
    records with a ``problem``: ``missing_segment``, ``conflicting_segments``, ``wrong_length`` or
    ``broken_http``. A corrupt or truncated file yields the records before the error, plus a row
    with the problem ``damaged_file``. Duplicate records are preserved. Each task holds one whole
    file in memory, which Spark limits to 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("path", "content")
    segments = map_partition_rows(
        _read_segments,
        f"origin_id string, head struct<{HEADER_SCHEMA}>, file string, is_http boolean, number bigint,"
        " total_length bigint, block binary",
        files,
    )
    return map_partition_rows(_read_unsegmented_records, RECORD_SCHEMA, files).union(
        _reassemble_segments(segments)
    )


def _extract_header(fields: dict[str, str]) -> tuple:
    page_id = parse_int64(fields.get("warc-page-id"))
    field_names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    record_id, record_type, url, refers_to_id = map(fields.get, field_names)
    return record_id, record_type, page_id, url, refers_to_id


def _is_http(fields: dict[str, str]) -> bool:
    return fields.get("content-type", "").lower().startswith("application/http")


def _origin_id(fields: dict[str, str]) -> str | None:
    """Return a segment's origin record id, or None if the record is not segmented."""
    if "warc-segment-number" in fields:
        return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
    return None


def _extract_payload(block: bytes, is_http: bool) -> tuple[bytes | None, str | None]:
    payload = parse_http_payload(block) if is_http else block
    return payload, "broken_http" if payload is None else None


def _read_unsegmented_records(files: Iterable[tuple]) -> Iterator[tuple]:
    for path, content in files:
        try:
            for fields, block in parse_records(content):
                if fields.get("warc-type") == "revisit":
                    yield *_extract_header(fields), path, None, None
                elif not _origin_id(fields):
                    yield *_extract_header(fields), path, *_extract_payload(
                        block, _is_http(fields)
                    )
        except CorruptArchiveError:
            yield *_extract_header({}), path, None, "damaged_file"


def _read_segments(files: Iterable[tuple]) -> Iterator[tuple]:
    for path, content in files:
        # Corrupt files are already reported by _read_unsegmented_records.
        with suppress(CorruptArchiveError):
            for fields, block in parse_records(content):
                if (origin_id := _origin_id(fields)) and fields.get(
                    "warc-type"
                ) != "revisit":
                    number = parse_int64(fields["warc-segment-number"])
                    total_length = parse_int64(fields.get("warc-segment-total-length"))
                    yield origin_id, _extract_header(fields), path, _is_http(
                        fields
                    ), number, total_length, block


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Validate segments and reassemble them into logical records.

    ``collect_set`` deduplicates segments, so each group holds one record's data regardless of how
    many copies are stored.
    """
    is_first = col("number") == 1
    grouped = segments.groupBy("origin_id").agg(
        F.min(when(is_first, col("head"))).alias("head"),
        F.min(struct("number", "file"))["file"].alias("file"),
        bool_or("is_http").alias("is_http"),
        count_if(is_first).alias("copies"),
        F.max("total_length").alias("total_length"),
        array_sort(collect_set(struct("number", "block"))).alias("parts"),
    )
    numbers = col("parts.number")
    blocks = col("parts.block")
    length = aggregate(
        blocks, lit(0).cast("bigint"), lambda acc, block: acc + F.length(block)
    )
    has_gap = numbers != sequence(lit(1).cast("bigint"), size(numbers).cast("bigint"))
    problem = (
        when(numbers != array_distinct(numbers), "conflicting_segments")
        .when(has_gap | col("total_length").isNull(), "missing_segment")
        .when(length != col("total_length"), "wrong_length")
    )

    def decode_records(records: Iterable[tuple]) -> Iterator[tuple]:
        for *header, is_http, n_copies, error, parts in records:
            result = (
                (None, error) if error else _extract_payload(b"".join(parts), is_http)
            )
            yield from repeat((*header, *result), max(1, n_copies))

    header_cols = (
        "origin_id",
        "head.record_type",
        "head.page_id",
        "head.url",
        "head.refers_to_id",
    )
    validated = grouped.select(
        *header_cols, "file", "is_http", "copies", problem.alias("problem"), blocks
    )
    return map_partition_rows(decode_records, RECORD_SCHEMA, validated)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, whose page id is ``refers_to``.

    These columns are null if the original is missing. ``records`` is scanned twice, so materialize
    it first, without the payloads if only metrics derived from them are needed.
    """
    original_col = unique_column_name(records, "original")
    originals = (
        records.filter(col("record_type") != "revisit")
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(F.min(struct("page_id", *columns)).alias(original_col))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved_cols = {name: col(original_col)[name] for name in columns}
    revisits = join_dimension(
        records.filter(is_revisit), originals, ["refers_to_id"]
    ).withColumns({**resolved_cols, "refers_to": col(original_col)["page_id"]})
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    return non_revisits.unionByName(revisits.drop(original_col))
