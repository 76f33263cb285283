"""Serialization and parsing of WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
CHUNK_SIZE_PATTERN = re.compile(rb"\r?\n([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
HEADER_FIELD_PATTERN = re.compile(r"\n([^:\s]+):[ \t]*([^\r\n]*)")
RECORD_HEADER_PATTERN = re.compile(rb"\s*WARC/(?:[^\r\n]++\r?\n)++\r?\n")

READ_BYTES = 1 << 16
MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated and cannot be read further."""


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap a payload in an HTTP response with chunked transfer encoding."""
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def parse_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with chunked encoding and trailers removed, or None if malformed."""
    separator = BLANK_LINE_PATTERN.search(message)
    if not separator:
        return None
    if not CHUNKED_ENCODING_PATTERN.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, pos = [], separator.end() - 1
    while size_match := CHUNK_SIZE_PATTERN.match(message, pos):
        pos = size_match.end() + int(size_match[1], 16)
        if pos == size_match.end():
            return b"".join(chunks)
        chunks.append(message[size_match.end() : pos])
    return None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record.

    Null fields are omitted, and control characters in the header are percent-encoded.
    """
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = (
        CONTROL_CHARACTER_PATTERN.sub(lambda match: quote(match[0]), line)
        for line in lines
    )
    header = "\r\n".join(["WARC/1.1", *escaped, f"Content-Length: {len(block)}"])
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped WARC file.

    Field names are lowercased.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    buffer = bytearray()

    def fill_buffer() -> bool:
        try:
            chunk = stream.read1(READ_BYTES)
        except (EOFError, OSError, zlib.error) as error:
            raise CorruptArchiveError(str(error)) from error
        buffer.extend(chunk)
        return bool(chunk)

    while True:
        while not (header_match := RECORD_HEADER_PATTERN.match(buffer)):
            if len(buffer) < MAX_HEADER_BYTES and fill_buffer():
                continue
            if buffer.strip():
                raise CorruptArchiveError("no record begins here")
            return
        header = FOLDED_LINE_PATTERN.sub(" ", header_match[0].decode(errors="replace"))
        fields = {
            name.lower(): value for name, value in HEADER_FIELD_PATTERN.findall(header)
        }
        content_length = parse_int64(fields.get("content-length"))
        if content_length is None or content_length < 0:
            raise CorruptArchiveError("a record has no length")
        block_end = header_match.end() + content_length
        while len(buffer) < block_end:
            if not fill_buffer():
                raise CorruptArchiveError("the file ends inside a record")
        yield fields, bytes(buffer[header_match.end() : block_end])
        del buffer[:block_end]


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is invalid."""
    digits = (value or "").strip().removeprefix("-")
    if digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(value) < 2**63:
        return int(value)
    return None
