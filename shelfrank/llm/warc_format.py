"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator
from typing import BinaryIO

_CRLF = b"\r\n"
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,32}")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)


class CorruptRecordError(ValueError):
    """Raised when a WARC record or its HTTP response is malformed or truncated."""


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + 2 * _CRLF


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    is_integer = value is not None and _INTEGER_PATTERN.fullmatch(value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError("a record does not start with a WARC version")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0 or "warc-record-id" not in fields:
            raise CorruptRecordError("a record lacks its id or its length")
        if len(block := stream.read(length)) < length:
            raise CorruptRecordError("the archive ends inside a record")
        yield fields, block


def format_http_header(content_type: str) -> bytes:
    """Return the status line and headers of a chunked 200 OK response."""
    lines = [
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        "Transfer-Encoding: chunked",
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP response body without any chunked framing, chunk extensions or trailers."""
    headers, separator, body = response.partition(2 * _CRLF)
    if not separator:
        raise CorruptRecordError("unfinished HTTP headers")
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size + len(_CRLF)
        if position > len(body) or not body.endswith(_CRLF, 0, position):
            break
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
    raise CorruptRecordError("broken chunk framing")
