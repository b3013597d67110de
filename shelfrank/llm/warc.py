"""Read and write web pages as WARC archives, with support for segmented and revisit records.

A response larger than the segment size is written as a first record plus continuation records,
which may span several files. The reader groups them by origin record id, sorts them by segment
number, validates the total length, and then decodes the chunked transfer encoding.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    signum,
    struct,
    unhex,
    when,
)

from shelfrank.llm import files, warc_format
from shelfrank.llm.corpus import deduplicate_by_key
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches, tuples
from shelfrank.llm.warc_format import CorruptRecordError, parse_int64
from shelfrank.sources import folders
from shelfrank.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 10
FILE_BYTES = 128 << 20

_CHUNK_BYTES = 4 << 10
_HTTP_RESPONSE_HEADER = warc_format.format_http_header("text/html; charset=utf-8")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# The WARC 1.1 profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "payload binary, problem string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, number long, fields map<string, string>, block binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write ``(page_id, url, html)`` rows as ``.warc.gz`` files into a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response, and the others as revisits of it. Null ``html`` becomes an
    empty payload, and large payloads are segmented. A null ``url`` becomes ``about:blank``, and
    invalid URL characters are percent-encoded. Rows with a null ``page_id`` are written without an
    id. Rows with the same id and payload are written once. Empty input produces no archives. Other
    columns are ignored.
    """
    url, html = (col(name).cast("string").cast("binary") for name in ("url", "html"))
    payload = coalesce(html, lit(b"")).alias("payload")
    rows = pages.select(col("page_id").cast("long"), url.alias("url"), payload)
    digest = unhex(sha1("payload")).alias("digest")
    revisit_candidates = rows.filter(length("payload") >= min_revisit_bytes).select(
        "page_id", digest
    )
    by_digest = SaltedGroups(
        materialize(revisit_candidates.distinct()), "digest", spread_by="page_id"
    )
    revisits = (
        by_digest.attach(by_digest.summary(original=F.max("page_id")))
        .filter(~equal_null("page_id", "original"))
        .select(struct("page_id", "digest").alias("identity"), "original")
    )
    deduplicated = deduplicate_by_key(rows, col("page_id"), digest).join(
        revisits, "identity", "left"
    )
    write_partition = partial(
        _write_files,
        folder=folders.qualify_path(pages.sparkSession, folder),
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        segment_bytes=segment_bytes,
        file_bytes=file_bytes,
    )
    output_rows = deduplicated.select("row.*", "identity.digest", "original")
    files.commit(
        map_batches(output_rows, write_partition, "file string, file_bytes long"),
        folder,
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``(location, file_bytes)`` for external archives in a folder or matching a glob."""
    archives = spark.read.load(pattern, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return archives.select(
        col("path").alias("location"), col("length").alias("file_bytes")
    )


def read_captures(archives: DataFrame) -> DataFrame:
    """Read one row per response or revisit in ``archives``, reassembling segmented records.

    Returns ``(record_id, record_type, page_id, url, refers_to_record, payload, problem)``.
    ``payload`` is null for revisits, and for responses with a missing segment, a wrong total
    length, invalid chunked encoding or a digest mismatch; ``problem`` gives the error. Duplicate
    segments count once, and a segment with an unparsable number is treated as missing. A truncated
    or malformed archive fails the job.

    The files are scanned twice, so that only segmented records have to be shuffled.
    """
    locations = files.repartition_by_file_size(archives).select("location")
    segments = map_batches(locations, _read_segments, _SEGMENT_SCHEMA)
    segment_list = collect_list(struct("number", "fields", "block"))
    sorted_segments = array_sort(segment_list, _compare_segment_numbers)
    segmented = segments.groupBy("origin_id").agg(sorted_segments.alias("segments"))
    unsegmented = map_batches(locations, _read_unsegmented_records, _CAPTURE_SCHEMA)
    return unsegmented.unionByName(
        map_batches(segmented, _reassemble_records, _CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve each revisit to the payload size, SHA-1 and page id of the response it refers to.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, problem)``.
    """
    rows = materialize(
        captures.withColumns(
            {
                "payload_bytes": length("payload").cast("long"),
                "payload_digest": sha1("payload"),
            }
        ).drop("payload")
    )
    is_revisit = col("record_type") == "revisit"
    payload_columns = ["payload_bytes", "payload_digest"]
    originals = (
        rows.filter(isnotnull("payload_digest"))
        .select("record_id", "page_id", *payload_columns)
        .toDF("refers_to_record", "refers_to", *payload_columns)
        .dropDuplicates(["refers_to_record"])
    )
    by_original = SaltedGroups(
        rows.filter(is_revisit).drop(*payload_columns), "refers_to_record", "record_id"
    )
    revisits = by_original.attach(
        by_original.summary().join(originals, "refers_to_record"), "left"
    )
    is_orphan = isnull("payload_digest")
    revisits = revisits.withColumn("problem", when(is_orphan, "missing response"))
    resolved = rows.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "problem"
    )


def _record_id(page_id: int | None, digest: bytes, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{segment_number}').urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _build_page_records(page: tuple, date: str, segment_bytes: int) -> Iterator[bytes]:
    page_id, url, payload, digest, original_page_id = page
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        **common_fields,
        "WARC-Payload-Digest": _format_digest(digest),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_page_id, digest),
        }
        yield warc_format.format_record(fields, _HTTP_RESPONSE_HEADER)
        return

    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(payload, _CHUNK_BYTES)
    offsets = range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, digest, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": _record_id(page_id, digest),
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.format_record(fields, block[offset : offset + segment_bytes])


def _write_files(
    batches: Batches, folder: str, date: str, segment_bytes: int, file_bytes: int
) -> Iterator[tuple]:
    pages = chain.from_iterable(map(tuples, slice_batches(batches, "payload")))
    records = chain.from_iterable(
        _build_page_records(page, date, segment_bytes) for page in pages
    )
    for first_record in records:
        file_name, stream = files.create(folder, ".warc.gz")
        with stream:
            for record in chain([first_record], records):
                # Write one gzip member per record so that readers can seek to any record.
                stream.write(gzip.compress(record, compresslevel=1, mtime=0))
                if (bytes_written := stream.tell()) >= file_bytes:
                    break
        yield [file_name], [bytes_written]


def _scan_records(batches: Batches) -> Iterator[tuple[dict[str, str], bytes]]:
    for (location,) in chain.from_iterable(map(tuples, batches)):
        compression = "gzip" if location.endswith(".gz") else None
        with pa.input_stream(files.open_file(location), compression) as stream:
            yield from warc_format.parse_records(io.BufferedReader(stream, SLICE_BYTES))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Iterator]:
    """Group ``rows`` into batches of about ``SLICE_BYTES`` and yield each batch as columns."""
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if buffered_size >= SLICE_BYTES:
            yield zip(*buffer)
            buffer, buffered_size = [], 0
    yield zip(*buffer)


def _read_unsegmented_records(batches: Batches) -> Iterator[Iterator]:
    return _batch_rows(
        _parse_capture(fields, block)
        for fields, block in _scan_records(batches)
        if _is_capture(fields) and "warc-segment-number" not in fields
    )


def _read_segments(batches: Batches) -> Iterator[Iterator]:
    return _batch_rows(
        (*_parse_segment_key(fields), fields, block)
        for fields, block in _scan_records(batches)
        if "warc-segment-number" in fields
    )


def _parse_segment_key(fields: dict[str, str]) -> tuple[str, int]:
    """Return a segment's origin id and number. The number is 0 if it is not a positive integer."""
    segment_number = parse_int64(fields["warc-segment-number"]) or 0
    return fields.get("warc-segment-origin-id", fields["warc-record-id"]), max(
        segment_number, 0
    )


def _compare_segment_numbers(one: Column, other: Column) -> Column:
    return signum(one["number"] - other["number"]).cast("int")


def _reassemble_records(batches: Batches) -> Iterator[Iterator]:
    records = (
        _concat_segments(origin_id.as_py(), segments.as_py())
        for batch in batches
        for origin_id, segments in zip(*batch.columns)
    )
    return _batch_rows(
        _parse_capture(*record) for record in records if _is_capture(record[0])
    )


def _concat_segments(
    origin_id: str, sorted_segments: list[dict]
) -> tuple[dict[str, str], bytes, str | None]:
    """Concatenate a record's sorted segments and return its header fields, block and any error."""
    segments = {segment["number"]: segment for segment in sorted_segments}
    fallback_fields = {"warc-type": "response", "warc-record-id": origin_id}
    fields = dict(segments[1]["fields"]) if 1 in segments else fallback_fields
    block = b"".join(segment["block"] for segment in segments.values())
    total_length = dict(sorted_segments[-1]["fields"]).get("warc-segment-total-length")
    if total_length is None or list(segments) != list(range(1, len(segments) + 1)):
        return fields, block, "missing segment"
    return (
        fields,
        block,
        None if len(block) == parse_int64(total_length) else "wrong total length",
    )


def _is_capture(fields: dict[str, str]) -> bool:
    return fields.get("warc-type") in ("response", "revisit")


def _parse_capture(
    fields: dict[str, str], block: bytes, error: str | None = None
) -> tuple:
    payload = None
    if fields["warc-type"] == "response" and not error:
        try:
            payload = _verify_digest(
                warc_format.extract_http_payload(block),
                fields.get("warc-payload-digest"),
            )
        except CorruptRecordError as exc:
            error = str(exc)
    return (
        fields["warc-record-id"],
        fields["warc-type"],
        parse_int64(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        payload,
        error,
    )


def _verify_digest(payload: bytes, expected_digest: str | None) -> bytes:
    """Return ``payload`` after verifying it against the expected SHA-1 digest, if there is one.

    Crawlers encode the digest as base32 or hex, in upper or lower case, so all are accepted.
    """
    digest = hashlib.sha1(payload).digest()
    expected_digest = (expected_digest or "").lower()
    valid_encodings = _format_digest(digest).lower(), f"sha1:{digest.hex()}"
    if expected_digest.startswith("sha1:") and expected_digest not in valid_encodings:
        raise CorruptRecordError("wrong payload digest")
    return payload
