"""Test lossless WARC round trips and the handling of deliberately corrupted archives."""

import gzip
import hashlib
import io

import pytest

from shelfrank.llm import files, warc, warc_format
from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEADER = warc_format.format_http_header("text/plain")


def test_edge_case_pages_round_trip_with_segments_spanning_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(0, 30_000)
    warc_like_html = "0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html_by_id = {
        None: large_html,
        1: large_html,
        2: large_html,
        3: large_html,
        4: small_html,
        5: small_html,
        6: None,
        7: "",
    }
    html_by_id |= {8: warc_like_html, 9: long_html}
    records = [
        (page_id, "http://example.org/a b\r\nX: ü", text)
        for page_id, text in html_by_id.items()
    ]
    records += [records[-1], (10, None, "no address")]
    pages_df = add_conflicting_columns(spark.createDataFrame(records, PAGES_SCHEMA))
    warc.write_archives(pages_df, str(tmp_path), segment_bytes=700, file_bytes=5000)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 10

    payloads = {page_id: (text or "").encode() for page_id, _, text in records}
    captures_df = warc.read_captures(files.read_manifest(spark, str(tmp_path)))
    responses = rows(
        captures_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    assert responses == [(page_id, payloads[page_id]) for page_id in range(3, 11)]
    assert rows(captures_df.select("url").distinct()) == [
        ("about:blank",),
        ("http://example.org/a%20b%0D%0AX:%20%C3%BC",),
    ]
    expected_metadata = dict.fromkeys(payloads, ("response", None, None))
    expected_metadata |= dict.fromkeys((None, 1, 2), ("revisit", 3, None))
    assert rows(warc.resolve_revisits(captures_df)) == [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *expected_metadata[page_id],
        )
        for page_id, payload in payloads.items()
    ]


def test_reads_external_archives_with_corrupt_and_out_of_order_segments(
    spark, tmp_path
):
    def make_record(record_id: str, kind: str, content: bytes, **fields) -> bytes:
        headers = {
            f"WARC-{field.replace('_', '-')}": value for field, value in fields.items()
        }
        headers |= {"WARC-Type": kind, "WARC-Record-ID": record_id}
        return warc_format.format_record(headers, content)

    def make_segments(
        record_id: str, total_length: int | str, middle_number: int | str = 2
    ) -> list[bytes]:
        continuation_fields = {"kind": "continuation", "Segment_Origin_ID": record_id}
        final_fields = {**continuation_fields, "Segment_Total_Length": total_length}
        return [
            make_record(record_id, "response", block[:-20], Segment_Number=1),
            make_record(
                f"{record_id}2",
                content=block[-20:-9],
                Segment_Number=middle_number,
                **continuation_fields,
            ),
            make_record(
                f"{record_id}3", content=block[-9:], Segment_Number=3, **final_fields
            ),
        ]

    block = (
        HTTP_HEADER + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
    )
    records = [
        *make_segments("good", len(block))[::-1] * 2,
        *make_segments("short", len(block) + 1),
    ]
    records += (
        make_segments("gap", len(block))[::2] + make_segments("tail", len(block))[:2]
    )
    records += make_segments("head", len(block))[1:] + [
        make_record("info", "warcinfo", b"ignored")
    ]
    records += [
        make_record("chunks", "response", HTTP_HEADER + b"9\r\nabc\r\n0\r\n\r\n")
    ]
    records += [make_record("digest", "response", block, Payload_Digest="sha1:AAAA")]
    records += [make_record("plain", "response", b"HTTP/1.1 200 OK\r\n\r\n3\r\n")]
    records += make_segments("unnumbered", len(block), "two") + make_segments(
        "vast", len(block), 2**40
    )
    records += make_segments("untotalled", "many")
    uppercase_digest = f"sha1:{hashlib.sha1(b'abc0123456789').hexdigest().upper()}"
    records += [
        make_record("capitals", "response", block, Payload_Digest=uppercase_digest)
    ]
    records += [make_record("orphan", "revisit", HTTP_HEADER, Refers_To="gone")]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    captures_df = warc.read_captures(warc.list_archives(spark, str(tmp_path)))
    assert rows(captures_df, "record_id", "payload", "problem") == [
        ("capitals", b"abc0123456789", None),
        ("chunks", None, "broken chunk framing"),
        ("digest", None, "wrong payload digest"),
        ("gap", None, "missing segment"),
        ("good", b"abc0123456789", None),
        ("head", None, "missing segment"),
        ("orphan", None, None),
        ("plain", b"3\r\n", None),
        ("short", None, "wrong total length"),
        ("tail", None, "missing segment"),
        ("unnumbered", None, "missing segment"),
        ("untotalled", None, "wrong total length"),
        ("vast", None, "missing segment"),
    ]
    revisits_df = warc.resolve_revisits(captures_df).filter("record_type = 'revisit'")
    assert rows(revisits_df, "payload_bytes", "problem") == [(None, "missing response")]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        warc_format.format_record({"WARC-Record-ID": "cut off"}, b"12345678")[:-6],
        warc_format.format_record({}, b"without an id"),
        b"WARC/1.1\r\nWARC-Record-ID: a\r\nContent-Length: some\r\n\r\n",
    ],
)
def test_rejects_malformed_or_truncated_archives(content):
    with pytest.raises(warc_format.CorruptRecordError):
        list(warc_format.parse_records(io.BytesIO(content)))


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    captures_df = warc.read_captures(files.read_manifest(spark, str(tmp_path)))
    assert warc.resolve_revisits(captures_df).isEmpty()
