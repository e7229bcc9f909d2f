"""Tests for exact WARC round trips and capture assembly from synthetic third-party records."""

import gzip
import hashlib
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import warc
from clickloom.llm.captures import assemble_captures, get_metadata_field
from tests.llm.corpus import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
SHARED_HTML = "<p>é</p>" * 200
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0WARC/1." * 3
ROWS = [
    *[(n, f"http://a.test/{n}?q#f", SHARED_HTML, "x") for n in range(150)],
    *[(200, "http://b.test", WARC_LIKE_PAYLOAD, "x")] * 2,
    (201, None, None, "x"),
    (202, "http://c.test/a b\r\nWARC-Type: x", "ü" * 2_000_000, "x"),
    (None, "http://d.test/", SHARED_HTML, "x"),
]


def make_warc_record(kind, name, block=b"", **headers):
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{name}>",
        "Content-Length": len(block),
    }
    fields |= {key.replace("_", "-"): value for key, value in headers.items()}
    header_text = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "archives"
    warc.write_archives(create_df(spark, ROWS, PAGES_SCHEMA), str(folder))
    return folder


def test_round_trip_returns_one_capture_per_page(spark, folder):
    captures = assemble_captures(warc.read_records(spark, str(folder))).withColumns(
        {
            "page_id": get_metadata_field("metadata", warc.PAGE_ID_FIELD).cast("long"),
            "original_id": get_metadata_field("original.metadata", warc.PAGE_ID_FIELD),
        }
    )
    rows = captures.collect()
    by_page_id = {row.page_id: row for row in rows}
    assert len(rows) == len(by_page_id) == len(set(ROWS))
    for page_id, _, html, _ in ROWS:
        capture = by_page_id[page_id]
        payload = (html or "").encode()
        assert (len(capture.requests), len(capture.metadata)) == (1, 1)
        assert capture.response.declared_digest == hashlib.sha1(payload).hexdigest()
        if html == SHARED_HTML and page_id != 149:
            assert (capture.response.type, capture.response.payload) == ("revisit", b"")
            assert (capture.original_id, capture.original.payload_bytes) == (
                "149",
                len(payload),
            )
        else:
            assert (capture.response.type, capture.response.payload) == (
                "response",
                payload,
            )
            assert capture.original is None
    assert by_page_id[7].requests[0].http_head == "GET /7?q HTTP/1.1\r\nHost: a.test"
    assert by_page_id[201].response.url == warc.DEFAULT_URL
    assert by_page_id[202].response.url == "http://c.test/a%20b%0D%0AWARC-Type:%20x"


def test_each_record_is_a_separate_gzip_member(folder):
    member_count = 0
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            (parsed,) = warc.parse_records([decompressor.decompress(remaining)])
            assert decompressor.eof and "error" not in parsed
            member_count = member_count + 1
            remaining = decompressor.unused_data
    assert member_count == 3 * len(ROWS)


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    response_headers = {"Content_Type": "application/http; msgtype=response"}
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "asked"),
        make_warc_record(
            "response",
            "one",
            b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe",
            WARC_Concurrent_To="<asked>",
            **response_headers,
        ),
        make_warc_record("request", "unanswered", WARC_Concurrent_To="<lost>"),
        make_warc_record("revisit", "again", WARC_Refers_To="<elsewhere>"),
    ]
    records_b = [
        *[
            make_warc_record(
                "metadata",
                "note",
                b"Via: http://a.test\r\n",
                WARC_Concurrent_To="<one>",
            )
        ]
        * 2,
        make_warc_record("metadata", "more", b"\xff", WARC_Concurrent_To="<one>"),
        make_warc_record("response", "cut", b"0123456789")[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records_a)))
    (tmp_path / "b.warc").write_bytes(b"".join(records_b))

    records = warc.read_records(spark, str(tmp_path))
    assert [row.offset for row in records.dropna(subset="error").collect()] == [
        sum(map(len, records_b[:3]))
    ]
    by_capture_id = {
        row.capture_id: row for row in assemble_captures(records).collect()
    }
    assert sorted(by_capture_id) == ["<again>", "<lost>", "<one>"]
    assert by_capture_id["<one>"].response.payload == b"\xff\xfe"
    assert [request.record_id for request in by_capture_id["<one>"].requests] == [
        "<asked>"
    ]
    assert [record.fields for record in by_capture_id["<one>"].metadata] == [
        [],
        [("Via", "http://a.test")],
    ]
    assert (
        by_capture_id["<lost>"].response is None
        and len(by_capture_id["<lost>"].requests) == 1
    )
    assert (
        by_capture_id["<again>"].original is None
        and by_capture_id["<again>"].metadata == []
    )


@given(
    st.lists(st.binary(max_size=30) | st.just(WARC_LIKE_PAYLOAD.encode()), max_size=4),
    st.integers(1, 90),
)
@settings(deadline=None)
def test_parser_skips_invalid_bytes_for_any_chunk_size(blocks, size):
    stream = b"rubbish".join(
        make_warc_record("resource", "r", block) for block in blocks
    )
    parsed = list(
        warc.parse_records(
            stream[offset : offset + size] for offset in range(0, len(stream), size)
        )
    )
    assert [entry["payload"] for entry in parsed if "error" not in entry] == blocks
    assert sum("error" in entry for entry in parsed) == max(len(blocks) - 1, 0)
