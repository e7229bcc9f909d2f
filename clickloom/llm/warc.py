"""Read and write web archives (WARC, ISO 28500).

I/O uses Spark's built-in text source and sink, so any Spark-supported file system works, task
retries leave no duplicate output, and compressed archives are streamed on read.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom import storage
from clickloom.llm.joins import GROUP_SIZE, salted_join
from clickloom.operators.sieve import split_by_bloom_filter

MIN_REVISIT_BYTES = 1000
DEFAULT_DATE = "1970-01-01T00:00:00Z"
DEFAULT_URL = "about:blank"
PAGE_ID_FIELD = "page-id"
COMPRESSION_LEVEL = 3
BATCH_BYTES = 2**23
MAX_BATCH_ROWS = 256

# Record types that describe a capture rather than store its content.
COMPANION_TYPES = ("request", "metadata")

RECORD_SCHEMA = (
    "archive string, offset long, type string, record_id string, concurrent_to array<string>, "
    "refers_to string, url string, date string, declared_digest string, http_head string, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)

_RECORD_MARKER = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20]")
_HOST_AND_TARGET = re.compile("([^/?#]*)/?([^#]*)")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = DEFAULT_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write (page_id, url, html) rows to a new directory of ``.warc.gz`` files.

    Each page produces a response record with its html in UTF-8, plus request and metadata records
    linked by ``WARC-Concurrent-To``. Each record is a separate gzip member. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest page_id keeps its response, and the others
    get a revisit record that refers to it.

    Null html is written as empty, and html is never truncated. A null url becomes ``about:blank``,
    and whitespace in URLs is percent-encoded. A null page_id is omitted from the metadata and sorts
    lowest. Record ids are deterministic, so duplicate rows are written again with the same ids.
    Other columns are ignored, and empty input produces an archive with no records.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    page = struct("page_id", coalesce("url", lit(DEFAULT_URL)).alias("url")).alias(
        "page"
    )
    hashed = pages.select(page, payload).withColumns(
        {"checksum": xxhash64("payload"), "digest": sha2("payload", 256)}
    )
    payload_groups = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("checksum", "digest")
        .agg(F.max("page").alias("original"), count("*").alias(GROUP_SIZE))
    )
    duplicate_groups = storage.stage(payload_groups.where(col(GROUP_SIZE) > 1))
    candidates, non_candidates = split_by_bloom_filter(
        hashed, duplicate_groups, ["checksum"]
    )
    with_originals = salted_join(
        candidates, duplicate_groups, ["checksum", "digest"], "page", "left"
    )
    captures = with_originals.unionByName(non_candidates, allowMissingColumns=True)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Drop each row's last byte; the text sink restores it by appending the NUL separator.
        # It is always zero: the high byte of the 4-byte size field of the small final gzip member.
        for batch in _slice_batches(batches):
            members = [
                _serialize_capture(date=date, **row)[:-1] for row in batch.to_pylist()
            ]
            yield pa.record_batch({"members": pa.array(members, pa.binary())})

    members = captures.select("page", "payload", "original").mapInArrow(
        serialize, "members binary"
    )
    writer = members.select(col("members").cast("string")).write.options(
        **storage.WRITE_OPTIONS
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    storage.change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files in ``input_dir``, one row per record.

    HTTP blocks are split into ``http_head`` and an undecoded ``payload``, whose size and hex SHA-1
    are computed. ``declared_digest`` comes from the WARC header, in hex if it is a SHA-1. If
    ``payloads`` is false, only request and metadata records include their payload.

    ``offset`` is in uncompressed bytes. A malformed or truncated record produces a row with an
    ``error``, and parsing resumes at the next record. Uncompressed files are loaded fully into
    memory, so compress large ones.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(pattern: str, **options) -> DataFrame:
        df = spark.read.text(
            input_dir, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return df.select("_metadata.file_path", col("value").cast("binary"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in _slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        records, buffered_bytes = [], 0
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            chunks = (
                _RECORD_MARKER * bool(i) + chunk
                for i, (_, chunk) in enumerate(archive_rows)
            )
            for record in parse_records(chunks):
                if not payloads and record.get("type") not in COMPANION_TYPES:
                    record.pop("payload", None)
                records.append(record | {"archive": archive})
                buffered_bytes += len(record.get("payload", b"")) + 2**10
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Neither read is splittable, so a single task receives all of a file's chunks in order.
    compressed = read_chunks("*.warc.gz", lineSep=_RECORD_MARKER.decode())
    return compressed.union(read_chunks("*.warc", wholetext=True)).mapInArrow(
        parse, schema
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from an uncompressed byte stream, buffering about one record at a time."""
    chunks, buffer, offset = iter(chunks), bytearray(), 0

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find(pattern: bytes, start: int = 0) -> int:
        while (index := buffer.find(pattern, start)) < 0 and read_more():
            continue
        return index if index >= 0 else len(buffer)

    while buffer or read_more():
        if not buffer:
            continue
        block_start = find(_BLANK_LINE) + len(_BLANK_LINE)
        headers = (
            _parse_headers(buffer[:block_start])
            if buffer.startswith(_RECORD_MARKER)
            else {}
        )
        length = headers.get("content-length", [""])[0]
        block_end = (
            block_start + int(length) if re.fullmatch("[0-9]{1,10}", length) else 0
        )
        end = block_end + len(_BLANK_LINE)
        while len(buffer) < end and read_more():
            continue
        if block_end and buffer[block_end:end] == _BLANK_LINE:
            yield _parse_record(headers, bytes(buffer[block_start:block_end])) | {
                "offset": offset
            }
        else:
            end = find(_RECORD_MARKER, 1)
            if buffer[:end].strip():
                yield {"offset": offset, "error": "cut or malformed record"}
        del buffer[:end]
        offset += end


def _parse_headers(head: bytes) -> dict[str, list[str]]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:-2
    ]:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip(" \t"))
    return headers


def _parse_record(headers: dict[str, list[str]], block: bytes) -> dict:
    def get_header(name: str) -> str | None:
        return headers[name][0] if name in headers else None

    http_head, payload = None, block
    if (get_header("content-type") or "").lower().startswith("application/http"):
        head, _, payload = block.partition(_BLANK_LINE)
        http_head = head.decode(errors="replace")
    declared_digest = get_header("warc-payload-digest")
    if declared_digest and re.fullmatch("sha1:[A-Z2-7]{32}", declared_digest):
        declared_digest = base64.b32decode(declared_digest[5:]).hex()
    return {
        "type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "declared_digest": declared_digest and declared_digest.removeprefix("sha1:"),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MAX_BATCH_ROWS):
            yield batch[start : start + MAX_BATCH_ROWS]


def _serialize_capture(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a page's response (or revisit), request and metadata records as gzip members."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def encode_url(page_info: dict) -> str:
        return _UNSAFE_IN_URL.sub(
            lambda match: f"%{ord(match[0]):02X}", page_info["url"]
        )

    def make_record_id(page_info: dict, record_type: str) -> str:
        name = f"{record_type} {digest} {page_info['page_id']} {page_info['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def serialize_record(headers: dict, block: bytes) -> bytes:
        headers |= {
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Length": len(block),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        record = f"WARC/1.1\r\n{head}\r\n".encode() + block + _BLANK_LINE
        return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)

    def serialize_companion(record_type: str, content_type: str, block: str) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page, record_type),
        }
        extra = {
            "WARC-Concurrent-To": main_headers["WARC-Record-ID"],
            "Content-Type": content_type,
        }
        return serialize_record(headers | extra, block.encode())

    url = encode_url(page)
    response = _RESPONSE_HEAD % len(payload)
    main_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page, "response"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        response += payload
    else:
        main_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": encode_url(original),
            "WARC-Refers-To-Date": date,
        }
    host, target = _HOST_AND_TARGET.match(url.partition("://")[2]).groups()
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return (
        serialize_record(main_headers, response)
        + serialize_companion("request", "application/http; msgtype=request", request)
        + serialize_companion("metadata", "application/warc-fields", metadata)
    )
