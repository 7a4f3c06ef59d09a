"""WARC 1.1 response and revisit records (ISO 28500), and the tasks that write and read them."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa

from asset_triage.llm.arrays import SLICE_BYTES, iter_text_slices
from asset_triage.llm.warc.storage import GzipMemberReader, GzipMemberWriter

WRITE_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "shared_content": pa.binary(),
        "is_revisit": pa.bool_(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
READ_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "WARC-Page-ID"
_PLACEHOLDER_URL = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"
# Bounds task memory: index entries are buffered until the file is closed and its name is known.
_MAX_RECORDS_PER_FILE = 100_000


def write_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write pages to files of about `file_bytes`, one gzip member per record, and yield the record locations."""
    pages = (
        page
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        writer, entries = GzipMemberWriter(folder_uri, "records", ".warc.gz"), []
        writer.add(_build_warcinfo_record(first_page, date))
        for page in chain([first_page], pages):
            offset, length = writer.add(_build_page_record(page, date))
            entries.append(
                {name: page[name] for name in WRITE_RESULT_SCHEMA.names[:3]}
                | {"offset": offset, "length": length}
            )
            if writer.size >= file_bytes or len(entries) >= _MAX_RECORDS_PER_FILE:
                break
        file_name = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], WRITE_RESULT_SCHEMA
        )


def read_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Range-read the record at each `location`, resolving revisit payloads from `original`."""
    with GzipMemberReader(folder_uri) as reader:
        read_record = lru_cache(maxsize=4)(
            lambda file, offset, length: _parse_record(
                reader.read(file, offset, length)
            )
        )
        buffered_rows, buffered_bytes = [], 0
        for capture in (capture for batch in batches for capture in batch.to_pylist()):
            headers, payload = read_record(**capture["location"])
            original_headers = {}
            if headers["WARC-Type"] == "revisit":
                original_headers, payload = read_record(**capture["original"])
            digest = _digest(payload)
            declared_values = (
                headers["WARC-Payload-Digest"],
                headers.get("WARC-Refers-To"),
            )
            if declared_values != (
                f"sha1:{digest}",
                original_headers.get("WARC-Record-ID"),
            ):
                raise ValueError(
                    f"The record at {capture['location']} does not match its payload"
                )
            values = (
                _parse_page_id(headers),
                headers["WARC-Target-URI"],
                headers["WARC-Date"],
                headers["WARC-Type"],
            )
            buffered_rows.append(
                dict(
                    zip(
                        READ_RESULT_SCHEMA.names,
                        (*values, _parse_page_id(original_headers), digest, payload),
                        strict=True,
                    )
                )
            )
            buffered_bytes += len(payload) + capture["location"]["length"]
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, READ_RESULT_SCHEMA)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, READ_RESULT_SCHEMA)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        original = page["original"]
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        headers, http_headers if page["is_revisit"] else http_headers + payload
    )


def _build_warcinfo_record(first_page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            date, first_page["page_id"], first_page["url"]
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: asset-triage\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    raw_headers, _, remainder = record.partition(_DOUBLE_CRLF)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return (
        headers,
        remainder[: int(headers["Content-Length"])].partition(_DOUBLE_CRLF)[2],
    )


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in headers else None


def _make_record_id(*parts: object) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL stays on one header line."""
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
