"""Serialize and parse individual WARC records, and locate them in a gzip file."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
# Some web servers end their header lines without a carriage return.
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD = re.compile(r"^([\w-]+):(.*)", re.MULTILINE)
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?[0-9]+):[A-Z2-7]+>")
_SCAN_BYTES = 16 << 10


def format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return the index entry and serialized WARC record for a page."""
    payload = page["payload"]
    original = page["original"]
    record_type = "revisit" if original else "response"
    url = _format_target_uri(page["url"])
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE if original else _BLANK_LINE + payload
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _format_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    entry = {
        "page_id": page["page_id"],
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
    }
    return entry, header_bytes + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse and validate a WARC record. ``page_id`` and ``refers_to`` are None for records written by other tools."""
    headers, body = _split_headers_and_body(record)
    size = _content_length(headers)
    if (
        not record.startswith(b"WARC/")
        or size is None
        or size > len(body)
        or body[size:].strip()
    ):
        raise ValueError(
            f"a gzip member that begins with {record[:40]!r} is not exactly one WARC record"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(body[:size]) if is_http else ({}, body[:size])
    )
    page_id = _parse_page_id(headers.get("warc-record-id", ""))
    is_revisit = headers.get("warc-type") == "revisit"
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    digest = declared_digest if is_revisit else _digest(payload)
    # Other tools use different digest formats, so rely on the gzip member's checksum for their records.
    if page_id is not None and digest != declared_digest:
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return {
        "page_id": page_id,
        "url": (
            _strip_angle_brackets(headers.get("warc-target-uri"))
            if page_id is None
            else headers["warc-target-uri"]
        ),
        "record_type": headers.get("warc-type"),
        "payload_digest": digest,
        "payload_bytes": _content_length(http_headers) if is_revisit else len(payload),
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "payload": None if is_revisit else payload,
    }


def gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Stream a file and yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, archive.read(_SCAN_BYTES)
    while pending:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise EOFError(f"the file ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or archive.read(_SCAN_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_bytes, *body = _HEADER_END.split(message, maxsplit=1)
    headers = _HEADER_FIELD.findall(header_bytes.decode(errors="replace"))
    return {name.lower(): value.strip() for name, value in headers}, b"".join(body)


def _content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


def _format_record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None


def _strip_angle_brackets(url: str | None) -> str | None:
    """Remove the angle brackets that WARC 1.0 allows around a target URI."""
    return url[1:-1] if url and url[0] + url[-1] == "<>" else url


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
