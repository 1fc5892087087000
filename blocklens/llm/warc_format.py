"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC-Target-URI is required, so use a placeholder when the URL is missing.
PLACEHOLDER_URL = "about:invalid"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 2**13
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """A single fetch of a page. `date` has the format `2020-01-31T12:00:00Z`."""

    page_id: int | None
    url: str | None
    date: str


class Record(NamedTuple):
    """A response or revisit record and its location in the archive. Revisits have no `payload`."""

    page_id: int | None
    url: str | None
    captured_at: datetime
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    offset: int
    length: int
    payload: bytes | None


def write_record(
    capture: Capture,
    digest: str,
    content_length: int,
    payload: bytes,
    original: Capture | None,
) -> bytes:
    """Serialize a response record, or a revisit if `original` is set. `digest` is the hex SHA-1."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": _format_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original.url),
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip_member(_format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR)


def gzip_member(content: bytes) -> bytes:
    """Compress `content` as a gzip member, omitting the timestamp for deterministic output."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def read_records(archive: memoryview) -> Iterator[Record]:
    """Yield an archive's response and revisit records. Raises `ValueError` on corrupt data."""
    for offset, length, member in _gzip_members(archive):
        if not member:
            continue
        fields, body = _parse_header(member)
        block_length = int(fields.get("content-length", -1))
        if not member.startswith(b"WARC/") or body[block_length:] != _HEADER_TERMINATOR:
            raise ValueError(
                f"The member at byte {offset} is not one whole WARC record"
            )
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_header(body[:block_length])
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
        if fields["warc-type"] == "revisit":
            payload = None
            payload_bytes = _parse_optional_int(http_headers.get("content-length"))
        else:
            expected_digest = digest
            digest = hashlib.sha1(payload).hexdigest()
            payload_bytes = len(payload)
            if expected_digest not in (None, digest):
                raise ValueError(
                    f"The payload at byte {offset} does not match its digest"
                )
        url = fields["warc-target-uri"]
        yield Record(
            page_id=_parse_optional_int(fields.get("page-id")),
            url=None if url == PLACEHOLDER_URL else url,
            captured_at=datetime.fromisoformat(
                fields["warc-date"].replace("Z", "+00:00")
            ),
            record_type=fields["warc-type"],
            payload_bytes=payload_bytes,
            payload_digest=digest,
            refers_to=_parse_optional_int(fields.get("refers-to-page-id")),
            offset=offset,
            length=length,
            payload=payload,
        )


def _gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    position = 0
    while position < len(archive):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = archive[position : position + _READ_CHUNK_BYTES]
            if not chunk:
                raise ValueError(f"The archive ends within the member at byte {start}")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(f"The member at byte {start} is damaged") from error
            position += len(chunk) - len(decompressor.unused_data)
        yield start, position - start, b"".join(parts)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _record_id(capture: Capture, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by another task."""
    name = (
        f"{_format_target_uri(capture.url)} {capture.date} {capture.page_id} {digest}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
