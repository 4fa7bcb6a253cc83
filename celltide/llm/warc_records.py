"""Serialize and parse individual WARC records and their CDXJ index lines."""

from __future__ import annotations

import gzip
import json
import re
from typing import NamedTuple
from urllib.parse import quote, unquote

from celltide.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
DIGEST_PREFIX = "sha256:"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
)
# Punctuation allowed unescaped in a URI. Spaces and line breaks would corrupt a header.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the original response."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    refers_to_record: str | None
    stated_digest: str | None
    payload: bytes | None


def format_record(record: Record) -> bytes:
    """Serialize the record as a standalone gzip member so that it can be read independently."""
    payload = record.payload or b""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if record.record_type == RESPONSE:
        http_header += f"\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _HEADER_TERMINATOR + payload
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-Payload-Digest": record.stated_digest,
        "WARC-Refers-To": record.refers_to_record,
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == REVISIT else None
        ),
        "Page-ID": record.page_id,
        "Page-URL": None if record.url is None else quote(record.url, safe=":/?=&#"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compresslevel=1,
        mtime=0,
    )


def parse_record(data: bytes) -> Record:
    """Parse one record, optionally gzipped. For an HTTP message, the payload is the raw body."""
    header, _, body = (
        gzip.decompress(data) if data[:2] == _GZIP_MAGIC else data
    ).partition(_HEADER_TERMINATOR)
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or int(length) > len(body)
    ):
        raise ArchiveError("not a whole WARC record")
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    # Records written by this module preserve the exact page URL, even if missing or malformed.
    page_id = fields.get("page-id")
    page_url = fields.get("page-url")
    url = (
        fields.get("warc-target-uri")
        if page_id is None
        else page_url and unquote(page_url)
    )
    return Record(
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        page_id=None if page_id is None else int(page_id),
        url=url,
        captured_at=fields.get("warc-date"),
        refers_to_record=fields.get("warc-refers-to"),
        stated_digest=fields.get("warc-payload-digest"),
        payload=None if fields.get("warc-type") == REVISIT else payload,
    )


def format_index_line(record: Record, filename: str, offset: int, length: int) -> bytes:
    """Build a CDXJ line: SURT key (reversed host, then path), timestamp and record location."""
    uri = _encode_uri(record.url)
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    entry = {
        "url": uri,
        "mime": "warc/revisit" if record.record_type == REVISIT else "text/html",
        "status": 200,
        "digest": record.stated_digest,
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{surt_key} {re.sub('[^0-9]', '', record.captured_at)} {json.dumps(entry)}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Return the JSON fields of a CDXJ line, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[2])


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"
