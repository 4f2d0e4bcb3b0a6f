"""Encode and decode WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

import gzip
import hashlib
import json
import re
import uuid
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from tickloom.llm.zip_directory import ArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Fallback target URI for pages without a URL.
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_WEB_URL = re.compile(r"https?://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")


class Record(NamedTuple):
    """A page capture. A revisit record omits `payload` but keeps its size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None


def encode_record(record: Record, captured_at: datetime) -> bytes:
    """Encode `record` as a separate gzip member so that it can be read independently."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record.payload_bytes}\r\n\r\n"
    ).encode() + (record.payload or b"")
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(
            record.page_id, record.payload_digest, captured_at
        ),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(record.url),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            record.refers_to, record.payload_digest, captured_at
        )
        headers["WARC-Refers-To-Page-ID"] = record.refers_to
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _BLANK_LINE, 1, mtime=0
    )


def decode_record(data: bytes) -> Record:
    """Decode a WARC record from `data`, which may be gzip-compressed.

    If the record has a payload, its digest is computed and verified against any declared
    hexadecimal SHA-256. Revisit records use the declared digest as is.
    """
    decompressed = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    headers, body = _parse_message(decompressed)
    length = _parse_int(headers.get("content-length"))
    if not decompressed.startswith(b"WARC/") or length is None or len(body) < length:
        raise ArchiveError("not a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_message(body[:length]) if is_http else ({}, body[:length])
    )

    page_fields = _parse_int(headers.get("warc-page-id")), headers.get(
        "warc-target-uri"
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers.get("warc-type") == "revisit":
        size = http_headers.get("content-length")
        refers_to = headers.get("warc-refers-to-page-id")
        return Record(
            *page_fields,
            "revisit",
            None,
            _parse_int(size),
            declared_digest or None,
            _parse_int(refers_to),
        )
    digest = hashlib.sha256(payload).hexdigest()
    if (
        algorithm == "sha256"
        and len(declared_digest) == len(digest)
        and declared_digest.lower() != digest
    ):
        raise ArchiveError("the payload does not match its digest")
    return Record(
        *page_fields, headers.get("warc-type"), payload, len(payload), digest, None
    )


def format_index_line(
    record: Record, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Return the CDXJ index line that locates `record` in the WARC file `filename`."""
    url = _target_uri(record.url)
    metadata = {
        "url": url,
        "mime": "warc/revisit" if record.record_type == "revisit" else "text/html",
        "status": 200,
        "digest": f"sha256:{record.payload_digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{_surt_key(url)} {captured_at:%Y%m%d%H%M%S} {json.dumps(metadata)}\n"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or NO_URL)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses the host so that a domain's pages sort together."""
    parts = _WEB_URL.match(url.lower())
    if not parts:
        return url.lower()
    return f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"


def _record_id(page_id: int | None, digest: str, captured_at: datetime) -> str:
    name = f"{page_id}/{digest}/{captured_at.timestamp()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    headers = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
