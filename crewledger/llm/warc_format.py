"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
import urllib.parse
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = b"\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_GZIP_LEVEL = 3


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compute_digest(content: bytes) -> str:
    """Return the digest of ``content`` as ``sha1:<base32>``."""
    return format_digest(hashlib.sha1(content).digest())


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode header-unsafe characters. A URI is required, so default to ``about:blank``."""
    return _INVALID_URI_CHARS.sub(
        lambda match: urllib.parse.quote(match[0]), url or "about:blank"
    )


def build_http_header(payload_bytes: int) -> bytes:
    """Build a minimal HTTP 200 response header for an HTML payload."""
    return (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    ).encode()


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body of a block, or the entire block if it is not an HTTP message."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    separator = _HTTP_HEAD_END.search(block)
    return block[separator.end() :] if separator else b""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers set to ``None``."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    record = _LINE_END.join([b"WARC/1.1", *lines, b"", block, b"", b""])
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase keys) and block. Raise ``ValueError`` if malformed."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = []
        while line := stream.readline().rstrip(_LINE_END):
            if fields and line[:1].isspace():
                fields[-1] += b" " + line.lstrip()
            else:
                fields.append(line)
        parsed_fields = (
            field.decode(errors="replace").partition(":") for field in fields
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in parsed_fields}
        size = headers.get("content-length", "")
        if not size.isdecimal() or len(block := stream.read(int(size))) < int(size):
            raise ValueError("a record is cut off")
        yield headers, block
