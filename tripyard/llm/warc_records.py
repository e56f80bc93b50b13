"""Encode and parse WARC 1.1 records, using one gzip member per record to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def sanitize_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header.

    The field is mandatory, so a missing URL becomes ``about:blank``.
    """
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def encode_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding the block digest and content length headers."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _LINE_END * 2])
    return gzip.compress(record, level, mtime=0)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped WARC, lowercasing field names."""
    is_gzipped = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=file) if is_gzipped else file, 1 << 16
    )
    try:
        while version_line := stream.readline():
            yield _read_record(version_line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload.

    Non-HTTP blocks are returned with an empty head.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:head_end], block[head_end:]


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {version_line[:20]!r}")
    fields = {}
    while line := stream.readline().rstrip(_LINE_END):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record does not state its length")
    block = stream.read(int(fields["content-length"]))
    if stream.read(4) != _LINE_END * 2:
        raise CorruptArchiveError("a record does not end where its length says")
    expected = fields.get("warc-block-digest", "")
    if (
        len(expected) == len("sha1:") + 32
        and expected.upper() != f"SHA1:{digest(block)}"
    ):
        raise CorruptArchiveError(
            f"{fields.get('warc-record-id')} does not match its digest"
        )
    return fields, block
