"""Encode individual WARC records and read them from a byte range of a file."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")

# Deflate stores incompressible data verbatim in blocks of up to this size, each with a header.
_MAX_STORED_BLOCK_BYTES = 0xFFFF
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10


class CorruptArchiveError(OSError):
    """Raised when there is no complete, valid record at the expected offset."""


class Record(NamedTuple):
    """A WARC record and its byte range in the file, from ``offset`` to ``end`` (exclusive)."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and body, or empty headers and the whole block if not HTTP."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_headers, _, body = self.block.partition(_BLANK_LINE)
        return _fields(raw_headers), body


def compute_payload_digest(payload: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest that identifies a payload in WARC files."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Encode a page as a gzipped record, using a revisit if ``original`` is another page's id."""
    digest = compute_payload_digest(payload)
    is_revisit = original not in (None, page_id)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_FIELD.sub(
            lambda match: quote(match[0]), url or ""
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original, digest, date)
        warc_headers["Refers-To-Page-ID"] = original
    else:
        block += payload
    record = (
        _encode_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_FORMAT)


class ArchiveReader:
    """Reads gzipped WARC records from a file, starting at any byte offset."""

    def __init__(self, source: pa.NativeFile, name: str) -> None:
        self._source = source
        self._name = name
        self._size = source.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in the byte range. The last may extend far past ``stop``."""
        offset = self._first_record(start, stop) if start else 0
        if offset is None:
            return
        while offset < min(stop, self._size):
            yield (record := self._record_at(offset))
            offset = record.end
        # The next split would silently skip corrupt data at its start, so detect it here.
        self._follow(offset)

    def _first_record(self, start: int, stop: int) -> int | None:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            size = min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            for match in re.finditer(_GZIP_MAGIC, self._read(chunk_start, size)):
                try:
                    self._follow(chunk_start + match.start())
                except CorruptArchiveError:
                    continue
                return chunk_start + match.start()
        return None

    def _follow(self, offset: int) -> None:
        """Validate consecutive records from ``offset`` for more than one stored deflate block.

        An archive nested in a payload can appear verbatim in the compressed stream, but only for
        the length of a stored block, so this rules out false record boundaries.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        try:
            content, end = self._inflate(offset)
            raw_headers, _, rest = content.partition(_BLANK_LINE)
            headers = _fields(raw_headers)
            length = int(headers["content-length"])
            if not 0 <= length <= len(rest) or rest[length:].strip(b"\r\n"):
                raise ValueError("the member is not one record of the stated length")
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"no record at byte {offset} of {self._name}: {error}"
            ) from error
        return Record(offset, end, headers, rest[:length])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        while not decompressor.eof:
            if not (chunk := self._read(offset, _INFLATE_BYTES)):
                raise ValueError("the file ends within the member")
            content += decompressor.decompress(chunk)
            offset += len(chunk)
            if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
                raise ValueError("the member has no version line")
        return bytes(content), offset - len(decompressor.unused_data)

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._buffer_start
        if buffer_offset < 0 or buffer_offset + size > len(self._buffer):
            self._buffer = self._source.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + size]


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
