"""Write WARC 1.1 records as gzip members and read them by byte range without an index."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A record spanning bytes ``[offset, end)`` of its file, with lowercase header names."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def build_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header with its closing blank line, omitting None values."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([first_line, *fields]).encode() + HEADER_TERMINATOR


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, with lowercase names, and its body."""
    header_block, _, body = message.partition(HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def pack_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise one record as a standalone gzip member."""
    header_block = build_header_block(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return zlib.compress(
        header_block + block + HEADER_TERMINATOR, compression_level, _GZIP_WBITS
    )


class WarcReader:
    """Reads the records that start in any byte range of a ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``. Raise ValueError on corrupt data."""
        offset = self._first_boundary(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            if (record := self._decode(offset)) is None:
                raise ValueError(f"damaged WARC record at byte {offset}")
            yield record
            offset = record.end
        # The next range's reader cannot tell corruption from a false gzip match, so raise here.
        if not self._is_boundary(offset):
            raise ValueError(f"damaged WARC record at or soon after byte {offset}")

    def _first_boundary(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, _INFLATE_BYTES):
            window = self._read(
                window_start,
                min(_INFLATE_BYTES, end - window_start) + len(GZIP_MAGIC) - 1,
            )
            match_pos = window.find(GZIP_MAGIC)
            while match_pos >= 0:
                if self._is_boundary(window_start + match_pos):
                    return window_start + match_pos
                match_pos = window.find(GZIP_MAGIC, match_pos + 1)
        return None

    def _is_boundary(self, start: int) -> bool:
        """Check that valid records follow from ``start`` long enough to rule out a false match.

        An archive nested in a payload may appear verbatim in the file, but only for the length of
        one stored block.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(offset)) is None:
                return False
            offset = record.end
        return True

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the record at ``start``; return None on a bad version line, checksum or length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = split_headers(bytes(content))
        block = body.removesuffix(HEADER_TERMINATOR)
        if headers.get("content-length") != str(len(block)) or len(block) == len(body):
            return None
        return WarcRecord(start, offset - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_pos = offset - self._buffer_start
        if buffer_pos < 0 or min(
            offset + num_bytes, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start, buffer_pos = offset, 0
        return self._buffer[buffer_pos : buffer_pos + num_bytes]
