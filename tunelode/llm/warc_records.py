"""Encode and parse WARC 1.1 records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
READ_BYTES = 2**14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


class Record(NamedTuple):
    """A WARC record's header fields (lowercase keys), block, and gzip member offset and size."""

    fields: dict[str, str]
    block: bytes
    offset: int
    stored_bytes: int

    @property
    def payload(self) -> bytes:
        """The HTTP body: the part of the block after the HTTP header."""
        return self.block.partition(BLANK_LINE)[2]


def base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base32(hashlib.sha1(content, usedforsecurity=False).digest())


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting None fields. Fields must have no line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(BLANK_LINE.join([header, block, b""]), GZIP_LEVEL, GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the stream's current position, keeping one in memory at a time."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        consumed = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise CorruptArchiveError(f"the record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset}: {error}"
                ) from error
            consumed += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, consumed)
        offset += consumed


def _parse_record(content: bytes, offset: int, stored_bytes: int) -> Record:
    header, _, rest = content.partition(BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = len(rest) - len(BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("content-length") != str(length):
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} isn't one whole record"
        )
    return Record(fields, rest[:length], offset, stored_bytes)
