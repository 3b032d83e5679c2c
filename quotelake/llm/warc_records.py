"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**15


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


class WarcRecord(NamedTuple):
    """A record's header ``fields`` (with lowercase names), content ``block``, and byte range in its archive."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def http_message(self) -> tuple[dict[str, str], bytes]:
        """The block parsed into HTTP header fields and a payload."""
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(header), payload


def build_http_header(payload_bytes: int) -> bytes:
    """Build the header of an HTTP 200 response with an HTML body of ``payload_bytes`` bytes."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress one record. ``None`` fields are omitted, and values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join((header, _BLANK_LINE, block, _BLANK_LINE)),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, offset: int = 0) -> Iterator[WarcRecord]:
    """Yield records from the stream's current position, given as ``offset``, holding only one in memory at a time."""
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise CorruptArchiveError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset} cannot be decompressed"
                ) from error
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield _decode_record(b"".join(chunks), offset, length)
        offset += length


def _decode_record(content: bytes, offset: int, length: int) -> WarcRecord:
    header, _, body = content.partition(_BLANK_LINE)
    fields = _fields(header)
    block = body.removesuffix(_BLANK_LINE)
    if not header.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise CorruptArchiveError(f"there is no single WARC record at byte {offset}")
    return WarcRecord(fields, block, offset, length)


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}
