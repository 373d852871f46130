"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record has invalid compression, framing or digests."""


@dataclass(frozen=True)
class Record:
    """A WARC record: file offset, header fields keyed by lowercase name, and content block."""

    offset: int
    fields: Mapping[str, str]
    block: bytes

    def split_block(self) -> tuple[Mapping[str, str], bytes]:
        """Split the block into HTTP headers and payload. Headers are empty for non-HTTP blocks."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload

    def verify(self) -> None:
        """Verify the declared digests. Revisit payloads are stored elsewhere, so are skipped."""
        content_by_field = {"warc-block-digest": self.block}
        if (
            self.fields.get("warc-type") != "revisit"
            and "warc-truncated" not in self.fields
        ):
            content_by_field["warc-payload-digest"] = self.split_block()[1]
        for name, content in content_by_field.items():
            if name in self.fields and not _digest_matches(content, self.fields[name]):
                raise CorruptRecordError(
                    f"wrong {name} in the record at byte {self.offset}"
                )


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its digest and length and omitting None fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, unverified, holding only one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.advance()) is not None:
        try:
            yield Record(offset, *_parse_member(reader))
        except (CorruptRecordError, zlib.error) as error:
            raise CorruptRecordError(
                f"{error} in the record at byte {offset}"
            ) from error


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially, in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._bytes_read = 0
        self._waiting = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def advance(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        if not self._fill():
            return None
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._bytes_read - len(self._waiting)

    def read(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes at the end of the current member."""
        while not self._inflater.eof:
            has_input = self._fill()
            chunk = self._inflater.decompress(self._waiting, _INFLATE_BYTES)
            self._waiting = self._inflater.unused_data or self._inflater.unconsumed_tail
            if chunk:
                return chunk
            if not has_input and not self._inflater.eof:
                raise CorruptRecordError("the file ends")
        return b""

    def _fill(self) -> bool:
        if not self._waiting:
            self._waiting = self._stream.read(_READ_BYTES)
            self._bytes_read += len(self._waiting)
        return bool(self._waiting)


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Parse a member into header fields and a block delimited solely by Content-Length."""
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0:
        chunk = reader.read()
        if not chunk or len(data) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("no end of the header")
        data += chunk
    fields = _parse_fields(data[:header_end])
    length = fields.get("content-length", "")
    if not data.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptRecordError("no version or no content length")

    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    while len(data) <= end + len(_BLANK_LINE) and (chunk := reader.read()):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    return fields, bytes(data[start:end])


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in field_parts}


def _digest_matches(content: bytes, expected_digest: str) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest encoded in base32 or hex."""
    algorithm, _, value = expected_digest.partition(":")
    try:
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    except ValueError:
        return False
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
