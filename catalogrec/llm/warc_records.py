"""Encode and decode WARC 1.1 records, each in its own gzip member to allow random access."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
CRLF = b"\r\n"
DOUBLE_CRLF = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
COMPRESSION_LEVEL = 3
GZIP_WBITS = 16 + zlib.MAX_WBITS
CHUNK_BYTES = 1 << 16


class CorruptRecordError(ValueError):
    """Raised when the bytes at a record's location are not a valid WARC record."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(DOUBLE_CRLF)[2]


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC headers and indexes."""
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``."""
    return encode_base32(hashlib.sha1(content).digest())


def build_http_headers(content_length: int) -> bytes:
    """Build the status line and headers for an HTTP 200 response with an HTML body."""
    lines = [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Content-Length: %d" % content_length,
    ]
    return CRLF.join(lines) + DOUBLE_CRLF


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize and compress a record, adding the block's length and digest to its headers."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    record = (
        CRLF.join(line.encode() for line in lines) + DOUBLE_CRLF + block + DOUBLE_CRLF
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def decode_record(member: bytes) -> Record:
    """Parse one compressed record and validate its framing."""
    return _parse_record(gzip.decompress(member))


def scan_records(archive: BinaryIO, max_bytes: int) -> Iterator[tuple[Record, int]]:
    """Yield each record with its compressed length, holding one record in memory at a time."""
    chunk = b""
    while chunk := chunk or archive.read(CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            if not chunk:
                raise CorruptRecordError("the archive ends within a record")
            content += decompressor.decompress(chunk)
            length += len(chunk) - len(decompressor.unused_data)
            if len(content) > max_bytes:
                raise CorruptRecordError(
                    f"a gzip member holds more than {max_bytes} bytes"
                )
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else archive.read(CHUNK_BYTES)
            )
        yield _parse_record(bytes(content)), length


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(DOUBLE_CRLF)
    version, *lines = (line.decode() for line in header.split(CRLF))
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != DOUBLE_CRLF:
        raise CorruptRecordError("the bytes are not one whole record")
    return Record(fields, body[:length])
