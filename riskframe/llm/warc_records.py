"""Serialize and parse WARC 1.1 HTTP response records, using one gzip member per record for random access."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record's header ``fields``, with the headers and ``payload`` of its HTTP message."""

    fields: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode().split("\r\n")
    return (
        start_line,
        {
            name: value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def compress_record(record: Record, level: int) -> bytes:
    """Serialize a record with an HTTP 200 status line and compress it as a single gzip member."""
    block = _serialize_headers("HTTP/1.1 200 OK", record.http_headers) + record.payload
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers(VERSION, record.fields | content_headers)
        + block
        + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def _parse_record(member: bytes) -> Record:
    version, fields, body = _parse_headers(member)
    length = int(fields.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    _, http_headers, payload = _parse_headers(body[:length])
    return Record(fields, http_headers, payload)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield each record's offset, compressed length and content. Raise ``ValueError`` on a truncated record."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, _parse_record(b"".join(parts))
        offset += length
