"""Serialization and parsing of WARC files, uncompressed or with one gzip member per record.

A record's headers are parsed first, and its content block is read lazily. The reader seeks past
unread blocks, using the content length in an uncompressed file, or in a compressed file the skip
length that the standard recommends storing in each member's gzip header. Members without a skip
length must be decompressed.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from gzip import GzipFile
from io import SEEK_CUR, BufferedIOBase, BufferedReader, BytesIO, RawIOBase
from typing import NamedTuple

# A gzip header whose extra field "sl" holds the member's compressed and uncompressed lengths.
_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_GZIP_UNSET_MTIME_AND_OS = b"\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INITIAL_READ_BYTES = 1024
_MAX_LINE_BYTES = 2**24


class WarcError(ValueError):
    """Raised when a WARC file is truncated or malformed."""


class Record(NamedTuple):
    """A WARC record with lowercase header names and a lazily read content block.

    Call `block` at most once, before advancing to the next record.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


def encode(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with skip lengths in its header."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    fixed_fields = _GZIP_WITH_EXTRA, _GZIP_UNSET_MTIME_AND_OS, _SKIP_LENGTHS
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            *fixed_fields,
            _MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def read_records(file: BufferedReader, size: int) -> Iterator[Record]:
    """Yield the records in a file of `size` bytes."""
    position = 0
    while position < size:
        file.seek(position)
        header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        magic, _, extra_field, member_length, _ = struct.unpack(
            _MEMBER_HEADER_FORMAT, header
        )
        file.seek(position)
        if (magic, extra_field) != (_GZIP_WITH_EXTRA, _SKIP_LENGTHS):
            yield from _parse_records(
                GzipFile(fileobj=file) if magic[:2] == _GZIP_WITH_EXTRA[:2] else file
            )
            return
        position += member_length
        if position > size or member_length < _MEMBER_HEADER_BYTES:
            raise WarcError("A compressed record is cut off")
        if record := next(
            _parse_records(BufferedReader(_GzipMember(file), _INITIAL_READ_BYTES)), None
        ):
            yield record


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body, decoding any chunked transfer encoding."""
    stream, lines = BytesIO(block), []
    while line := stream.readline().rstrip(b"\r\n"):
        lines.append(line.decode("latin-1"))
    body = stream.read()
    if any(
        "".join(line.lower().split()) == "transfer-encoding:chunked" for line in lines
    ):
        body = _decode_chunked_body(body)
    return "\r\n".join(lines), body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    stream, chunks = BytesIO(body), []
    try:
        while (length := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(length))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


class _GzipMember(RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed:
                break
        buffer[: len(data)] = data
        return len(data)


def _parse_records(stream: BufferedIOBase) -> Iterator[Record]:
    remaining_bytes = 0

    def read_block() -> bytes:
        nonlocal remaining_bytes
        data = stream.read(remaining_bytes)
        if len(data) < remaining_bytes:
            raise WarcError("A record is cut off")
        remaining_bytes = 0
        stream.peek(1)  # At the end of a gzip member, this verifies its checksum.
        return data

    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"Expected a record, found {line[:40]!r}")
        headers = _read_headers(stream)
        remaining_bytes = int(headers["content-length"])
        yield Record(headers, read_block)
        if remaining_bytes:
            stream.seek(remaining_bytes - 1, SEEK_CUR)
            remaining_bytes = 1
            read_block()


def _read_headers(stream: BufferedIOBase) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated headers with commas."""
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and headers:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("A record has no valid Content-Length")
    return headers
