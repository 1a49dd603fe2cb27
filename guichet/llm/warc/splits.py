"""Split a large WARC archive across tasks without an index or a preliminary scan.

A file is split at arbitrary byte offsets. Adjacent tasks advance their shared offset to the same
boundary: the first offset followed by a sufficiently long run of valid records. An archive nested
in a payload fails this check where the nested archive ends.

Correctness does not depend on this heuristic. The first task starts at a real record boundary, and
any task that does so fails unless it also ends at one. If all tasks succeed, every split was valid.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from io import SEEK_CUR, SEEK_END, SEEK_SET, RawIOBase
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

_CHUNK_BYTES = 2**16
_HEAD_BYTES = 2**12

_RECORD_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_MEMBER_START = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE)


class Split(NamedTuple):
    """A file split covering the records that begin in the byte range [`start`, `end`)."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


def plan_splits(path: str, size: int, split_bytes: int) -> list[Split]:
    """Divide a file into evenly sized splits of about `split_bytes`."""
    nb_splits = max(1, round(size / split_bytes))
    offsets = (size * i // nb_splits for i in range(nb_splits + 1))
    return [Split(path, start, end) for start, end in pairwise(offsets)]


class SplitFile(RawIOBase):
    """A file-like view of a split's complete records as a standalone archive of `size` bytes.

    An unsplittable file, such as a single gzip member, is assigned entirely to its first split.
    """

    def __init__(self, file: pa.NativeFile, split: Split):
        self._file = _ChunkedReader(file)
        self._position = 0
        self._first = (
            _find_split_boundary(self._file, split.start, split.end)
            if split.start
            else 0
        )
        is_empty = self._first == split.end
        end = (
            self._first
            if is_empty
            else _find_split_boundary(self._file, split.end, self._file.size)
        )
        self.size = end - self._first

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = SEEK_SET) -> int:
        origins = {SEEK_SET: 0, SEEK_CUR: self._position, SEEK_END: self.size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self.size - self._position)
        data = self._file.read(self._first + self._position, bytes_to_read)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _ChunkedReader:
    """A reader that buffers a file in chunks, since each request to remote storage is slow."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._offset, self._chunk = 0, b""

    def read(self, position: int, length: int) -> bytes:
        remaining = self.size - position
        if (length := min(length, remaining)) <= 0:
            return b""
        if not self._offset <= position <= self._offset + len(self._chunk) - length:
            self._offset = position
            self._chunk = self._file.read_at(
                min(max(length, _CHUNK_BYTES), remaining), position
            )
        return self._chunk[position - self._offset : position - self._offset + length]


def _find_record_end(file: _ChunkedReader, position: int) -> int | None:
    """Return the end offset of the uncompressed WARC record at `position`, or None if invalid."""
    header, separator, _ = file.read(position, _HEAD_BYTES).partition(_BLANK_LINE)
    if not separator:
        header, separator, _ = file.read(position, _CHUNK_BYTES).partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(header)
    if not (header.startswith(_RECORD_START) and separator and length_match):
        return None
    block_end = position + len(header) + len(separator) + int(length_match[1])
    return (
        block_end + len(separator)
        if file.read(block_end, len(separator)) == separator
        else None
    )


def _find_member_end(file: _ChunkedReader, position: int) -> int | None:
    """Return the end offset of the gzip member at `position`.

    Return None if the member is corrupt or does not begin with a WARC record.
    """
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail
        if not compressed:
            compressed = file.read(position, _CHUNK_BYTES)
            position += len(compressed)
        try:
            data = decompressor.decompress(compressed, _CHUNK_BYTES)
        except zlib.error:
            return None
        prefix = (prefix + data)[: len(_RECORD_START)]
        if not (compressed or data) or not _RECORD_START.startswith(prefix):
            return None
    return position - len(decompressor.unused_data) if prefix == _RECORD_START else None


class _Framing(NamedTuple):
    """A format's start marker, end-offset finder and valid bytes needed to confirm a boundary."""

    marker: bytes
    end_of: Callable[[_ChunkedReader, int], int | None]
    proof_bytes: int


_PLAIN_FRAMING = _Framing(_RECORD_START, _find_record_end, 2**23)
# Deflate passes at most 64 KiB of a payload through unchanged.
_GZIP_FRAMING = _Framing(_MEMBER_START, _find_member_end, 2**18)


def _find_split_boundary(file: _ChunkedReader, start: int, limit: int) -> int:
    """Return the first valid split boundary in [`start`, `limit`), or `limit` if there is none."""
    framing = (
        _GZIP_FRAMING
        if file.read(0, len(_MEMBER_START)) == _MEMBER_START
        else _PLAIN_FRAMING
    )
    visited: set[int] = set()
    for candidate in _find_marker_offsets(file, framing.marker, start, limit):
        position = candidate
        target = min(candidate + framing.proof_bytes, file.size)
        while position is not None and position < target and position not in visited:
            visited.add(position)
            position = framing.end_of(file, position)
        if position is not None and position >= target:
            return candidate
        visited.discard(candidate)
    return limit


def _find_marker_offsets(
    file: _ChunkedReader, marker: bytes, start: int, limit: int
) -> Iterator[int]:
    for offset in range(start, limit, _CHUNK_BYTES):
        chunk = file.read(offset, min(_CHUNK_BYTES, limit - offset) + len(marker) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), chunk)
        )
