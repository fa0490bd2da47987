"""Serialize and parse WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header prefix. Its `sl` extra field holds the compressed and uncompressed sizes, so readers can skip the member.
_SKIPPABLE_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_UINT32_PAIR_FORMAT = "<II"
_CHUNK_BYTES = 1 << 14


def format_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Headers set to None are omitted, and control characters in values are percent-encoded."""
    lines = [
        f"{name}: {re.sub(r'[\x00-\x1f]', lambda match: quote(match[0]), str(value))}"
        for name, value in headers.items()
        if value is not None
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return record
    body = zlib.compress(record, 1, -zlib.MAX_WBITS) + struct.pack(
        _UINT32_PAIR_FORMAT, zlib.crc32(record), len(record)
    )
    member_bytes = (
        len(_SKIPPABLE_HEADER) + struct.calcsize(_UINT32_PAIR_FORMAT) + len(body)
    )
    return (
        _SKIPPABLE_HEADER
        + struct.pack(_UINT32_PAIR_FORMAT, member_bytes, len(record))
        + body
    )


class Record:
    """A WARC record with parsed `headers`, keyed by lowercase name. The content block is read lazily."""

    def __init__(self, stream: BinaryIO, offset: int) -> None:
        self.offset = offset
        self.headers = {}
        self._stream = stream
        name = ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                self.headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                self.headers[name] = value.strip()
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no valid Content-Length")
        self._unread = int(self.headers["content-length"])

    def read_block(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP header with its trailing blank line (None for a non-HTTP block) and the payload."""
        block = self._stream.read(self._unread)
        if len(block) < self._unread:
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._unread = 0
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        separator = re.search(rb"\r?\n\r?\n|\Z", block)
        return block[: separator.end()], block[separator.end() :]

    def skip_block(self) -> None:
        """Advance the stream past the unread remainder of the block."""
        if self._stream.seekable():
            self._stream.seek(self._unread, io.SEEK_CUR)
            return
        while self._unread and (
            chunk := self._stream.read(min(self._unread, _CHUNK_BYTES))
        ):
            self._unread -= len(chunk)


def scan_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records that begin in the byte range [`start`, `end`).

    `start` must be a record boundary. Each record is valid only until the iterator advances.
    """
    file.seek(start)
    while (offset := file.tell()) < end:
        head = file.read(len(_SKIPPABLE_HEADER) + struct.calcsize(_UINT32_PAIR_FORMAT))
        file.seek(offset)
        if head.startswith(_SKIPPABLE_HEADER):
            if record := _next_record(
                io.BufferedReader(_GzipMemberReader(file)), offset
            ):
                yield record
            file.seek(
                offset
                + max(
                    len(head),
                    struct.unpack_from(
                        _UINT32_PAIR_FORMAT, head, len(_SKIPPABLE_HEADER)
                    )[0],
                )
            )
        elif head.startswith(_GZIP_MAGIC):
            member = io.BufferedReader(_GzipMemberReader(file))
            while record := _next_record(member, offset):
                yield record
                record.skip_block()
        elif whitespace_bytes := len(head) - len(head.lstrip()):
            file.seek(offset + whitespace_bytes)
        elif record := _next_record(file, offset):
            yield record
            record.skip_block()
        else:
            break
    if file.tell() != end:
        raise ValueError(f"the last record before byte {end} is cut off")


def _next_record(stream: BinaryIO, offset: int) -> Record | None:
    while line := stream.readline(_CHUNK_BYTES):
        if line.startswith(b"WARC/"):
            return Record(stream, offset)
        if line.strip():
            raise ValueError(f"no WARC record starts at byte {offset}")
    return None


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member and, once it is exhausted, positions the file at the next member."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        # Keep the first read to about the size of a record header, in case the caller needs nothing else.
        self._appetite = 512

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                self._appetite
            )
            if not compressed:
                raise ValueError("a gzip member is cut off")
            decompressed, self._appetite = (
                self._inflater.decompress(compressed, len(buffer)),
                _CHUNK_BYTES,
            )
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
