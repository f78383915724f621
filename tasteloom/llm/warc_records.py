"""Locate and parse WARC records in a byte range of an archive, either uncompressed or gzipped per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from tasteloom.llm.workers import resolve_file_system

READ_AHEAD_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_CHUNK_BYTES = 1 << 14

HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
PARTIAL_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)*+[^\r\n]*+\r?\Z"
)
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class Split:
    """A buffered byte range ``[start, end)`` of an archive. Reads past ``end`` to complete its last record."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file = file
        self.size = file.size()
        self.start = start
        self.end = min(end, file.size())
        self.held = file.read_at(
            min(self.end + READ_AHEAD_BYTES, self.size) - start, start
        )

    def candidates(self) -> list[tuple[int, int]]:
        """Return sorted ``(offset, successor offset)`` pairs for every position that looks like a record start."""
        matches = []
        for magic in (PLAIN_MAGIC, GZIP_MAGIC):
            pos = -1
            while (
                pos := self.held.find(
                    magic, pos + 1, self.end - self.start + len(magic) - 1
                )
            ) >= 0:
                if (
                    successor := self._plain_end(self.start + pos)
                    or self._inflate(self.start + pos)[1]
                ):
                    matches.append((self.start + pos, successor))
        return sorted(matches)

    def record_at(self, offset: int) -> tuple[bytes, int | None]:
        """Return the uncompressed record and its successor's offset, which is None if there is no valid record."""
        if successor := self._plain_end(offset):
            return self._read(offset, successor), successor
        return self._inflate(offset)

    def _plain_end(self, offset: int) -> int | None:
        while (
            PARTIAL_HEADER_PATTERN.match(self.held, offset - self.start)
            and self.start + len(self.held) < self.size
        ):
            self.held = self.file.read_at(
                min(2 * len(self.held), self.size - self.start), self.start
            )
        if (end := _find_record_end(self.held, offset - self.start)) and (
            end := self.start + end
        ) <= self.size:
            return end if self._read(end - len(BLANK_LINE), end) == BLANK_LINE else None
        return None

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        try:
            while not inflater.eof and (
                compressed := self._read(
                    offset, min(offset + GZIP_CHUNK_BYTES, self.size)
                )
            ):
                chunks.append(inflater.decompress(compressed))
                offset += len(compressed)
        except zlib.error:
            return b"", None
        record = b"".join(chunks)
        return record, (
            offset - len(inflater.unused_data)
            if inflater.eof and _find_record_end(record) == len(record)
            else None
        )

    def _read(self, start: int, end: int) -> bytes:
        if end <= self.start + len(self.held):
            return self.held[start - self.start : end - self.start]
        return self.file.read_at(end - start, start)


@contextmanager
def open_split(uri: str, number: int, split_bytes: int) -> Iterator[Split]:
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        yield Split(file, number * split_bytes, (number + 1) * split_bytes)


def _find_record_end(content: bytes, start: int = 0) -> int | None:
    if (header := HEADER_PATTERN.match(content, start)) and (
        length := CONTENT_LENGTH_PATTERN.search(header[1])
    ):
        return header.end() + int(length[1]) + len(BLANK_LINE)
    return None


def parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Return the WARC fields keyed by lowercase name, the HTTP header (None for non-HTTP blocks) and the payload."""
    header = HEADER_PATTERN.match(record)
    lines = (
        line.partition(":")
        for line in LINE_FOLD_PATTERN.sub(
            " ", header[1].decode(errors="replace")
        ).split("\r\n")[:-1]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    block = record[header.end() : -len(BLANK_LINE)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return fields, http_header.decode("latin-1"), payload
