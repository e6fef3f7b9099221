"""Read a single WARC record (ISO 28500) at a byte offset, either uncompressed or in its own gzip member."""

from __future__ import annotations

import io
import re
import zlib
from typing import NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"(?:([!#-'*+.0-9A-Z^-z|~-]+):|[ \t])([^\r\n]*)\r\n")
_CHUNK_BYTES = 1 << 14


class InvalidRecordError(Exception):
    """Raised when the bytes at an offset are not a single complete record."""


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, the content block, and the offset of the next record."""

    headers: dict[str, str]
    block: bytes
    successor: int


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: io.BufferedReader):
        self.file = file
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(_CHUNK_BYTES)
            data = self.inflater.decompress(compressed, len(buffer))
            if not compressed and not data and not self.inflater.eof:
                raise InvalidRecordError("the gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)


def read_record(
    file: io.BufferedReader, offset: int, gzipped: bool, with_block: bool = True
) -> Record:
    """Read the record at `offset`, or raise `InvalidRecordError`.

    If `with_block` is false, the block is skipped, so memory use doesn't depend on the declared Content-Length.
    """
    file.seek(offset)
    if not gzipped:
        return Record(*_parse_record(file, with_block), file.tell())
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, _CHUNK_BYTES)
    try:
        headers, block = _parse_record(stream, with_block)
        if stream.read(1):
            raise InvalidRecordError("the gzip member holds more than one record")
    except zlib.error as error:
        raise InvalidRecordError(f"the gzip member is damaged: {error}") from error
    return Record(headers, block, file.tell() - len(member.inflater.unused_data))


def _parse_record(
    stream: io.BufferedReader, with_block: bool
) -> tuple[dict[str, str], bytes]:
    if not _VERSION.fullmatch(stream.read(len(b"WARC/1.1\r\n"))):
        raise InvalidRecordError("no record starts here")
    headers, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        field = _FIELD.fullmatch(line)
        if not field or not (field[1] or name):
            raise InvalidRecordError("a header line is malformed")
        # Continuation lines extend the previous field; values of repeated fields are joined with commas.
        name = field[1].decode().lower() if field[1] else name
        value = field[2].strip().decode(errors="replace")
        headers[name] = (
            f"{headers[name]}{', ' if field[1] else ' '}{value}"
            if name in headers
            else value
        )
    if not re.fullmatch(r"[0-9]{1,12}", headers.get("content-length", "")):
        raise InvalidRecordError("the header has no valid Content-Length")

    remaining = int(headers["content-length"])
    chunks = []
    if stream.seekable() and not with_block:
        stream.seek(remaining, io.SEEK_CUR)
        remaining = 0
    while remaining and (chunk := stream.read(min(remaining, 1 << 20))):
        remaining -= len(chunk)
        if with_block:
            chunks.append(chunk)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("the block doesn't end where its header says")
    return headers, b"".join(chunks)
