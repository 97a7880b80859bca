"""Encode and decode a single WARC record (ISO 28500), either uncompressed or as its own gzip member."""

import io
import zlib
from collections.abc import Mapping
from typing import BinaryIO

WARC_VERSION = b"WARC/1.1"
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
MAX_HEADER_BYTES = 1 << 24
GZIP_WBITS = 31
GZIP_LEVEL = 4
READ_BYTES = 1 << 13
SKIP_BYTES = 1 << 20


def encode(headers: Mapping[str, object], block: bytes, compressed: bool) -> bytes:
    """Serialize a complete record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = LINE_END.join([WARC_VERSION, *lines]) + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) if compressed else record


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress the gzip member at the stream's position. At EOF, the stream is left just past the member."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = b""
        while not (chunk or self._inflater.eof):
            data = self._inflater.unconsumed_tail or self._stream.read(READ_BYTES)
            chunk = self._inflater.decompress(data, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (data or chunk):
                raise ValueError("the gzip member is cut short")
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the header fields into a dict keyed by lowercase name."""
    version = stream.read(len(WARC_VERSION + LINE_END))
    if not (version.startswith(PLAIN_MAGIC) and version.endswith(LINE_END)):
        raise ValueError("there is no version line")
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != LINE_END:
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name is not None and text[:1] in (" ", "\t"):
            headers[name] += f" {text.strip()}"
            continue
        raw_name, colon, value = text.partition(":")
        if not colon:
            raise ValueError("a header line has no name")
        name = raw_name.strip().lower()
        headers[name] = value.strip()
    return headers


def _skip_bytes(stream: BinaryIO, length: int, file_size: int) -> None:
    """Skip ``length`` bytes without retaining them, stopping early at the end of the gzip member or file."""
    if stream.seekable():
        stream.seek(min(stream.tell() + length, file_size))
        return
    while chunk := stream.read(min(length, SKIP_BYTES)):
        length -= len(chunk)


def _read_uncompressed_record(
    stream: BinaryIO, file_size: int, with_block: bool
) -> tuple[dict[str, str], bytes]:
    headers, block = _read_headers(stream), b""
    length = int(headers.get("content-length", ""))
    if length < 0:
        raise ValueError("the block has a negative length")
    if with_block:
        block = stream.read(length)
    else:
        _skip_bytes(stream, length, file_size)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError("the block does not end where its length says")
    return headers, block


def decode(
    stream: BinaryIO, file_size: int, compressed: bool, with_block: bool = True
) -> tuple[dict[str, str], bytes]:
    """Return the headers and block of the record at the current position, advancing ``stream`` to the next record.

    Raises ``ValueError`` if no complete record starts there. Use ``with_block=False`` to probe an unverified
    offset: memory use then stays low regardless of the record's declared length or decompressed size.
    """
    if not compressed:
        return _read_uncompressed_record(stream, file_size, with_block)
    member = io.BufferedReader(_GzipMemberReader(stream), READ_BYTES)
    try:
        record = _read_uncompressed_record(member, file_size, with_block)
        if member.read(1):
            raise ValueError("the gzip member holds more than one record")
    except zlib.error as error:
        raise ValueError("there is no gzip member") from error
    return record
