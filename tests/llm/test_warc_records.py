"""Tests for decoding individual WARC records, including malicious ones. Oversized and corrupt records are synthetic."""

import io
import random
import tracemalloc

import pytest

from proxylake.llm.warc_records import READ_BYTES, decode, encode

HEADERS = {"WARC-Type": "resource"}


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("with_block", [False, True])
def test_decode_advances_stream_to_next_record(compressed, with_block):
    lengths = [0, 1, *range(READ_BYTES - 100, READ_BYTES + 2), 5 * READ_BYTES]
    blocks = [
        block
        for length in lengths
        for block in (bytes(length), random.Random(length).randbytes(length))
    ]
    data = b"".join(encode(HEADERS, block, compressed) for block in blocks)
    stream = io.BytesIO(data)
    for block in blocks:
        assert decode(stream, len(data), compressed, with_block)[1] == (
            block if with_block else b""
        )
    assert stream.tell() == len(data)


@pytest.mark.parametrize("compressed", [False, True])
def test_rejects_record_truncated_at_any_offset(compressed):
    record = encode(HEADERS, b"some words", compressed)
    for size in range(len(record)):
        with pytest.raises(ValueError):
            decode(io.BytesIO(record[:size]), size, compressed, with_block=False)


@pytest.mark.parametrize("length", [-4, 10**30])
def test_rejects_invalid_content_length(length):
    record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n\r\n\r\n" % length
    with pytest.raises(ValueError):
        decode(io.BytesIO(record), len(record), compressed=False, with_block=False)


def test_decode_without_block_does_not_buffer_decompressed_payload():
    gzip_bomb = encode(HEADERS, bytes(64 << 20), compressed=True)
    tracemalloc.start()
    try:
        decode(io.BytesIO(gzip_bomb), len(gzip_bomb), compressed=True, with_block=False)
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
