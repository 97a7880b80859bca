"""Lossless word encoding that roughly halves the size and maps equal words to equal bytes.

This is a dense code with stopper (terminator) and continuer (continuation) bytes (Brisaboa et al.,
"(S,C)-Dense Coding", 2003). A frequent word is encoded as up to two continuation bytes and a terminator.
Any other is stored as a literal followed by a space. Packed words can therefore be split and compared
without the vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from proxylake.llm import arrays

SPACE = 0x20
# Bytes that never occur in a word: ASCII whitespace other than space, and bytes that are invalid in UTF-8.
TERMINATOR_BYTES = np.array(
    [*range(0x09, 0x0E), 0xC0, 0xC1, *range(0xF5, 0x100)], np.uint8
)
IS_WORD_END = np.isin(np.arange(256), [SPACE, *TERMINATOR_BYTES])
CONTINUATION_BYTES = np.flatnonzero(~IS_WORD_END).astype(np.uint8)
MAX_CODES = len(TERMINATOR_BYTES) * len(CONTINUATION_BYTES) ** 2


def _encode_ranks(ranks: np.ndarray) -> pa.Array:
    """Encode each rank as up to three mixed-radix digits, omitting leading zeros."""
    quotient, low = np.divmod(ranks, len(TERMINATOR_BYTES))
    high, middle = np.divmod(quotient, len(CONTINUATION_BYTES))
    digits = np.stack(
        [CONTINUATION_BYTES[high], CONTINUATION_BYTES[middle], TERMINATOR_BYTES[low]],
        axis=1,
    )
    digit_mask = np.stack([high > 0, quotient > 0, np.ones(len(ranks), bool)], axis=1)
    return arrays.pack_binary_array(digits[digit_mask], digit_mask.sum(axis=1))


def pack_words(
    words: arrays.TokenizedTexts,
    ranks: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Pack each range of ``words`` into one string. ``ranks`` holds each distinct word's frequency rank, or -1."""
    has_code = (ranks >= 0) & (ranks < MAX_CODES)
    literals = pc.binary_join_element_wise(words.spellings, b"", bytes([SPACE]))
    tokens = pc.if_else(has_code, _encode_ranks(np.where(has_code, ranks, 0)), literals)
    return join_words(
        tokens.take(words.ids[arrays.concat_ranges(starts, lengths)]), lengths
    )


def join_words(tokens: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate consecutive runs of packed words into one string per entry of ``lengths``."""
    return pc.binary_join(
        pa.ListArray.from_arrays(arrays.offsets(lengths).astype(np.int32), tokens), b""
    )


def unpack_words(packed: pa.Array) -> pa.Array:
    """Split packed strings into a flat array of words, without decoding them."""
    data = arrays.unpack_binary_array(packed, np.uint8)
    return arrays.pack_binary_array(
        data, np.diff(np.flatnonzero(IS_WORD_END[data]), prepend=-1)
    )


def _compute_prefix_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash the length and first eight bytes of each word returned by ``unpack_words``."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1)
    uint64_at_offset = np.ndarray(
        data.size, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    lengths = np.diff(offsets).astype(np.uint64)
    return arrays.mix64(
        (uint64_at_offset[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8))) + lengths
    )


def find_first_equal_packed_windows(
    tokens: pa.Array, starts: np.ndarray, width: int
) -> np.ndarray:
    """For each window over the output of ``unpack_words``, return the index of the first identical window.

    Prefix hashes prove most windows unique, so only the words of the remaining candidates are dictionary-encoded.
    """
    candidates = arrays.find_duplicate_candidates(
        arrays.window_hashes(_compute_prefix_hashes(tokens), starts, width)
    )
    start_counts = np.bincount(starts[candidates], minlength=len(tokens) + 1)
    covered_indices = np.flatnonzero(
        np.cumsum(start_counts - np.roll(start_counts, width))
    )
    token_ids = np.zeros(len(tokens), np.int32)
    token_ids[covered_indices] = (
        tokens.take(covered_indices).dictionary_encode().indices.to_numpy()
    )
    return arrays.find_first_occurrences_among(token_ids, starts, width, candidates)
