"""Executor-side NumPy helpers that operate on the tokens of many texts flattened into one array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process about this much text at a time to bound memory usage. Each row counts as at least ROW_OVERHEAD_BYTES.
SLICE_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 1 << 10

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX64_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary (``spellings``), flattened token ``ids`` and per-text token ``counts``."""

    spellings: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace. Null texts have no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.binary())
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    bounds = token_lists.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        np.diff(bounds - num_empty_before),
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` holding about ``SLICE_BYTES`` each. An individual text is never split."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), ROW_OVERHEAD_BYTES
    )
    slice_starts = find_run_starts(offsets(sizes)[:-1] // SLICE_BYTES)
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches holding about ``SLICE_BYTES`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive chunks of length ``counts``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any of ``columns`` changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def locate_windows(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and flattened start offset of each sliding window of ``width`` tokens within a text."""
    windows_per_text = np.maximum(counts - (width - 1), 0)
    return np.repeat(np.arange(len(counts)), windows_per_text), concat_ranges(
        offsets(counts)[:-1], windows_per_text
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in SPLITMIX64_ROUNDS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_tokens(spellings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings.to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of the ``width`` token hashes at each start, in time independent of ``width``."""
    powers, inverse_powers = (
        np.full(len(hashes), pow(GOLDEN_RATIO_64, exponent, 2**64), np.uint64).cumprod()
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all duplicated ``hashes``, possibly with a few false positives.

    Each index is packed into the low bits of its hash, because sorting values is much faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = np.sort((hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64))
    collisions = np.flatnonzero((keys[1:] ^ keys[:-1]) <= index_mask)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[keys[collisions] & index_mask] = is_candidate[
        keys[collisions + 1] & index_mask
    ] = True
    return np.flatnonzero(is_candidate)


def find_first_occurrences_among(
    ids: np.ndarray, starts: np.ndarray, width: int, candidates: np.ndarray
) -> np.ndarray:
    """Like ``find_first_occurrences``, but compare only ``candidates`` by content. All other windows must be unique."""
    first_occurrences = np.arange(len(starts))
    if len(candidates):
        windows = np.lib.stride_tricks.sliding_window_view(ids, width)[
            starts[candidates]
        ]
        window_keys = windows.view(f"V{ids.itemsize * width}").ravel()
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        first_occurrences[candidates] = candidates[first_indices[inverse]]
    return first_occurrences


def find_first_occurrences(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """For each window of ``ids``, return the index of the first window with exactly the same ids.

    Sorting by hash filters out windows that are definitely unique. The rest are sorted and compared by content.
    """
    return find_first_occurrences_among(
        ids,
        starts,
        width,
        find_duplicate_candidates(window_hashes(mix64(ids), starts, width)),
    )


def pack_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive chunks of ``values``, with lengths ``counts``, into one Arrow binary value each."""
    byte_offsets = (offsets(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary_array(binaries: pa.Array, dtype: type) -> np.ndarray:
    """Unpack the output of ``pack_binary_array`` into a flat NumPy array."""
    return np.frombuffer(b"".join(binaries.to_numpy(zero_copy_only=False)), dtype)
