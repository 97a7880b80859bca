"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Shingles are hashed into buckets. Each bucket's register stores its minimum hash as a compact
floating-point number: the leading zero count and the mantissa bits after the first set bit. At one
byte per register, an LSH band of eight registers fits in a single 64-bit word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from proxylake.llm import arrays

BUCKET_BITS = 9
NUM_REGISTERS = 1 << BUCKET_BITS
VALUE_BITS = 32
MANTISSA_BITS = 4
MAX_LEADING_ZEROS = 15
# The false negative rate (no matching band) is 8e-6 at a Jaccard similarity of 0.8, and 2e-9 at 0.85.
REGISTERS_PER_BAND = 8
NUM_BANDS = NUM_REGISTERS // REGISTERS_PER_BAND

EMPTY_BUCKET = np.uint64(2**64 - 1)


class ShingleSets(NamedTuple):
    """Distinct shingles per text. ``ids`` are exact but batch-local; ``hashes`` are comparable across batches."""

    owners: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ASCII-lowercased ``width``-word shingles. Shorter texts are padded to one shingle."""
    tokens = arrays.tokenize_texts(pc.ascii_lower(texts))
    pad_counts = np.where(tokens.counts > 0, np.maximum(width - tokens.counts, 0), 0)
    padded_ids = np.insert(
        tokens.ids, np.repeat(np.cumsum(tokens.counts), pad_counts), -1
    )
    doc_indices, starts = arrays.locate_windows(tokens.counts + pad_counts, width)
    packed_pairs = np.sort(
        (doc_indices << 32) | arrays.find_first_occurrences(padded_ids, starts, width)
    )
    doc_indices, shingle_ids = np.divmod(
        packed_pairs[arrays.find_run_starts(packed_pairs)], 1 << 32
    )
    token_hashes = np.append(arrays.hash_tokens(tokens.spellings), np.uint64(0))[
        padded_ids
    ]
    hashes = arrays.window_hashes(token_hashes, starts[shingle_ids], width)
    return ShingleSets(
        doc_indices, shingle_ids, hashes, np.bincount(doc_indices, minlength=len(texts))
    )


def _compute_bucket_minima(shingle_sets: ShingleSets) -> np.ndarray:
    """Return the minimum hash value in each bucket of each set.

    Small sets leave buckets empty, so their shingles are rehashed to fill those buckets, doubling the number
    of hash functions each round (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    """
    minima = np.full((len(shingle_sets.sizes), NUM_REGISTERS), EMPTY_BUCKET)
    doc_indices = shingle_sets.owners
    hashes = shingle_sets.hashes
    round_index = 0
    while len(doc_indices):
        rehashed = hashes[:, None] * (
            arrays.mix64(np.arange(1 << round_index, 2 << round_index)) | np.uint64(1)
        )
        rehashed ^= rehashed >> np.uint64(VALUE_BITS)
        rehashed *= np.uint64(arrays.GOLDEN_RATIO_64)
        buckets = (rehashed >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        ) + doc_indices[:, None] * NUM_REGISTERS
        rehashed &= np.uint64(2**VALUE_BITS - 1)
        rehashed |= np.uint64(round_index << VALUE_BITS)
        np.minimum.at(minima.ravel(), buckets.ravel(), rehashed.ravel())
        has_empty_bucket = (minima.max(axis=1) == EMPTY_BUCKET)[doc_indices]
        doc_indices = doc_indices[has_empty_bucket]
        hashes = hashes[has_empty_bucket]
        round_index = round_index + 1
    return minima.astype(np.uint32)


def _count_dropped_bits(leading_zeros: np.ndarray) -> np.ndarray:
    """Count the bits truncated after the mantissa. At ``MAX_LEADING_ZEROS`` there is no leading one to skip."""
    return VALUE_BITS - MANTISSA_BITS - np.minimum(leading_zeros + 1, MAX_LEADING_ZEROS)


def build_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Return one sketch per set, as a row of ``NUM_REGISTERS`` bytes."""
    minima = _compute_bucket_minima(shingle_sets)
    leading_zeros = np.minimum(VALUE_BITS - np.frexp(minima)[1], MAX_LEADING_ZEROS)
    mantissas = (minima >> _count_dropped_bits(leading_zeros)) & (2**MANTISSA_BITS - 1)
    return ((leading_zeros << MANTISSA_BITS) | mantissas).astype(np.uint8)


def compute_register_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution over the 256 register values for each set size."""
    leading_zeros, mantissas = np.divmod(np.arange(256), 2**MANTISSA_BITS)
    bin_width = 2.0 ** (_count_dropped_bits(leading_zeros) - VALUE_BITS)
    lower_bound = (
        mantissas + np.where(leading_zeros < MAX_LEADING_ZEROS, 2**MANTISSA_BITS, 0)
    ) * bin_width
    shingles_per_bucket = np.maximum(set_sizes / NUM_REGISTERS, 1)[:, None]
    return (1 - lower_bound) ** shingles_per_bucket - (
        1 - lower_bound - bin_width
    ) ** shingles_per_bucket


def estimate_jaccard(
    registers: np.ndarray,
    register_probs: np.ndarray,
    query: int,
    candidates: np.ndarray,
) -> np.ndarray:
    """Estimate each candidate's Jaccard similarity to ``query``, correcting for random register collisions."""
    match_rate = (
        np.count_nonzero(registers[candidates] == registers[query], axis=1)
        / NUM_REGISTERS
    )
    collision_rate = register_probs[candidates] @ register_probs[query]
    return (match_rate - collision_rate) / (1 - collision_rate)
