"""Corpus-wide word counts and a top-k vocabulary small enough to fit in each task's memory."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit

from proxylake.llm.arrays import hash_tokens, slice_batches, tokenize_texts

# Together these limits keep a vocabulary under 50 MB. With typical word lengths it takes about 17 MB.
VOCABULARY_SIZE = 1 << 19
MAX_WORD_BYTES = 64


class Vocabulary(NamedTuple):
    """Words and their counts in descending order of frequency, with a hash index for lookups."""

    spellings: pa.Array
    counts: np.ndarray
    sorted_hashes: np.ndarray
    rank_of_hash: np.ndarray

    def ranks(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's rank, or -1 if not found. Hash lookups are verified by comparing the full word."""
        if not len(self.counts):
            return np.full(len(words), -1)
        # Search in sorted order for CPU cache locality.
        order = np.argsort(hashes)
        candidate_ranks = np.empty(len(hashes), np.int32)
        candidate_ranks[order] = self.rank_of_hash.take(
            np.searchsorted(self.sorted_hashes, hashes[order]), mode="clip"
        )
        is_match = pc.equal(self.spellings.take(candidate_ranks), words)
        return np.where(is_match.to_numpy(zero_copy_only=False), candidate_ranks, -1)


def count_words(docs: DataFrame, lower: bool = False) -> DataFrame:
    """Return the exact ``count`` of each ``word`` (UTF-8 bytes) in the corpus, optionally lowercasing ASCII letters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize_texts(
                pc.ascii_lower(batch["text"]) if lower else batch["text"]
            )
            counts = np.bincount(tokens.ids, minlength=len(tokens.spellings))
            yield pa.record_batch({"word": tokens.spellings, "count": counts}).filter(
                counts > 0
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_vocabulary(word_counts: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
    """Build a vocabulary of up to ``size`` of the most frequent words in a materialized ``count_words`` table.

    The frequency cutoff comes from a histogram of the counts, so no task has to sort the whole table.
    """
    short_words = word_counts.filter(length("word") <= MAX_WORD_BYTES)
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(size)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= size
    ]
    frequent_words = short_words.filter(
        col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    )
    top_words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = top_words["word"].combine_chunks().cast(pa.binary())
    hashes = hash_tokens(words)
    order = np.argsort(hashes).astype(np.int32)
    return Vocabulary(words, top_words["count"].to_numpy(), hashes[order], order)
