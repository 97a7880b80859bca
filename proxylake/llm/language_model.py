"""Document scoring with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Tokens are ASCII-lowercased words plus one end token per document. Clustering operates on *units*: each
frequent word is its own unit, and every other word, seen or unseen, maps to a suffix unit by its last
three bytes. Emission probabilities use the exact count of every training word. Tasks hold only the most
frequent words' counts in memory, and the rest are joined from a table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from proxylake.llm import arrays
from proxylake.llm.columns import in_fold
from proxylake.llm.tables import (
    SHUFFLE_CLEANUP_SETTINGS,
    ScratchSpace,
    materialize,
    read_corpus,
)
from proxylake.llm.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    count_words,
    build_vocabulary,
)
from proxylake.llm.word_classes import END, cluster_units
from proxylake.session import defaulting

NUM_CLASSES = 64
NUM_PASSES = 8
# Unit id order: the end token, then suffix units, then words that occur at least MIN_WORD_COUNT times.
SUFFIX_BYTES = 3
NUM_SUFFIX_UNITS = 4095
FIRST_WORD_UNIT = 1 + NUM_SUFFIX_UNITS
MAX_UNITS = 1 << 14
MIN_WORD_COUNT = 30

# Pseudocount for the single unknown word in each suffix unit.
UNKNOWN_COUNT = 0.5
# Bigram pseudocount per class for smoothing transitions, distributed in proportion to class frequency.
TRANSITION_PRIOR = 500.0
# Additive smoothing constant for the unigram baseline.
BASELINE_PRIOR = 0.1

PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare_words array<binary>"


class Lexicon(NamedTuple):
    """A vocabulary of the most frequent words, where the top ``own_units`` words each have a dedicated unit."""

    vocabulary: Vocabulary
    own_units: int

    def read(
        self, texts: pa.Array
    ) -> tuple[arrays.TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, each distinct word's rank (-1 if absent), and unit ids including end tokens."""
        tokens = arrays.tokenize_texts(pc.ascii_lower(texts))
        ranks = self.vocabulary.ranks(
            tokens.spellings, arrays.hash_tokens(tokens.spellings)
        )
        suffixes = pc.binary_slice(
            tokens.spellings, -SUFFIX_BYTES, 2**31 - 1
        ).dictionary_encode()
        suffix_units = (
            1 + arrays.hash_tokens(suffixes.dictionary) % NUM_SUFFIX_UNITS
        ).astype(int)[suffixes.indices.to_numpy()]
        units = np.where(
            (ranks >= 0) & (ranks < self.own_units),
            FIRST_WORD_UNIT + ranks,
            suffix_units,
        )
        return (
            tokens,
            ranks,
            np.insert(
                units.astype(np.uint16)[tokens.ids], np.cumsum(tokens.counts), END
            ),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. Only the ``word_counts`` table grows with the corpus.

    ``steps[a, b]`` is log10(P(class b | class a) / count(class b)). A token's probability is that
    ratio multiplied by the token's count.
    """

    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    steps: np.ndarray


def _compute_transition_log_probs(
    classes: np.ndarray, bigram_counts: np.ndarray
) -> np.ndarray:
    unknown_counts = UNKNOWN_COUNT * np.bincount(
        classes[1:FIRST_WORD_UNIT], minlength=len(bigram_counts)
    )
    class_counts = bigram_counts.sum(axis=0) + unknown_counts
    class_counts[END] = max(class_counts[END], UNKNOWN_COUNT)
    smoothed = bigram_counts + TRANSITION_PRIOR * class_counts / class_counts.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log10(
        np.divide(
            transitions,
            class_counts,
            out=np.ones_like(transitions),
            where=class_counts > 0,
        )
    )


def train(
    docs: DataFrame,
    n_classes: int = NUM_CLASSES,
    passes: int = NUM_PASSES,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> ClassModel:
    """Fit word counts, classes and transition probabilities on the full ``text`` of every row.

    Null text is treated as empty, and rows are not deduplicated. With empty input, every word is unknown.
    """
    spark = docs.sparkSession
    word_counts = materialize(count_words(docs, lower=True))
    n_distinct_words = word_counts.count()
    vocabulary = build_vocabulary(word_counts, vocabulary_size)
    lexicon = Lexicon(
        vocabulary,
        min(
            int(np.sum(vocabulary.counts >= MIN_WORD_COUNT)),
            MAX_UNITS - FIRST_WORD_UNIT,
        ),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            tokens, _, units = lexicon.read(batch["text"])
            yield pa.record_batch(
                {"units": arrays.pack_binary_array(units, tokens.counts + 1)}
            )

    with ScratchSpace(spark, "word-classes") as scratch, defaulting(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        encoded_docs = scratch.materialize(
            docs.select("text").mapInArrow(encode, "units binary")
        )
        classes, bigram_counts = cluster_units(
            encoded_docs, FIRST_WORD_UNIT + lexicon.own_units, n_classes, passes
        )
    n_documents = int(bigram_counts[END].sum())
    n_distinct = n_distinct_words + (n_documents > 0)
    return ClassModel(
        word_counts,
        n_documents,
        int(bigram_counts.sum()),
        n_distinct,
        lexicon,
        classes,
        _compute_transition_log_probs(classes, bigram_counts),
    )


def _compute_partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores from the in-memory vocabulary, and list the ``rare_words`` whose counts need a join."""
    lexicon = model.lexicon
    classes = model.classes
    transition_scores = model.steps
    n_documents = model.n_documents

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_rank = np.append(lexicon.vocabulary.counts, 0)
        for batch in arrays.slice_batches(batches):
            tokens, ranks, units = lexicon.read(batch["text"])
            class_ids = np.append(END, classes[units])
            transition_sums = np.add.reduceat(
                transition_scores[class_ids[:-1], class_ids[1:]],
                arrays.offsets(tokens.counts + 1)[:-1],
            )
            doc_indices = np.repeat(np.arange(len(batch)), tokens.counts)
            log_counts = (
                np.log10(np.where(ranks >= 0, counts_by_rank[ranks] + prior, 1))
                for prior in (BASELINE_PRIOR, 0)
            )
            baseline_sums, emission_sums = (
                np.bincount(doc_indices, values[tokens.ids], len(batch))
                for values in log_counts
            )
            is_rare = (ranks < 0)[tokens.ids]
            n_rare = np.bincount(doc_indices[is_rare], minlength=len(batch))
            rare_words = tokens.spellings.take(tokens.ids[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts + 1,
                    "n_known": tokens.counts - n_rare + (n_documents > 0),
                    "base_score": baseline_sums
                    + np.log10(n_documents + BASELINE_PRIOR),
                    "score": transition_sums
                    + emission_sums
                    + np.log10(max(n_documents, UNKNOWN_COUNT)),
                    "rare_words": pa.ListArray.from_arrays(
                        arrays.offsets(n_rare).astype(np.int32), rare_words
                    ),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, PARTIAL_SCORES_SCHEMA
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under
    a smoothed unigram baseline with the same counts. Null or empty text is scored as a single end token.
    Rows are scored independently, including duplicate rows and those with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    partial_scores = materialize(
        _compute_partial_scores(docs, model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_counts = partial_scores.select(
        "row", explode("rare_words").alias("word")
    ).join(model.word_counts, "word", "left")
    rare_sums = rare_counts.groupBy("row").agg(
        struct(
            count("count").alias("n_known"),
            F.sum(log10(coalesce("count", lit(0)) + BASELINE_PRIOR)).alias(
                "base_score"
            ),
            F.sum(log10(coalesce("count", lit(UNKNOWN_COUNT)))).alias("score"),
        ).alias("rare")
    )

    def total(col_name: str) -> Column:
        return col(col_name) + coalesce(col("rare")[col_name], lit(0))

    baseline_log_normalizer = float(
        np.log10(model.n_tokens + BASELINE_PRIOR * (model.n_distinct + 1))
    )
    return partial_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        total("n_known").alias("n_known"),
        (total("base_score") - col("n_tokens") * baseline_log_normalizer).alias(
            "base_score"
        ),
        total("score").alias("score"),
        F.pow(lit(10.0), -total("score") / col("n_tokens")).alias("perplexity"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a tenth of the corpus ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, folds=10)
    model = train(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
