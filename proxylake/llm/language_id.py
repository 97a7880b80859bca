"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover its scripts, spellings and genres. A text is assigned to the centroid with
the highest cosine similarity, unless that similarity is well below those of the language's training examples.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    when,
    xxhash64,
)

from proxylake.llm.arrays import GOLDEN_RATIO_64
from proxylake.llm.columns import in_fold
from proxylake.llm.tables import read_corpus, unnest_row, nest_row

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16
CENTROIDS_PER_LANGUAGE = 4
KMEANS_ITERATIONS = 5
# Maximum sample size per language for fitting centroids. Document frequencies use all training texts.
EXAMPLES_PER_LANGUAGE = 1000
# Each language adds 1 MB to the model, which every task holds in memory.
MAX_LANGUAGES = 256
# Rejection threshold, as a fraction of the 5th percentile cosine similarity of the language's training examples.
REJECTION_SHARE = 0.4

ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
PREDICTION_TYPE = pa.struct(
    {"nearest": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class SparseVector(NamedTuple):
    """A sparse vector with non-zero ``weights`` at the feature indices in ``places``."""

    places: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.weights @ centroids.take(self.places, axis=0)


class CentroidModel(NamedTuple):
    """A trained model. Each ``centroids`` column has a label in ``languages`` and a rejection threshold in ``floors``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: list[float]


def _extract_letters(text: str | None) -> str:
    """Return the letter runs of ``text``, separated and padded by single spaces. The slow regex is only a fallback."""
    tokens = (text or "").encode().translate(ASCII_LETTERS_ONLY).split()
    cleaned = b" ".join(tokens).decode()
    if not cleaned.replace(" ", "").isalpha():
        cleaned = (
            NON_LETTER_PATTERN.sub(" ", cleaned).strip()
            if any(map(str.isalpha, cleaned))
            else ""
        )
    return cleaned and f" {cleaned} "


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and counts of each text's character n-grams of length 2 to ``MAX_NGRAM_LENGTH``."""
    for text in pc.utf8_lower(texts):
        code_points = np.frombuffer(
            _extract_letters(text.as_py()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        hashes = code_points * np.uint64(GOLDEN_RATIO_64)
        ngram_indices = []
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint64(GOLDEN_RATIO_64)
            ngram_indices.append((hashes >> np.uint64(48)).astype(np.int32))
        yield np.unique(np.concatenate(ngram_indices), return_counts=True)


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for indices, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[indices]
        yield SparseVector(indices, weights / (np.linalg.norm(weights) or 1))


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for indices, _ in _count_ngrams(batch["text"]):
                doc_counts[indices] += 1
        yield pa.record_batch(
            {"place": np.arange(NUM_FEATURES), "holders": doc_counts}
        ).filter(doc_counts > 0)

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "place bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("place").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["place"].to_numpy(), totals["holders"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _spherical_kmeans(
    vectors: list[SparseVector], n_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to ``n_centroids`` centroids, initialised from the first vectors.

    Return the centroids as unit-norm columns, and each vector's cosine similarity to its nearest centroid.
    """
    assignments = np.arange(min(n_centroids, len(vectors)))
    for _ in range(KMEANS_ITERATIONS):
        cluster_sums = np.zeros((n_centroids, NUM_FEATURES), np.float32)
        for vector, cluster in zip(vectors, assignments, strict=False):
            cluster_sums[cluster, vector.places] += vector.weights
        non_empty_sums = cluster_sums[cluster_sums.any(axis=1)]
        centroids = np.ascontiguousarray(
            non_empty_sums.T / np.linalg.norm(non_empty_sums, axis=1)
        )
        cosines = np.stack([vector.cosines(centroids) for vector in vectors])
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


def _sample_training_examples(
    labelled: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language by lowest hash, shuffling only about twice that many."""
    sample_rates = [
        2.0 * max(limit, 16) / max(count, 1) for count in distinct_counts.values()
    ]
    sample_rate = map_from_arrays(lit(list(distinct_counts)), lit(sample_rates))[
        col("lang")
    ]
    sampled = (
        labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .filter(col("draw") <= sample_rate)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("place", rank).filter(col("place") <= limit)


def train(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    n_centroids: int = CENTROIDS_PER_LANGUAGE,
) -> CentroidModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters."""
    labelled = docs.select(make_valid_utf8("text").alias("text"), "lang")
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("text")
    )
    lang_stats = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labelled, sum(n_rows for _, n_rows, _ in lang_stats))
    if not lang_stats:
        return CentroidModel(idf, np.zeros((NUM_FEATURES, 0), np.float32), [], [])

    def fit_centroids(examples: pa.Table) -> pa.Table:
        centroids, cosines = _spherical_kmeans(
            list(_compute_tfidf_vectors(examples.sort_by("place")["text"], idf)),
            n_centroids,
        )
        lang_fields = {
            "lang": examples["lang"][0].as_py(),
            "floor": REJECTION_SHARE * float(np.quantile(cosines, 0.05)),
        }
        return pa.Table.from_pylist(
            [
                {**lang_fields, "centroid": centroid.tobytes()}
                for centroid in centroids.T
            ]
        )

    sampled = _sample_training_examples(
        labelled,
        {lang: n_distinct for lang, _, n_distinct in lang_stats},
        examples_per_language,
    )
    centroid_rows = sorted(
        sampled.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, floor double, centroid binary")
        .collect()
    )
    centroid_matrix = np.stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows], axis=1
    )
    return CentroidModel(
        idf,
        centroid_matrix,
        [row.lang for row in centroid_rows],
        [row.floor for row in centroid_rows],
    )


def identify_language(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Classify each full ``text``, adding ``nearest``, ``score`` (cosine similarity), ``rejected`` and ``language``.

    ``language`` is the ``nearest`` language, or ``und`` if the score is below the rejection threshold. Both
    are ``und``, with a score of 0, if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order. All rows are preserved, including duplicates, and
    the four output columns overwrite existing columns of the same names.
    """

    def predict_one(vector: SparseVector) -> tuple:
        if not (len(vector.places) and model.languages):
            return UNDETERMINED, 0.0, True
        cosines = vector.cosines(model.centroids)
        best = cosines.argmax()
        return (
            model.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < model.floors[best]),
        )

    @arrow_udf("nearest string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                predict_one(vector)
                for vector in _compute_tfidf_vectors(texts, model.idf)
            ],
            PREDICTION_TYPE,
        )

    predictions = nest_row(docs, predict(make_valid_utf8("text")).alias("found"))
    prediction_cols = {
        field.name: col("found")[field.name] for field in PREDICTION_TYPE
    }
    language = when(prediction_cols["rejected"], UNDETERMINED).otherwise(
        prediction_cols["nearest"]
    )
    return unnest_row(predictions, **prediction_cols, language=language)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nearest language of every document, with a third of the corpus ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions = identify_language(
        docs.select("doc_id", "text"), train(docs.filter(~held_out))
    )
    lang_pred = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "rejected"
    )
