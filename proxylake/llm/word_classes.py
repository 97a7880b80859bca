"""Brown word classes computed with distributed exchange clustering.

The objective is the likelihood of a class bigram model (Brown et al., 1992; Martin, Liermann and Ney, 1998).
Each pass counts the classes before and after each token across the corpus. Each task then reassigns the
tokens in its shard to their best classes. Tasks cannot see each other's updates, so only half of the shards
are updated per pass (Uszkoreit and Brants, 2008), and the best assignment over all passes is returned.

The corpus has a ``units`` column holding each document's 16-bit token ids, terminated by ``END``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from proxylake.llm.arrays import unpack_binary_array

# The end-of-document token has id 0 and is the only member of class 0.
END = 0
NUM_SHARDS = 16
TASKS_PER_CORE = 4
# Sentinel shard key for the class bigram counts, which are returned to the driver instead of used for reassignment.
TOTALS_KEY = -1


def _entropy_term(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def compute_log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the training log likelihood."""
    return _entropy_term(bigrams).sum() - 2 * _entropy_term(bigrams.sum(axis=1)).sum()


def run_exchange_step(
    classes: np.ndarray, contexts: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Greedily reassign the given tokens, one at a time, to the class that maximizes the corpus likelihood.

    Each row of ``contexts`` holds a token's left class counts, right class counts and self-loop count.
    """
    new_classes, bigrams = classes.copy(), bigrams.astype(float)

    def entropy_delta(base: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _entropy_term(base + added) - _entropy_term(base)

    def update_bigrams(
        class_id: int, left: np.ndarray, right: np.ndarray, self_loops: float
    ) -> None:
        bigrams[:, class_id] += left
        bigrams[class_id, :] += right
        bigrams[class_id, class_id] += self_loops

    for token in np.flatnonzero(contexts.any(axis=1) & (classes != END)):
        (left, right), self_loops = contexts[token, :-1].astype(float).reshape(
            2, -1
        ), float(contexts[token, -1])
        left[classes[token]] -= self_loops
        right[classes[token]] -= self_loops
        update_bigrams(classes[token], -left, -right, -self_loops)
        # Context counts date from the start of the pass, so subtracting stale counts can make a cell negative.
        np.maximum(bigrams, 0, out=bigrams)
        diagonal = bigrams.diagonal()
        left_classes = np.flatnonzero(left)
        right_classes = np.flatnonzero(right)
        gain = (
            entropy_delta(bigrams[left_classes, :], left[left_classes, None]).sum(
                axis=0
            )
            + entropy_delta(bigrams[:, right_classes], right[right_classes]).sum(axis=1)
            + (
                entropy_delta(diagonal, left + right + self_loops)
                - entropy_delta(diagonal, left)
                - entropy_delta(diagonal, right)
            )
            - 2 * entropy_delta(bigrams.sum(axis=1) + left, right.sum() + self_loops)
        )
        gain[END] = -np.inf
        new_classes[token] = gain.argmax()
        update_bigrams(new_classes[token], left, right, self_loops)
    return new_classes


def _run_pass(
    corpus: DataFrame, classes: np.ndarray, n_classes: int, shards: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class bigram counts under ``classes``, and the new classes after reassigning the tokens in ``shards``."""
    row_width = 2 * n_classes + 1

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((len(classes), row_width), np.int64)
        for batch in batches:
            tokens = np.append(
                END, unpack_binary_array(batch["units"], np.uint16)
            ).astype(np.int32)
            row_offsets = tokens * row_width
            token_classes = classes[tokens]
            np.add.at(contexts.ravel(), row_offsets[1:] + token_classes[:-1], 1)
            np.add.at(
                contexts.ravel(), row_offsets[:-1] + token_classes[1:] + n_classes, 1
            )
            np.add.at(
                contexts.ravel(),
                row_offsets[1:][tokens[1:] == tokens[:-1]] + (row_width - 1),
                1,
            )
        bigrams = np.stack(
            [
                np.bincount(classes, right, n_classes)
                for right in contexts[:, n_classes:-1].T
            ],
            axis=1,
        )
        bigram_bytes = bigrams.astype(np.int64).tobytes()
        shard_payloads = [
            bigram_bytes + contexts[shard::NUM_SHARDS].tobytes() for shard in shards
        ]
        if bigrams.any():
            yield pa.record_batch(
                {
                    "share": [TOTALS_KEY, *shards],
                    "counts": [bigram_bytes, *shard_payloads],
                }
            )

    def update_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        result = sum(
            np.frombuffer(payload.as_buffer(), np.int64)
            for batch in batches
            for payload in batch["counts"]
        )
        if shard != TOTALS_KEY:
            bigrams, contexts = np.split(result, [n_classes**2])
            result = run_exchange_step(
                classes[shard::NUM_SHARDS],
                contexts.reshape(-1, row_width),
                bigrams.reshape(n_classes, -1),
            )
        yield pa.record_batch({"share": [shard], "counts": [result.tobytes()]})

    schema = "share bigint, counts binary"
    results = dict(
        corpus.mapInArrow(count_contexts, schema)
        .groupBy("share")
        .applyInArrow(update_shard, schema)
        .collect()
    )
    bigrams = np.frombuffer(results.pop(TOTALS_KEY, bytes(8 * n_classes**2)), np.int64)
    new_classes = classes.copy()
    for shard, result in results.items():
        new_classes[shard::NUM_SHARDS] = np.frombuffer(result, classes.dtype)
    return bigrams.reshape(n_classes, n_classes), new_classes


def cluster_units(
    corpus: DataFrame, n_tokens: int, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the tokens, returning each token's class and the class bigram counts under that assignment."""
    classes = (np.arange(n_tokens) % (n_classes - 1) + 1).astype(np.int32)
    classes[END] = END
    # Every task emits its own partial counts, so scale the partition count with cluster cores, not corpus size.
    corpus = corpus.coalesce(
        TASKS_PER_CORE * corpus.sparkSession.sparkContext.defaultParallelism
    )
    history = []
    for pass_index in range(n_passes + 1):
        shards = (
            range(pass_index % 2, NUM_SHARDS, 2) if pass_index < n_passes else range(0)
        )
        bigrams, new_classes = _run_pass(corpus, classes, n_classes, shards)
        history.append((classes, bigrams))
        classes = new_classes
    return max(history, key=lambda result: compute_log_likelihood(result[1]))
