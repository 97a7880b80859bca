"""Tests for the class-based language model: exact counts, normalization, class recovery and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from proxylake.llm import language_model
from proxylake.llm.language_model import (
    NUM_SUFFIX_UNITS,
    UNKNOWN_COUNT,
    language_model_scores,
)
from proxylake.llm.word_classes import run_exchange_step, compute_log_likelihood
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    generate_text,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
    split_words,
)

PARTS_OF_SPEECH = (
    ("the", "a", "some"),
    ("cat", "dog", "owl", "fox"),
    ("runs", "sleeps", "hides"),
)


def tokenize(text):
    return [*split_words(lowercase_ascii(text)), None]


def reference_unigram_scores(training_texts, docs):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(freqs),
            len(freqs) - freqs.count(0),
            sum(math.log10((count + 0.1) / total) for count in freqs),
        )
        for doc_id, freqs in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in docs
        )
    ]


def sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


@pytest.fixture(scope="module")
def grammar(spark):
    return language_model.train(
        make_texts_df(spark, [(doc_id, sentences(doc_id, 8)) for doc_id in range(200)]),
        n_classes=6,
    )


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    training = {
        doc_id: text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    }
    scores = language_model_scores(spark, sample_dir).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores
    ]
    assert_same_rows(unigram_scores, reference_unigram_scores(training.values(), docs))
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize(text)) for text in training.values())
    }
    assert {row.doc_id for row in scores if not row.held_out} == training.keys()
    held_out = [row for row in scores if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.2
    )


def test_classes_separate_parts_of_speech_and_word_order_affects_perplexity(
    spark, grammar
):
    encodings = [
        grammar.lexicon.read(pa.array([" ".join(words)])) for words in PARTS_OF_SPEECH
    ]
    classes = [set(grammar.classes[units[:-1]]) for *_, units in encodings]
    assert sum(map(len, classes)) == len(set.union(*classes))
    fluent_text = sentences("new", 8)
    scores_df = language_model.score(
        make_texts_df(
            spark, [(1, fluent_text), (2, " ".join(reversed(fluent_text.split())))]
        ),
        grammar,
    )
    original_row, reversed_row = scores_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        original_row.perplexity < 8
        and reversed_row.perplexity > 3 * original_row.perplexity
    )


def test_next_token_probabilities_sum_to_one_for_each_class(grammar):
    counts = [
        grammar.n_documents,
        *[UNKNOWN_COUNT] * NUM_SUFFIX_UNITS,
        *grammar.lexicon.vocabulary.counts,
    ]
    assert (10 ** grammar.steps[:, grammar.classes] @ counts).tolist() == pytest.approx(
        [1] * 6
    )


def test_exchange_step_selects_maximum_likelihood_class():
    rng = np.random.default_rng(4)
    units = rng.choice(12, 3000, p=np.arange(1, 13) / 78)
    classes = np.append(0, np.arange(11) % 4 + 1)

    def count_bigrams(assignments):
        return np.bincount(
            assignments[units] * 5 + assignments[np.roll(units, -1)], minlength=25
        ).reshape(5, 5)

    for unit in range(1, 12):
        prev_units, next_units = (
            np.roll(units, shift)[units == unit] for shift in (1, -1)
        )
        context = np.append(
            [
                np.bincount(classes[side], minlength=5)
                for side in (prev_units, next_units)
            ],
            sum(next_units == unit),
        )
        log_likelihoods = [
            compute_log_likelihood(
                count_bigrams(np.where(np.arange(12) == unit, target, classes))
            )
            for target in range(1, 5)
        ]
        assert run_exchange_step(
            classes[[unit]], context[None], count_bigrams(classes)
        ).tolist() == [1 + np.argmax(log_likelihoods)]


@pytest.mark.parametrize(
    "training",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            "One ONE two äb",
            "one two",
            "one two",
            generate_text(1, 5000, 3000),
        ],
    ],
)
def test_scores_edge_case_rows_using_counts_beyond_vocabulary_limit(spark, training):
    model = language_model.train(
        make_texts_df(spark, [(None, text) for text in training]),
        passes=1,
        vocabulary_size=20,
    )
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "two unseen"),
        *[(9, generate_text(2, 50_000, 4000))] * 2,
        (9, "another"),
    ]
    scores = language_model.score(
        with_colliding_columns(make_texts_df(spark, docs)), model
    ).collect()
    assert_same_rows(
        [row[:4] for row in scores], reference_unigram_scores(training, docs)
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert language_model.score(make_texts_df(spark, []), model).isEmpty()
