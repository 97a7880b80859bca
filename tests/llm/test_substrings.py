"""Tests for substring deduplication against a brute-force reference that stores every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from proxylake.llm import arrays
from proxylake.llm.packing import (
    MAX_CODES,
    find_first_equal_packed_windows,
    pack_words,
    unpack_words,
)
from proxylake.llm.substrings import (
    remove_repeated_spans,
    deduplicate_substrings,
    substring_dedup,
)
from proxylake.session import defaulting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_query_matches_sql,
    replace_words,
    generate_text,
    make_texts_df,
    with_colliding_columns,
    split_words,
)


def reference_substring_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id] = (
            len(words),
            sorted(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
    return results


def test_sample_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, substring_dedup, sample_dir)


@pytest.mark.parametrize(
    ("width", "rows_per_batch", "vocabulary_size", "bucket_bytes"),
    [(20, 10_000, 50, 10**6), (20, 3, 10**5, 10**6), (20, 5, 50, 300), (3, 40, 1, 0)],
)
def test_removed_spans_match_reference(
    spark, width, rows_per_batch, vocabulary_size, bucket_bytes
):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 3000)
    corpus = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, range(0, 3000, 21), 1),
        replace_words(long_text, range(5, 3000, 20), 2),
        "echo " * 300,
    ]
    corpus += [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, 7)}"
        for seed in range(60)
    ]
    corpus += [generate_text(seed, 150, vocabulary=2) for seed in range(12)]
    corpus += [
        passage.upper(),
        " ".join(passage.split()[:19]),
        "\n\t".join(passage.split()[:20]),
    ]
    random.Random(3).shuffle(corpus)
    rows = [((index * 37) % 101 - 50, text) for index, text in enumerate(corpus)]
    with defaulting(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        deduplicated_rows = remove_repeated_spans(
            make_texts_df(spark, rows), width, vocabulary_size, bucket_bytes
        ).collect()
    removed = {
        row.doc_id: [pos for start, end in row.removed for pos in range(start, end)]
        for row in deduplicated_rows
    }
    actual = {
        row.doc_id: (row.n_words, removed[row.doc_id], split_words(row.text))
        for row in deduplicated_rows
    }
    assert actual == reference_substring_dedup(rows, width)
    assert all(row.n_removed == len(removed[row.doc_id]) for row in deduplicated_rows)
    assert all(
        row.text == dict(rows)[row.doc_id]
        for row in deduplicated_rows
        if not row.n_removed
    )


def test_preserves_whitespace_and_identical_rows(spark):
    passage = generate_text("passage", 25)
    long_text = generate_text("long", 400_000)
    rows = [
        (1, passage),
        (2, f"Title\n\n{passage} the  end\n"),
        (3, passage),
        (4, None),
    ]
    rows += [(None, f"last {passage}\n"), (1, passage), (5, f"{long_text} {passage}")]
    deduplicated_rows = deduplicate_substrings(
        with_colliding_columns(make_texts_df(spark, rows))
    ).collect()
    expected = [
        (1, passage),
        (1, passage),
        (2, "Title\n\nthe  end\n"),
        (4, None),
        (5, long_text),
        (None, "last"),
    ]
    assert (
        sorted(
            ((row.doc_id, row.text) for row in deduplicated_rows),
            key=lambda row: str(row[0]),
        )
        == expected
    )
    assert_colliding_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_texts_df(spark, [])).isEmpty()


def test_packing_preserves_word_equality():
    words = arrays.tokenize_texts(
        pa.array(
            [f"{generate_text(0, 30_000, vocabulary=9000)} \x00 \x01 é \U0001f600"]
        )
    )
    ranks = np.random.default_rng(0).permutation(len(words.spellings))
    ranks = np.select(
        [ranks < 5000, ranks < 7000], [ranks, ranks * (MAX_CODES // 6500)], -1
    )
    packed = pack_words(words, ranks, np.array([0]), words.counts)
    assert np.array_equal(unpack_words(packed).dictionary_encode().indices, words.ids)


def test_window_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        arrays,
        "window_hashes",
        lambda hashes, starts, width: np.zeros(len(starts), np.uint64),
    )
    ids = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3], np.int32)
    assert arrays.find_first_occurrences(ids, np.arange(7), 3).tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        0,
    ]


def test_distinguishes_packed_windows_differing_only_in_long_word_suffix():
    tokens = unpack_words(pa.array([b"a longwordone a longwordtwo x a longwordone "]))
    assert find_first_equal_packed_windows(tokens, np.arange(6), 2).tolist() == [
        0,
        1,
        2,
        3,
        4,
        0,
    ]
