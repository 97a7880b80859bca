"""Tests for word and term tokenization against the reference regular expressions."""

import re

from proxylake.llm.columns import words
from proxylake.llm.decontamination import _tokenize_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    make_texts_df,
    split_words,
)


def test_tokenizers_split_only_on_specified_delimiters(spark):
    characters = map(chr, [*range(256), 0x2003, 0x2028, 0x212A, 0x3000, 0x1F600])
    corpus = [
        *EDGE_CASE_TEXTS,
        *(f"{char}A{char}{char}b {char}" for char in characters),
    ]
    actual = (
        make_texts_df(spark, enumerate(corpus))
        .select(words("text"), _tokenize_text())
        .collect()
    )
    expected = [
        (
            split_words(text),
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)),
        )
        for text in corpus
    ]
    assert [tuple(row) for row in actual] == expected
