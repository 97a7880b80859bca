"""Tests for language identification: held-out accuracy, multiple centroids per language, and rejection."""

import random
import zlib

import pytest

from proxylake.llm.language_id import identify_language, language_predictions, train
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    read_table_rows,
    table,
    make_texts_df,
    with_colliding_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The second is written in two scripts.
SYLLABLES = (
    ("kl", "ka ki ku ko la li"),
    ("two", "ster ung eit sch en"),
    ("two", "до ра ми со ля"),
)


def generate_language_text(syllables, seed, length=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(syllables, seed), lang)
        for lang, syllables in SYLLABLES
        for seed in range(80)
    ]
    rows += [("zzz qqq zzq", "copied")] * 500 + [
        (None, "kl"),
        ("12 !?", "digits"),
        ("unlabelled", None),
    ]
    return train(
        with_colliding_columns(table(spark, LABELLED_SCHEMA, rows)),
        examples_per_language=30,
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_recognises_each_script_and_rejects_unknown_languages(spark, model):
    expected = {
        generate_language_text(syllables, "new").upper(): lang
        for lang, syllables in SYLLABLES
    }
    expected |= {
        "zzz qqq": "copied",
        "καλημέρα κόσμε": "und",
        "ka " + generate_language_text(SYLLABLES[1][1], 0, 100_000): "two",
    }
    predictions = identify_language(
        with_colliding_columns(
            make_texts_df(spark, [(None, text) for text in expected] * 2)
        ),
        model,
    ).collect()
    assert [row.language for row in predictions] == list(expected.values()) * 2
    assert (
        {row.nearest for row in predictions}
        <= set(model.languages)
        == {"copied", "kl", "two"}
    )
    assert_colliding_columns_preserved(predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    no_letters_df = make_texts_df(
        spark, enumerate([None, "", " \n", "12 !?", "\U0001f600 ½ ² —"])
    )
    assert set(
        identify_language(no_letters_df, model)
        .select("nearest", "language", "score")
        .collect()
    ) == {("und", "und", 0)}


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train(
        table(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert (
        identify_language(make_texts_df(spark, [(1, "same words")]), tied_model)
        .first()
        .language
        == "a"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(make_texts_df(spark, []), model).isEmpty()
    assert (
        identify_language(
            make_texts_df(spark, [(1, "words")]),
            train(table(spark, LABELLED_SCHEMA, [])),
        )
        .first()
        .nearest
        == "und"
    )
