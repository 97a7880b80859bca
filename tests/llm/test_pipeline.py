"""End-to-end tests for the five pipeline stages, on a synthetic corpus with a targeted case for each."""

from collections import Counter

import corpus_pipeline
from proxylake.llm.tables import SCHEMAS, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_words,
    generate_text,
    table,
    with_colliding_columns,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    return table(spark, SCHEMAS["documents"], full_rows)


def write_documents_folder(spark, tmp_path, docs_df):
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    expected = {doc_id: generate_text(doc_id, 100) for doc_id in (*range(30), None)}
    expected |= {
        100 + i: text for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 100])
    }
    expected |= {
        200: generate_text(1, 100),
        201: replace_words(generate_text(2, 100), [50], 0),
    }
    expected |= {
        300: f"{generate_text(300, 80)} {PASSAGE}",
        301: f"{PASSAGE} {generate_text(301, 80)}",
        302: PASSAGE,
    }
    expected |= {400: f"{generate_text(400, 80)} {ITEM}"}
    rows = [
        (doc_id, text, ("a", "b", None)[i % 3])
        for i, (doc_id, text) in enumerate(expected.items())
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, [*rows, rows[0]]))
    data_dir = write_documents_folder(spark, tmp_path, docs_df)
    columns = docs_df.columns

    expected_changes = [
        (range(100, 107), {}),
        ([200, 201], {}),
        ([302], {301: generate_text(301, 80)}),
        ([400], {}),
    ]
    for (stage_name, stage), (dropped_ids, trimmed_texts) in zip(
        corpus_pipeline.STAGES, expected_changes, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | trimmed_texts
        output_rows = docs_df.collect()
        assert {row.doc_id: row.text for row in output_rows} == expected, stage_name
        assert docs_df.columns == columns and all(
            row.n_chars == len(row.text) for row in output_rows
        )

    mixed_rows = corpus_pipeline.source_mixing(spark, docs_df, data_dir).collect()
    total_words = sum(len(text.split()) for text in expected.values())
    assert (
        abs(sum(len(row.text.split()) for row in mixed_rows) - 1.5 * total_words)
        <= 3 * 70
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    assert_colliding_columns_preserved(mixed_rows)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_documents_folder(spark, tmp_path, make_documents_df(spark, []))
    )
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
