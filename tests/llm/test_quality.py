"""Tests for quality metrics against a pure-Python reference, and for host-level filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, md5

from proxylake.llm.quality import (
    drop_low_quality,
    fit_prior,
    evaluate_documents,
    quality_verdicts,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_reference_and_good_documents_are_kept(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        row = verdicts[doc_id]
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_quality_metrics(
            text
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    good_rows = [
        verdicts[doc_id]
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    ]
    assert all(row.kept or row.base_failed for row in good_rows)


def test_edge_case_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n\n \na b\r\na b\n \n<#>",
        generate_text(0, 100_000, 60),
        "a " * 100_000,
    ]
    evaluated_df = evaluate_documents(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        )
    )
    assert_same_rows(
        evaluated_df.select("doc_id", *METRIC_COLUMNS),
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("word"))
    words_by_hash_df = words_df.groupBy(F.hash(lit("a"), lit("b"), "word")).agg(
        collect_list("word").alias("words")
    )
    word, colliding_word = words_by_hash_df.filter(F.size("words") == 2).first().words
    cases = [
        f"a b {word} a b {colliding_word}",
        f"a b {word} x a b {colliding_word} y a b {word}",
    ]
    evaluated_df = evaluate_documents(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, text, None) for doc_id, text in enumerate(cases)],
        )
    )
    assert_same_rows(evaluated_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 6)])


def test_drops_valid_documents_only_for_hosts_with_enough_failures(spark):
    counts_by_host = {
        "farm": (5, 195),
        "unlucky": (1, 4),
        None: (5, 195),
        **{f"usual{n}": (90, 10) for n in range(60)},
    }
    texts_by_host = {
        host: [generate_text(0, 50)] * n_valid + ["short"] * n_short
        for host, (n_valid, n_short) in counts_by_host.items()
    }
    rows = [
        (None, text, host) for host, texts in texts_by_host.items() for text in texts
    ]
    filtered_rows = drop_low_quality(
        with_colliding_columns(table(spark, DOCS_SCHEMA, rows))
    ).collect()
    assert Counter(row.source for row in filtered_rows) == {
        host: n_valid for host, (n_valid, _) in counts_by_host.items() if host != "farm"
    }
    assert_colliding_columns_preserved(filtered_rows)


def test_metric_exactly_at_threshold_passes(spark):
    repeated_text = generate_text("twice", 25)
    cases = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["too_short"],
        f"{repeated_text} {generate_text(0, 50)} {repeated_text}": [],
        f"{repeated_text} {generate_text(0, 49)} {repeated_text}": ["repeated_phrases"],
        generate_text(0, 100) + "#" * 25: [],
        generate_text(0, 100) + "#" * 26: ["many_symbols"],
        generate_text(0, 60) + "\nmenu" * 3: [],
        generate_text(0, 60) + "\nmenu" * 4: ["repeated_lines"],
    }
    evaluated_df = evaluate_documents(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, text, "one") for doc_id, text in enumerate(cases)],
        )
    )
    assert [
        row.failed_rules for row in evaluated_df.orderBy("doc_id").collect()
    ] == list(cases.values())


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(5)
    sizes_and_rates = [
        (rng.randint(1, 200), rng.betavariate(4, 16)) for _ in range(3000)
    ]
    host_counts = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in sizes_and_rates
    ]
    assert fit_prior(
        table(spark, "count bigint, failures bigint", host_counts)
    ) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(table(spark, DOCS_SCHEMA, [])).isEmpty()
