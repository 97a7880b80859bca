"""Tests for winnowing-based decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import re

from proxylake.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_overlaps,
)
from proxylake.llm.tables import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_query_matches_sql,
    lowercase_ascii,
    generate_text,
    table,
    make_texts_df,
    with_colliding_columns,
)


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def reference_contamination(text, items):
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, extract_terms(item)) for item_id, item in items if extract_terms(item)
    ):
        ngram_size = min(13, len(item))
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        20 * len(hit_positions) >= len(words),
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, benchmark_overlap, sample_dir)


def test_finds_all_matching_ngrams_for_any_item_length(spark):
    long_item = generate_text("item", 60).split()
    items = [
        (length, generate_text(("short", length), length)) for length in range(1, 15)
    ]
    items += [
        (20, " ".join(long_item)),
        (20, " ".join(long_item)),
        (21, " ".join(long_item[10:30])),
        (None, "Nameless Straße"),
    ]
    items += [
        (22, None),
        (23, "?!"),
        (24, "echo " * 15),
        (25, generate_text("coin", 300, vocabulary=2)),
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        "NAMELESS, straße",
        "nameless STRASSE",
        "echo " * 12,
        "Echo! " * 5000,
    ]
    corpus += [
        f"{generate_text(i, i)} {'--'.join(long_item[i : i + 12 + i % 2]).upper()}"
        for i in range(45)
    ]
    corpus += [
        template.format(text)
        for _, text in items[:14]
        for template in ("{}", "before {} after", "x{}")
    ]
    corpus += [generate_text(seed, 200, vocabulary=2) for seed in range(5)] + [
        f"{generate_text(0, 50_000)} {' '.join(long_item)}"
    ]
    overlaps = find_overlaps(
        make_texts_df(spark, enumerate(corpus)),
        table(spark, SCHEMAS["benchmark"], items),
    ).collect()
    hit_positions = {
        row.doc_id: [i for start, end in row.spans for i in range(start, end)]
        for row in overlaps
    }
    expected = {
        doc_id: result
        for doc_id, text in enumerate(corpus)
        if (result := reference_contamination(text, items))[1]
    }
    assert {
        row.doc_id: (
            row.n_words,
            hit_positions[row.doc_id],
            row.item_ids,
            row.contaminated,
        )
        for row in overlaps
    } == expected
    assert all(row.n_hit == len(hit_positions[row.doc_id]) for row in overlaps)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    at_threshold = f"{item} {generate_text(0, 247)}"
    below_threshold = f"{item} {generate_text(0, 248)}"
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (1, "clean"),
        (2, below_threshold),
        (2, below_threshold),
        (None, item),
        (None, None),
    ]
    benchmark_df = with_colliding_columns(
        table(spark, SCHEMAS["benchmark"], [(1, item)])
    )
    clean_rows = drop_contaminated(
        with_colliding_columns(make_texts_df(spark, rows)), benchmark_df
    ).collect()
    assert sorted((row[:2] for row in clean_rows), key=str) == [
        (1, "clean"),
        (2, below_threshold),
        (2, below_threshold),
        (None, None),
    ]
    assert_colliding_columns_preserved(clean_rows)


def test_empty_inputs_return_no_overlaps(spark):
    assert find_overlaps(
        make_texts_df(spark, []), table(spark, SCHEMAS["benchmark"], [(1, "a")])
    ).isEmpty()
    assert find_overlaps(
        make_texts_df(spark, [(1, "a")]), table(spark, SCHEMAS["benchmark"], [])
    ).isEmpty()
