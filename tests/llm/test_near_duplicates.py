"""Tests for near-duplicate grouping against a brute-force pairwise comparison, and for sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from proxylake.llm import hyperminhash
from proxylake.llm.grouping import EDGE_SCHEMA, find_connected_components
from proxylake.llm.near_duplicates import (
    BLOCK_BYTES,
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    replace_words,
    lowercase_ascii,
    generate_text,
    read_table_rows,
    table,
    make_texts_df,
    with_colliding_columns,
    split_words,
)


def hash_shingles(text):
    words = split_words(lowercase_ascii(text))
    return (
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }
        if words
        else set()
    )


def reference_duplicate_groups(rows, threshold_pct):
    shingles = {doc_id: hash_shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and group_ids[left_id] != group_ids[right_id]
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= threshold_pct * (
                min_size + max_size - intersection_size
            ):
                min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    ]


def test_sample_groups_match_pairwise_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 60_000])
def test_clusters_chains_and_templates_match_pairwise_reference(spark, block_bytes):
    rng = random.Random(6)
    base_text = generate_text("base", 200)
    chain_words = generate_text("road", 900).split()
    boundary_words = generate_text("edge", 104).split()
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "a  B",
        "a b c",
        "äb",
        "a a a a a",
        "a " * 50,
        *[base_text] * 30,
    ]
    corpus += [
        replace_words(base_text, rng.sample(range(200), rng.randint(1, 5)), i)
        for i in range(70)
    ]
    # Pairs that resemble the base cluster but meet the similarity threshold only with each other.
    corpus += [
        replace_words(
            replace_words(base_text, range(n, 200, 50), f"p{n}"), [199], variant
        )
        for n in range(10, 20)
        for variant in (0, 1)
    ]
    corpus += [f"{base_text} {generate_text(seed, 45)}" for seed in range(20)]
    corpus += [
        " ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)
    ]
    corpus += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[-88:]),
    ]
    corpus += [
        generate_text("long", 60_000),
        replace_words(generate_text("long", 60_000), range(0, 60_000, 100), "long"),
    ]
    rng.shuffle(corpus)
    rows = [(i - 50, text) for i, text in enumerate(corpus)]
    groups_df = group_near_duplicates(
        make_texts_df(spark, rows), SimilarityConfig(percent=85), block_bytes
    )
    assert_same_rows(groups_df, reference_duplicate_groups(rows, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (5, text_a),
        (3, replace_words(text_a, [20, 60], 0)),
        (7, text_b),
        (7, text_b),
        (None, text_a),
        (8, None),
        (9, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_colliding_columns(make_texts_df(spark, rows))
    ).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [
        3,
        7,
        8,
        9,
        None,
    ]
    assert_colliding_columns_preserved(deduplicated_rows)


def test_empty_input_returns_empty_result(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [20, 600, 20_000])
def test_corrected_jaccard_estimate_is_unbiased(size):
    errors_by_jaccard = {0.0: [], 1 / 3: [], 9 / 11: []}
    for seed in range(12):
        words = generate_text(seed, 2 * size + 4).split()
        shifted_texts = [
            " ".join(words[start : start + size + 4])
            for start in (0, size, size // 2, size // 10)
        ]
        shingle_sets = hyperminhash.build_shingle_sets(pa.array(shifted_texts), 5)
        registers = hyperminhash.build_sketches(shingle_sets)
        probabilities = hyperminhash.compute_register_probabilities(shingle_sets.sizes)
        estimates = hyperminhash.estimate_jaccard(
            registers, probabilities, 0, np.arange(1, 4)
        )
        for true_jaccard, estimate in zip(errors_by_jaccard, estimates, strict=True):
            errors_by_jaccard[true_jaccard].append(estimate - true_jaccard)
    assert abs(np.mean(errors_by_jaccard[0.0])) < 0.005
    assert all(
        abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.08
        for errors in errors_by_jaccard.values()
    )


def test_connected_components_merge_across_partitions(spark):
    chain = random.Random(7).sample(range(40), 40)
    edges_df = table(
        spark, EDGE_SCHEMA, [*zip(chain, chain[1:], strict=False), (51, 50), (60, 60)]
    ).repartition(3)
    assert_same_rows(
        find_connected_components(edges_df, links_at_once=10),
        [*((doc_id, 0) for doc_id in range(1, 40)), (51, 50)],
    )
