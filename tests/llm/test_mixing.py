"""Tests for source mixing: targets against an iterative water-filling reference, and pivotal rounding guarantees."""

import random
from collections import Counter, defaultdict

import pytest

from proxylake.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    source_mix,
    compute_source_targets,
)
from proxylake.session import defaulting
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    read_table_rows,
    table,
    with_colliding_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sources
            if s not in capped and words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sources
            }
        capped |= newly_capped


def assert_valid_plan(plan, rows):
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_plan_meets_source_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert_valid_plan(
        plan, read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in plan)


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = ["hot"] * 4 + ["B", "a", "é", "\uff5e", "\U0001f600", "", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "wordless")
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df), fan_in=7).collect()
    assert_valid_plan(plan, rows)
    assert_same_rows(
        plan_mix(docs_df.repartition(3), assign_cyclic_weights(docs_df), fan_in=7), plan
    )


def test_many_sources_across_range_partitions_meet_targets(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "w " * rng.randint(1, 90), f"host{rng.randrange(400)}")
        for doc_id in range(1000)
    ]
    rows += [(1000, "w w w", None)]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_valid_plan(
            plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect(), rows
        )


def test_redistributes_capped_source_surplus_by_fractional_weights(spark):
    rows = [
        ("full", 10, 0.7),
        ("a", 900, 0.2),
        ("b", 900, 0.1),
        ("zero", 90, 0.0),
        ("unlisted", 100, None),
    ]
    targets_df = compute_source_targets(
        table(spark, "source string, source_size bigint, weight double", rows), 0.46, 2
    )
    expected = {"full": 20, "a": 600, "b": 300, "zero": 0, "unlisted": 0}
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "w " * (1, 30)[doc_id % 2], "only") for doc_id in range(8000)],
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df), budget=0.3)
    assert dict(plan_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 30: 0.3}, abs=0.025
    )


def test_apply_mix_replicates_rows_preserves_columns_and_excludes_unweighted_sources(
    spark,
):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e f g h i j", "unlisted"),
        (3, "", "x"),
    ]
    docs_df = with_colliding_columns(table(spark, DOCS_SCHEMA, rows))
    weights_df = table(
        spark, "source string, weight double", [("x", 1.0), ("x", 2.0), ("absent", 9.0)]
    )
    mixed_rows = apply_mix(docs_df, plan_mix(docs_df, weights_df)).collect()
    assert Counter((row.doc_id, row.copy) for row in mixed_rows) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }
    assert_colliding_columns_preserved(mixed_rows)


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert apply_mix(
        docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df))
    ).isEmpty()
