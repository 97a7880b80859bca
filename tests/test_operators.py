"""Tests for the reusable operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from proxylake.operators import joins
from proxylake.operators.components import lowest_reachable
from proxylake.operators.idsets import (
    intersect_bitmaps,
    build_id_bitmaps,
    find_duplicate_keys,
    count_unmatched_ids,
    exclude_ids,
)
from proxylake.operators.joins import join_groups, skew_aware_left_join
from proxylake.operators.percentiles import Distribution
from proxylake.operators.sketches import value_to_bucket, bucket_to_value
from proxylake.operators.timeline import (
    sessionize_spans,
    assign_overlapping_slices,
    spans,
    with_next_row,
)
from proxylake.operators.versions import content_digest, get_latest_records
from proxylake.schemas import BIGINT, TEXT, TIME, build_schema
from proxylake.session import create_local_dataframe
from proxylake.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.rows import august

PERCENTS = (0, 1, 50, 95, 99, 100)


@pytest.mark.parametrize("in_bands", [False, True])
def test_percentiles_from_value_counts_match_numpy(spark, in_bands):
    rng = Random(3)
    samples = {
        "single": [7],
        "pair": [-5, 2**50],
        "ties": rng.choices([1, 1, 1, 2, 30000], k=500),
        "spread": [
            int(rng.lognormvariate(12, 6)) % 2**50 * rng.choice([-1, 1, 1])
            for _ in range(1001)
        ],
        "narrow": [10**12 + rng.randrange(500) for _ in range(300)],
    }
    counts = [
        (name, value, count)
        for name, sample in samples.items()
        for value, count in Counter(sample).items()
    ]
    counts_df = create_local_dataframe(
        spark,
        build_schema(name=TEXT, value=BIGINT, rows=BIGINT),
        [*counts, ("ties", None, 400)],
    )
    distribution = Distribution("value", "rows")
    grouped = (
        distribution.grouped_near(counts_df, ["name"], PERCENTS)
        if in_bands
        else distribution.grouped(counts_df, ["name"])
    )
    assert_same_rows(
        grouped.agg(*map(distribution.percentile, PERCENTS)),
        [
            (name, *np.percentile(sample, PERCENTS).tolist())
            for name, sample in samples.items()
        ],
    )


def test_bucket_relative_error_is_within_one_percent(spark):
    values = [*range(3000), *(2**power + 1 for power in range(12, 63))]
    df = create_local_dataframe(
        spark, build_schema(value=BIGINT), [(value,) for value in values]
    )
    for value, estimate in df.select(
        "value", bucket_to_value(value_to_bucket("value"))
    ).collect():
        assert abs(estimate - value) <= value / 100


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 1, 3)]),
        ("anti", [("a", 2)]),
        ("full", [(None, 1, 3), ("a", 2, None), ("", None, 4)]),
    ],
)
def test_null_join_keys_match_each_other_but_not_empty_string(spark, how, expected):
    left_df = create_local_dataframe(
        spark, build_schema(key=TEXT, one=BIGINT), [(None, 1), ("a", 2)]
    )
    right_df = create_local_dataframe(
        spark, build_schema(key=TEXT, other=BIGINT), [(None, 3), ("", 4)]
    )
    assert_same_rows(join_groups(left_df, right_df, ["key"], how), expected)


def test_skew_aware_join_matches_hot_keys_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    key_counts = Counter({None: 6, "hot": 5, "also hot": 4, "cold": 2, "unknown": 1})
    df = create_local_dataframe(
        spark, build_schema(key=TEXT), [(key,) for key in key_counts.elements()]
    )
    joined_df = skew_aware_left_join(
        df, df.groupBy("key").count().filter("count > 1"), "key"
    )
    assert_same_rows(
        joined_df,
        [
            (key, None if key == "unknown" else key_counts[key])
            for key in key_counts.elements()
        ],
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_aware_join_spreads_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    df = session.range(30_000, numPartitions=32).select(join_key.alias("key"))
    joined_df = skew_aware_left_join(df, df.groupBy("key").count(), "key")
    matches_per_partition = [
        match_count
        for _, match_count in joined_df.groupBy(spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(matches_per_partition) == 30_000
    assert max(matches_per_partition) < 30_000 / 8


EDGE_IDS = [
    -(2**63),
    -65,
    -64,
    -17,
    -16,
    -1,
    0,
    15,
    16,
    31,
    32,
    63,
    64,
    2**63 - 1,
    None,
]


def make_ids_df(spark: SparkSession, ids: list[int | None]) -> DataFrame:
    return create_local_dataframe(spark, build_schema(id=BIGINT), zip(ids))


def test_duplicate_key_counts_are_exact_for_boundary_ids(spark):
    ids = [*EDGE_IDS * 2, *range(-40, 40), *[7] * 500]
    expected = [(id_, count) for id_, count in Counter(ids).items() if count > 1]
    assert_same_rows(find_duplicate_keys(make_ids_df(spark, ids), "id"), expected)


@pytest.mark.parametrize("others", [EDGE_IDS[::2], EDGE_IDS[1::2], []])
def test_bitmap_set_difference_is_exact_for_boundary_ids(spark, others):
    df = make_ids_df(spark, EDGE_IDS * 2)
    excluded_df = make_ids_df(spark, [*others, 1000])
    remaining_ids = [id_ for id_ in EDGE_IDS if id_ is None or id_ not in others]
    assert (
        intersect_bitmaps(build_id_bitmaps(df), build_id_bitmaps(excluded_df))
        .agg(count_unmatched_ids())
        .first()[0]
        == len(remaining_ids) - 1
    )
    with Workspace(spark, "ids") as workspace:
        assert_same_rows(
            exclude_ids(df, excluded_df, workspace), zip(remaining_ids * 2)
        )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_match_reference_for_long_path_hubs_and_random_edges(
    spark,
):
    rng = Random(5)
    path = rng.sample(range(200), 200)
    hub_edges = [
        (hub, leaf)
        for hub in (300, 2500)
        for leaf in range(400 + hub // 3, 1500 + hub // 3)
    ]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    edges = [
        *pairwise(path),
        *hub_edges,
        *random_edges,
        *random_edges[:20],
        (9000, 9000),
    ]
    components_df = lowest_reachable(
        create_local_dataframe(spark, build_schema(one=BIGINT, other=BIGINT), edges)
    )
    assert_same_rows(components_df, reference_connected_components(edges).items())


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    event_times = ["10:00", "10:29", "10:59", "11:29", "11:59:00.000001", "15:00"]
    events_df = create_local_dataframe(
        spark,
        build_schema(key=TEXT, at=TIME),
        [("a", august(3, event_time)) for event_time in event_times],
    )
    gap = timedelta(minutes=30)
    sessions_df = (
        sessionize_spans(spans(events_df, ["key"], "at", gap), ["key"], gap)
        .groupBy("chain_start")
        .agg(F.max("last_at"))
    )
    expected = [
        ("10:00", "11:29"),
        ("11:59:00.000001", "11:59:00.000001"),
        ("15:00", "15:00"),
    ]
    assert_same_rows(
        sessions_df, [(august(3, start), august(3, end)) for start, end in expected]
    )


@pytest.mark.parametrize("reach", [7, -7])
def test_slice_includes_all_rows_within_overlap_of_its_own_rows(spark, reach):
    times = range(-80, 80)
    rows = assign_overlapping_slices(
        spark.range(times.start, times.stop), "id", timedelta(microseconds=reach)
    ).collect()
    assert sorted(row.id for row in rows if row.own) == list(times)
    slice_assignments = {(row.slice, row.id) for row in rows}
    for row in filter(lambda row: row.own, rows):
        earliest, latest = sorted((row.id, row.id - reach))
        assert all(
            (row.slice, time) in slice_assignments
            for time in times
            if earliest <= time <= latest
        )


def test_with_next_row_handles_ties_and_block_and_slice_boundaries(spark):
    rng = Random(6)
    times = [0] * 100 + list(range(-300, 300))
    ids = rng.sample(range(-50_000, 50_000), 400)
    rows = sorted((rng.choice("ab"), rng.choice(times), id_) for id_ in ids)
    expected = [
        (id_, next_id if next_key == key and next_time - time <= 7 else None)
        for (key, time, id_), (next_key, next_time, next_id) in pairwise(
            [*rows, (None, None, None)]
        )
    ]
    events_df = create_local_dataframe(
        spark, build_schema(key=TEXT, at=BIGINT, id=BIGINT), rows
    )
    result_df = with_next_row(events_df, ["key"], "at", timedelta(microseconds=7), "id")
    assert_same_rows(result_df.select("id", "next.id"), expected)


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = create_local_dataframe(
        spark,
        build_schema(note=TEXT, id=BIGINT, seq=BIGINT),
        [("old", 1, 1), (None, 1, 9), ("only", 2, 3)],
    )
    assert_same_rows(
        get_latest_records(df, "id", "seq"), [(None, 1, 9), ("only", 2, 3)]
    )


def test_digest_ignores_row_order_but_detects_duplicates_and_swapped_values(spark):
    def compute_digest(*rows: tuple) -> list:
        return (
            create_local_dataframe(spark, build_schema(a=TEXT, b=TEXT), rows)
            .agg(content_digest(["a", "b"]))
            .first()[0]
        )

    original_digest = compute_digest(("x", None), ("y", "z"))
    assert compute_digest(("y", "z"), ("x", None)) == original_digest
    assert compute_digest((None, "x"), ("y", "z")) != original_digest
    assert compute_digest(("x", None), *[("y", "z")] * 3) != original_digest
