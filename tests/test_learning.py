"""Tests for the ML jobs: accuracy on held-out requests and detection of injected patterns."""

from datetime import timedelta
from itertools import product
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from proxylake.intervals import Interval
from proxylake.learning.explanations import explain_jumps, incident_explanations
from proxylake.learning.forecast import forecast_hourly_requests, traffic_forecast
from proxylake.learning.request_models import (
    error_risk_model,
    latency_model,
    score_error_risk,
    train_error_risk,
)
from proxylake.learning.segments import client_segments, segment
from proxylake.learning.templates import mine_templates, path_template_mining
from tests.comparing import run_reference_sql, assert_same_rows
from tests.rows import august, day, make_request, table

TRAINING_FILTER = "created_at < TIMESTAMP '2026-09-02'"


def test_latency_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    ((unmatched_count, rmse_ratio),) = run_reference_sql(
        f"""
        WITH usable AS (SELECT *, ln(1 + duration_ms) AS y, {TRAINING_FILTER} AS past FROM requests WHERE duration_ms >= 0)
        SELECT count(*) FILTER (y IS NULL OR expected_ms IS NULL),
               sqrt(sum((y - ln(1 + expected_ms)) ** 2) / sum((y - (SELECT avg(y) FROM usable WHERE past)) ** 2))
        FROM (FROM usable WHERE NOT past) FULL JOIN scored USING (id, duration_ms)
        """,
        sample_dir,
        scored=latency_model(spark, sample_dir),
    )
    assert unmatched_count == 0 and rmse_ratio <= 0.6


def test_error_risk_model_beats_base_rate_on_holdout(spark, sample_dir):
    ((unmatched_count, brier_score_ratio),) = run_reference_sql(
        f"""
        WITH usable AS (
            SELECT id, status_code >= 400 AS is_error, is_error::INT AS y, {TRAINING_FILTER} AS past
            FROM requests WHERE status_code IS NOT NULL
        )
        SELECT count(*) FILTER (y IS NULL OR error_probability IS NULL),
               sum((y - error_probability) ** 2) / sum((y - (SELECT avg(y) FROM usable WHERE past)) ** 2)
        FROM (FROM usable WHERE NOT past) FULL JOIN scored USING (id, is_error)
        """,
        sample_dir,
        scored=error_risk_model(spark, sample_dir),
    )
    assert unmatched_count == 0 and brier_score_ratio <= 0.85


@pytest.mark.parametrize(
    ("model", "usable", "ceiling"),
    [
        (latency_model, "duration_ms >= 0", float("inf")),
        (error_risk_model, "status_code IS NOT NULL", 1),
    ],
)
def test_edge_case_requests_get_valid_scores(spark, odd_dir, model, usable, ceiling):
    scores = {row.id: row[-1] for row in model(spark, odd_dir).collect()}
    assert_same_rows(
        zip(scores),
        run_reference_sql(
            f"SELECT id FROM requests WHERE {usable} AND NOT {TRAINING_FILTER}", odd_dir
        ),
    )
    assert all(isfinite(score) and 0 <= score <= ceiling for score in scores.values())


def test_saved_model_scores_unseen_requests_without_response_columns(spark, tmp_path):
    training_rows = [
        make_request(1, august(3), path="/broken/7", status_code=500)
    ] * 50 + [make_request(2, august(3))] * 50
    train_error_risk(table(spark, "requests", training_rows), f"{tmp_path}/model")
    paths = ["/", "/never-seen", "/broken/8"]
    inference_df = table(
        spark, "requests", [make_request(3, august(4), path=path) for path in paths]
    )
    scored_df = score_error_risk(
        inference_df.drop("status_code", "duration_ms", "response_size"),
        f"{tmp_path}/model",
    )
    healthy_risk, unseen_risk, failing_risk = (
        row.error_probability for row in scored_df.collect()
    )
    assert healthy_risk < 0.2 < unseen_risk < 0.8 < failing_risk


def test_forecast_beats_mean_baseline(spark, large_sample_dir):
    ((row_count, upstream_count, min_forecast, rmse_ratio),) = run_reference_sql(
        f"""
        WITH flat AS (
            SELECT upstream, count(*) / 840 AS level FROM requests
            WHERE created_at >= TIMESTAMP '2026-07-29' AND {TRAINING_FILTER} AND upstream IS NOT NULL GROUP BY 1
        ), actual AS (SELECT upstream, date_trunc('hour', created_at) AS hour, count(*) AS n FROM requests GROUP BY ALL)
        SELECT count(*), (SELECT count(*) FROM flat), min(forecast_requests),
               sqrt(sum((coalesce(n, 0) - forecast_requests) ** 2) / sum((coalesce(n, 0) - level) ** 2))
        FROM forecast LEFT JOIN flat USING (upstream) LEFT JOIN actual USING (upstream, hour)
        """,
        large_sample_dir,
        forecast=traffic_forecast(spark, large_sample_dir),
    )
    assert (
        row_count == upstream_count * 168 and min_forecast >= 0 and rmse_ratio <= 0.85
    )


def test_forecast_extends_seasonality_and_ignores_data_after_training_window(spark):
    training_rows = [
        make_request(1, august(day_of_month, "09:30")) for day_of_month in range(3, 17)
    ] * 4
    future_rows = [
        make_request(2, august(17, "03:00"), upstream=name) for name in ("api", "new")
    ] * 50
    forecast_df = forecast_hourly_requests(
        table(spark, "requests", training_rows + future_rows),
        Interval.of_days(day(3), day(16)),
    )
    assert_same_rows(
        forecast_df.filter("forecast_requests != 0"),
        [("api", august(day_of_month, "09:00"), 4.0) for day_of_month in range(17, 24)],
    )


def test_segments_are_compact_and_clients_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    clients = client_segments(spark, sample_dir).collect()
    assert_same_rows(
        [client[:5] for client in clients],
        run_reference_sql(
            """
            SELECT client_ip, count(*), count(*) FILTER (status_code >= 400) / count(*),
                   count(*) FILTER (method = 'GET') / count(*), count(DISTINCT path) / count(*)
            FROM requests WHERE client_ip <> '' GROUP BY 1
            """,
            sample_dir,
        ),
    )
    features = np.array([(np.log(client.requests), *client[2:5]) for client in clients])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([client.segment for client in clients])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= np.square(features).sum() / 2
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95


def test_clients_with_identical_features_share_one_segment(spark):
    rows = [make_request(i, august(3), client_ip=f"192.0.2.{i}") for i in range(7)]
    assert [
        row.segment for row in segment(table(spark, "requests", rows * 3)).collect()
    ] == [0] * 7


def test_templates_wildcard_ids_hashes_slugs_and_probes_but_not_named_endpoints(spark):
    rng = Random(4)
    slugs = [
        "-".join(words)
        for words in product(("red", "old", "wet"), ("fox", "owl", "elk"))
    ]
    valid_paths = [
        *(
            f"/api/{name}"
            for name in ("users", "orders", "search", "health", "login")
            for _ in range(5)
        ),
        *(
            f"/api/users/{rng.randrange(10**6)}/orders/{order_id}?page=2"
            for order_id in range(30)
        ),
        *(f"/static/app.{rng.getrandbits(64):016x}.js" for _ in range(20)),
        *(f"/blog/{slug}" for slug in slugs),
        *("/", "/about", "/ABOUT/"),
    ]
    rows = [make_request(1, august(3), path=path) for path in valid_paths]
    rows += [
        make_request(2, august(3), path=f"/api/{slug}.php", status_code=404)
        for slug in slugs
    ]
    assert_same_rows(
        mine_templates(table(spark, "requests", rows)).select(
            "template", "requests", "error_requests"
        ),
        [
            *(
                (f"/api/{name}", 5, 0)
                for name in ("users", "orders", "search", "health", "login")
            ),
            ("/api/users/{*}/orders/{*}", 30, 0),
            ("/static/app.{*}.js", 20, 0),
            ("/blog/{*}", 9, 0),
            ("/", 1, 0),
            ("/about", 2, 0),
            ("/api/{*}.php", 9, 9),
        ],
    )


@pytest.mark.parametrize("traffic", [2, 200])
def test_templates_are_stable_across_traffic_volumes(spark, traffic):
    names = ["".join(letters) for letters in product("bcdfghjk", "aeiou", "lmnprstv")]
    static_paths = [
        *(f"/api/{name}" for name in names[:30]),
        *(f"/api/v{version}" for version in range(1, 5)),
    ]
    paths = [
        *static_paths,
        *(f"/blog/{name}" for name in names),
        *(f"/shop/{item_id}" for item_id in range(40)),
    ]
    requests_df = table(
        spark, "requests", [make_request(1, august(3), path=path) for path in paths]
    )
    templates_df = mine_templates(
        requests_df.withColumn("copy", explode(lit(list(range(traffic)))))
    )
    assert {row.template for row in templates_df.collect()} == {
        *static_paths,
        "/blog/{*}",
        "/shop/{*}",
    }


def test_sample_slugs_hashes_and_ids_collapse_into_few_templates(spark, sample_dir):
    templates = {
        row.template for row in path_template_mining(spark, sample_dir).collect()
    }
    assert {
        "/guides/{*}",
        "/static/icons/{*}.svg",
        "/static/app.{*}.js",
        "/api/v1/trips/{*}",
        "/api/v1/me",
    } <= templates
    assert len(templates) < 100, sorted(templates)


def test_latency_spike_is_detected_against_route_baseline(spark):
    hours = [august(3, "00:00") + timedelta(hours=offset) for offset in range(48)]
    rows = [make_request(1, hour, path="/report", duration_ms=5000) for hour in hours]
    rows += [
        make_request(
            2, hour, path="/fast", duration_ms=900 if hour == august(4, "09:00") else 20
        )
        for hour in hours
    ]
    incidents_df = explain_jumps(table(spark, "requests", rows * 20)).select(
        "metric", "started_at", "route"
    )
    assert incidents_df.collect() == [("latency", august(4, "09:00"), "/fast")]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_path_maps_to_exactly_one_template(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals_df = path_template_mining(spark, data_dir).agg(
        F.sum("requests"), F.sum("distinct_paths")
    )
    normalized_path_sql = (
        r"lower(regexp_replace(string_split(path, '?')[1], '([^/])/$', '\1'))"
    )
    assert_same_rows(
        totals_df,
        run_reference_sql(
            f"SELECT count(path), count(DISTINCT {normalized_path_sql}) FROM raw_requests",
            data_dir,
        ),
    )


def test_injected_incidents_are_detected_and_explained(spark):
    hours = [august(3, "00:00") + timedelta(hours=offset) for offset in range(72)]
    base_rows = [
        make_request(
            1, hour, upstream=upstream, path=path, method=method, client_ip=client
        )
        for hour, upstream, path, method, client in product(
            hours, "abc", ("/x/1", "/y"), ("GET", "PUT"), "1234"
        )
    ]
    for i, record in enumerate(base_rows):
        created_at = record["created_at"]
        if i % 47 == 0 or (
            created_at in (august(3, "20:00"), august(3, "21:00"))
            and record["upstream"] == "b"
        ):
            record["status_code"] = 503
        if created_at == august(5, "06:00") and (record["path"], record["method"]) == (
            "/x/1",
            "PUT",
        ):
            record["duration_ms"] = 9000
    error_burst_rows = [
        record | {"client_ip": "9", "status_code": 404}
        for record in base_rows
        if record["created_at"] == august(4, "15:00")
    ]
    incidents_df = explain_jumps(table(spark, "requests", base_rows + error_burst_rows))
    assert_same_rows(
        incidents_df.select(
            "metric",
            "started_at",
            "ended_at",
            "upstream",
            "route",
            "method",
            "client_ip",
        ),
        [
            (
                "error_rate",
                august(3, "20:00"),
                august(3, "22:00"),
                "b",
                None,
                None,
                None,
            ),
            (
                "error_rate",
                august(4, "15:00"),
                august(4, "16:00"),
                None,
                None,
                None,
                "9",
            ),
            (
                "latency",
                august(5, "06:00"),
                august(5, "07:00"),
                None,
                "/x/:id",
                "PUT",
                None,
            ),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        latency_model,
        error_risk_model,
        traffic_forecast,
        client_segments,
        path_template_mining,
        incident_explanations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
