"""Small synthetic edge-case tables with nulls, ties, boundary values, hot keys and malformed text."""

import json
from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

from proxylake.schemas import REQUEST_COLUMNS
from tests.rows import august, filed, make_message, make_request

# The first value of each column is its hot key and is assigned to a third of the rows.
FIELD_VALUES = {
    "method": [
        "GET",
        "GET",
        "GET",
        "GET",
        "POST",
        "CONNECT",
        "get",
        "GET ",
        "TRACE",
        "",
        None,
    ],
    "path": [
        *(
            "/a",
            "/a?x=1",
            "/a/",
            "//",
            "",
            "?",
            "/A/12/b/007?y=/3",
            "12/34",
            "/é/１２",
            "/\U0001f600",
            "/￿",
        ),
        *(
            "/0123456789abcdeF",
            "/0123456789abcde",
            "/----------------",
            "/12\n",
            "/x" * 2000,
            None,
        ),
    ],
    "status_code": [
        200,
        0,
        -1,
        99,
        100,
        302,
        399,
        400,
        404,
        429,
        499,
        500,
        503,
        599,
        600,
        999,
        None,
    ],
    "duration_ms": [
        10,
        -3,
        0,
        1,
        5,
        6,
        250,
        999,
        1000,
        5000,
        10000,
        10001,
        60000,
        90_000_000,
        None,
    ],
    "response_size": [100, -7, 0, 1, 512, 2**40, None],
    "upstream": ["api", "api", "API", "api ", "", "ünï", None],
    "client_ip": [
        "203.0.113.7",
        "192.0.2.1",
        "192.0.2.10",
        "2001:db8::1",
        " 192.0.2.1",
        "",
        None,
    ],
    "user_agent": [
        "Tester/1.0 (x)",
        "  TESTER 2",
        "\tTester",
        "İÉ/1",
        "/1",
        " ",
        "",
        None,
    ],
}
BUSY_DAYS = [date(2026, 8, number) for number in (4, 6, 18, 22, 25, 26, 27, 31)] + [
    date(2026, 9, number) for number in (1, 2, 7, 8)
]
# Offsets in seconds from midnight, spaced at, just under or just over gaps of 1, 15, 30 or 60 minutes.
OFFSETS = [
    *(0, 0, 0.000001, 1, 59.999999, 60, 60.000001, 120),
    *(900, 1800, 3600, 5400.000001, 9000.000001, 43200, 86399.999999),
]

NUMBER_TEXTS = [
    *(
        "7",
        " 7 ",
        "-0",
        "007",
        "200.0",
        "200.000",
        "200.",
        "200.5",
        "+7",
        "1e3",
        "\t7",
        "7\n",
        "７",
        "",
        " ",
        "NaN",
    ),
    *(
        "nan",
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "id",
        None,
    ),
]
TIME_TEXTS = [
    *(
        "2026-07-15 10:00:00",
        " 2026-07-15T23:59:59.999999999Z ",
        "2026-07-16 00:30:00+02",
        "2026-07-15 23:00:00-01:30",
    ),
    *(
        "2026-07-15 10:00:00+18:00",
        "2026-07-15 10:00:00+18:01",
        "2026-07-15 10:00:00+0200",
        "2026-07-15 10:00:00.",
    ),
    *(
        "2026-07-15 10:00:00.1234567890",
        "2026-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2026-07-15 24:00:00",
    ),
    *(
        "2026-07-15 10:00:60",
        "2026-03-08 02:30:00",
        "2026-07-15",
        "15/07/2026 10:00:00",
        "2026",
        "NaN",
        "",
        None,
    ),
]


def _generate_requests(rng: Random) -> list[dict]:
    def sample_fields() -> dict:
        return {
            name: values[0] if rng.random() < 1 / 3 else rng.choice(values)
            for name, values in FIELD_VALUES.items()
        }

    timestamps = [
        datetime.combine(day, time()) + timedelta(seconds=offset)
        for day, offset in product(BUSY_DAYS, OFFSETS)
    ]
    # The last timestamp falls in a DST gap in the test session's time zone.
    outlier_timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2026, 3, 8, 2, 30),
    ]
    edge_case_specs = [
        (timestamp, sample_fields())
        for timestamp in rng.choices(timestamps, k=1500)
        + outlier_timestamps * 4
        + [august(18, "00:00")] * 40
    ]
    valid_specs = [
        (august(day_of_month), {"duration_ms": duration})
        for day_of_month, duration in product((2, 3, 5, 11), range(4))
    ]
    null_metric_specs = [
        (august(12), {"duration_ms": None, "response_size": None, "upstream": "mute"})
    ]
    probe_specs = [
        (
            august(13),
            {
                "client_ip": f"198.51.100.{(path_id + client_offset) * 7 % 23}",
                "path": f"/dead/{path_id}",
                "status_code": 404,
            },
        )
        for path_id, client_offset in product([*range(9), *range(11, 20)], (0, 1))
    ]
    specs = edge_case_specs + valid_specs + null_metric_specs + probe_specs
    request_ids = rng.sample(range(-100, 10_000), len(specs))
    return [
        make_request(request_id, timestamp, **values)
        for request_id, (timestamp, values) in zip(request_ids, specs, strict=True)
    ]


def _generate_archive_rows(rng: Random, requests: list[dict]) -> list[dict]:
    rows = []
    for record in requests:
        partition_day = (record["created_at"] or august(25)).date()
        archived_row = filed(record, partition_day)
        anomalies = [
            [],
            [archived_row, archived_row],
            [filed(record, partition_day + timedelta(days=1))],
            [archived_row, filed(record, partition_day + timedelta(days=1))],
            [archived_row | {"id": None}] * 2,
            [archived_row | {"id": requests[0]["id"]}] * 4,
            [archived_row | {"id": record["id"] + 20_000}],
            [archived_row | {"user_agent": None, "status_code": 200}],
            [archived_row, archived_row | {"duration_ms": 77}],
        ]
        if partition_day != date(2026, 9, 8):
            rows += (
                rng.choice(anomalies)
                if partition_day in BUSY_DAYS and rng.random() < 0.5
                else [archived_row]
            )
    return rows


def _generate_feed(rng: Random, requests: list[dict]) -> list[dict]:
    versions = []
    for record in rng.sample(requests, 500) + [requests[0]] * 100:
        conflicting_versions = [
            record | {"status_code": None},
            rng.choice(requests) | {"id": record["id"]},
        ]
        versions += rng.sample(
            [record, record, record | {"created_at": None}, *conflicting_versions],
            rng.randint(1, 3),
        )
    lags = [
        timedelta(seconds=lag)
        for lag in (-5, 0, 0.25, 7200, 10799.999999, 10800, 86400, 400_000.5)
    ]
    messages = [
        make_message(
            feed_seq, version, (version["created_at"] or august(25)) + rng.choice(lags)
        )
        for feed_seq, version in enumerate(rng.sample(versions, len(versions)))
    ]
    return messages + rng.choices(messages, k=200) + messages[:1] * 300


def _generate_extract_runs() -> list[dict]:
    def midnight(day_of_month: int) -> datetime:
        return august(day_of_month, "00:00")

    runs = [
        (midnight(4), midnight(5), "success"),
        (midnight(4), midnight(5), "success"),
        (midnight(4), midnight(5), "failed"),
        (midnight(6), midnight(7), "SUCCESS"),
        (midnight(9), midnight(10), "success"),
        (august(18), august(19), "success"),
        (midnight(22), august(22), "success"),
        (midnight(25), midnight(28), "success"),
        (midnight(26), midnight(26), "success"),
        (midnight(27), midnight(26), "success"),
        (None, midnight(27), "success"),
        (midnight(27), None, "running"),
        (midnight(18), midnight(19), "success"),
    ]
    return [
        {
            "run_seq": seq,
            "run_id": "rerun",
            "data_interval_start": start,
            "data_interval_end": end,
            "state": state,
        }
        for seq, (start, end, state) in enumerate(runs)
    ]


def _generate_history() -> list[dict]:
    valid_row = dict.fromkeys(REQUEST_COLUMNS, "1") | {
        "created_at": TIME_TEXTS[0],
        "path": " NaN ",
        "method": "",
    }
    numeric_cases = product(
        ("id", "status_code", "duration_ms", "response_size"), NUMBER_TEXTS
    )
    overrides = [{name: text} for name, text in numeric_cases] + [
        {"created_at": text} for text in TIME_TEXTS
    ]
    header = {name: name for name in REQUEST_COLUMNS}
    return [
        {"line_no": line_no, **valid_row, **override}
        for line_no, override in enumerate([*overrides, header])
    ]


def _generate_alert_log(rng: Random) -> list[dict]:
    def make_alert(**overrides: object) -> str:
        alerted_at = august(4, "00:00") + timedelta(
            hours=6 * rng.randrange(30), microseconds=rng.randrange(2)
        )
        interval_start = f"{rng.choice(BUSY_DAYS)} 00:00:00{rng.choice(['+00:00', '+00:00', '+02:00'])}"
        defaults = {
            "alerted_at": f"{alerted_at.isoformat()}+00:00",
            "dag_id": rng.choice(["load", "load", "Load", ""]),
            "task_id": rng.choice(["extract", "tést"]),
            "run_id": rng.choice(["a", "b", "c", None]),
            "data_interval_start": interval_start,
            "data_interval_end": "None",
            "try_number": 2,
            "max_tries": 1,
            "log_url": "http://logs.example/1",
            "exception": 'line one\nline "two" \U0001f600 }{',
        }
        return json.dumps(defaults | overrides)

    valid_lines = [make_alert() for _ in range(150)]
    edge_case_lines = [
        *(
            make_alert(try_number=value)
            for value in ("2", "two", 1.5, 2**31, None, [1], True)
        ),
        *(
            make_alert(alerted_at=value)
            for value in (
                "2026-08-04T01:00:00",
                "2026-08-04 01:00:00-05:30",
                "soon",
                None,
            )
        ),
        *(
            make_alert(data_interval_start=value)
            for value in ("None", "2026-08-04", "2026-08-30T00:00:00.5+00:00", None)
        ),
        *(
            make_alert(alerted_at=value)
            for value in (
                "2026-08-10T01:02+00:00",
                "20260810T010203Z",
                "2026-08-10T01:02:03,5Z",
            )
        ),
        *(
            make_alert(extra=float("nan")),
            make_alert(exception="took: NaN, or Infinity"),
        ),
        *(
            make_alert(dag_id=None),
            make_alert(task_id=None),
            make_alert(extra={"nested": [1]}),
            f"  {make_alert()} ",
        ),
    ]
    base_line = valid_lines[0]
    malformed_lines = [
        base_line[:-1],
        base_line[:90],
        base_line + base_line,
        f"{base_line},{base_line}",
        f"{base_line} x",
        f"{base_line}]",
        f"[{base_line}]",
    ]
    lines = [
        *valid_lines,
        *valid_lines[:20],
        *edge_case_lines,
        *malformed_lines,
        base_line.replace('"', "'"),
        "",
        " ",
        "null",
        "{}",
        "7",
        "disk full",
    ]
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def _generate_rules() -> list[dict]:
    rules = [
        *(
            ("id", "unique", None),
            ("id", "unique", ["1"]),
            ("created_at", "unique", None),
            ("path", "not_null", None),
        ),
        *(
            ("day", "not_null", None),
            ("month", "non_negative", None),
            ("status_code", "non_negative", None),
        ),
        *(
            ("method", "accepted_values", values)
            for values in (["GET", None, "GET"], [None], [], None)
        ),
        ("status_code", "accepted_values", ["200", "0404", "-1"]),
        ("year", "accepted_values", ["2026", "1970", "1969"]),
        *(
            ("created_at", "accepted_values", ["x"]),
            ("path", "non_negative", None),
            ("ID", "not_null", None),
        ),
        *(
            (None, "not_null", None),
            ("id", None, None),
            ("id", "UNIQUE", None),
            ("id`; --", "not_null", None),
        ),
    ]
    return [
        {
            "rule_id": rule_id,
            "column_name": column,
            "check_type": check_type,
            "accepted_values": accepted_values,
        }
        for rule_id, (column, check_type, accepted_values) in enumerate(rules)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = _generate_requests(rng)
    # The last run has no extracted rows, and run 99 does not exist in extract_runs.
    extracted_rows = [
        {"run_seq": rng.choice([*range(12), 99]), **record}
        for record in rng.choices(requests, k=900)
    ]
    return {
        "requests": requests,
        "raw_requests": _generate_archive_rows(rng, requests),
        "request_feed": _generate_feed(rng, requests),
        "extract_runs": _generate_extract_runs(),
        "extract_rows": [record for record in extracted_rows if record["created_at"]],
        "request_history": _generate_history(),
        "alert_log": _generate_alert_log(rng),
        "check_rules": _generate_rules(),
        "clean_archive": [
            filed(make_request(30_000, datetime(2026, 7, 14))),
            filed(make_request(30_001, august(18), upstream=""), date(2026, 7, 14)),
            filed(make_request(30_001, august(18))),
            filed(make_request(30_002, datetime(2026, 9, 7))),
        ],
    }
