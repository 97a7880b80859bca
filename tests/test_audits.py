"""Tests for shuffle volume when reconciling an archive with its source. All requests are synthetic."""

from collections.abc import Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql.functions import col

from proxylake.quality.audits import reconcile
from tests.comparing import assert_same_rows
from tests.rows import august, filed, make_request, table


def iter_shuffle_row_counts(plan: JavaObject) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from iter_shuffle_row_counts(plan.children().apply(index))


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_shuffles_full_rows_only_for_changed_ids_when_broadcast_is_disabled(
    spark, id_type
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ids = range(-1000, 1000)
    changed_ids = range(-1000, 1000, 100)
    source_df = table(
        session, "requests", (make_request(request_id, august(3)) for request_id in ids)
    )
    archived_rows = (
        filed(
            make_request(
                request_id, august(3), path=None if request_id in changed_ids else "/"
            )
        )
        for request_id in ids
    )

    findings_df = reconcile(
        source_df.withColumn("id", col("id").cast(id_type)),
        table(session, "raw_requests", archived_rows),
    )

    assert_same_rows(
        findings_df, [(request_id, "changed", 1, "path") for request_id in changed_ids]
    )
    assert max(
        iter_shuffle_row_counts(findings_df._jdf.queryExecution().executedPlan())
    ) == len(changed_ids)
