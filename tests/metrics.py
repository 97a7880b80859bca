"""Helpers for reading runtime metrics from executed Spark plans."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the operators of an executed plan in post-order (children before parents)."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
    yield plan


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, from the scan upwards."""
    df.collect()
    exchanges = (
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    ]
