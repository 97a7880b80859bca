"""Global running totals, computed without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from proxylake.llm.tables import materialize


def _sum_preceding(amount: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add a column per entry of ``amounts`` with its sum over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned and materialized, and each partition computes its local prefix sums. The
    offset from earlier partitions comes from a broadcast of one row per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    partition_sums = partitioned.groupBy("range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    partition_offsets = partition_sums.withColumns(
        {name: _sum_preceding(col(name), Window.orderBy("range")) for name in amounts}
    )
    partition_window = Window.partitionBy("range").orderBy(*order_by)
    prefix_sums = {
        name: col(name) + _sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(broadcast(partition_offsets), "range")
        .withColumns(prefix_sums)
        .drop("range")
    )
