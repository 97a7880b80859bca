"""Grade rows against the quality gates before they expire and can no longer be validated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc_nulls_first,
    explode,
    lit,
    when,
)

from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import skew_aware_left_join
from proxylake.quality.checks import CHECKED_COLUMNS, ROW_CHECKS, violates_any
from proxylake.schemas import REQUEST_COLUMNS
from proxylake.workspace import Workspace

# Row dispositions (values of the ``fate`` column) when only valid rows are published.
CLEAN = "clean"
QUARANTINED = "quarantined"
SURPLUS_COPY = "copy"


def _collapse_duplicate_rows(with_id_counts: DataFrame) -> DataFrame:
    """Keep rows with a duplicate ``count`` and collapse identical ones per partition, counted in ``rows``."""
    grouped = with_id_counts.dropna(subset="count").groupBy(
        *REQUEST_COLUMNS, "partition_day", "count"
    )
    return grouped.agg(count("*").alias("rows"))


def _build_shared_id_filter(duplicates: DataFrame) -> Column:
    """Build a range filter covering ids that also occur outside ``duplicates``, for Parquet predicate pushdown."""
    shared_ids = (
        duplicates.groupBy("id", "count")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows < count")
    )
    min_id, max_id, null_count = shared_ids.agg(
        F.min("id"), F.max("id"), count_if(col("id").isNull())
    ).first()
    in_range = col("id").between(min_id, max_id)
    return in_range | col("id").isNull() if null_count else in_range


def grade_expiring_rows(
    expiring: DataFrame, retained: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the checked columns, ``partition_day`` and ``GRADE_SCHEMA`` columns of ``expiring`` requests.

    ``times`` is the number of input rows that an output row represents. Among identical rows, one in the
    latest partition counts as the original, because it expires last. Only rows with duplicate ids are
    shuffled. A ``retained`` row matters only if it shares an id with an expiring row, so only the id
    column of ``retained`` is read until such a row is known to exist.
    """
    is_invalid = violates_any(ROW_CHECKS)
    has_duplicate_id = col("count").isNotNull()
    base_columns = [*CHECKED_COLUMNS, "partition_day", is_invalid.alias("faulty")]
    base_disposition = when(is_invalid, QUARANTINED).otherwise(CLEAN)
    unique_row_columns = [
        *base_columns,
        lit(False).alias("repeated_id"),
        base_disposition.alias("fate"),
        lit(1).alias("times"),
    ]

    duplicate_ids = workspace.materialize(
        find_duplicate_keys(expiring.union(retained), "id")
    )
    with_id_counts = skew_aware_left_join(expiring, duplicate_ids, "id")
    expiring_duplicates = workspace.materialize(
        _collapse_duplicate_rows(with_id_counts)
    )
    if expiring_duplicates.isEmpty():
        return expiring.select(*unique_row_columns)

    retained_duplicates = _collapse_duplicate_rows(
        skew_aware_left_join(
            retained.filter(_build_shared_id_filter(expiring_duplicates)),
            duplicate_ids,
            "id",
        )
    )
    all_duplicates = (
        expiring_duplicates.withColumn("leaves", lit(True))
        .union(retained_duplicates.withColumn("leaves", lit(False)))
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*REQUEST_COLUMNS).orderBy(desc_nulls_first("partition_day"))
    )
    ranked = workspace.materialize(
        all_duplicates.withColumn("originals", (row_number == 1).cast("int"))
    )
    with_version_counts = skew_aware_left_join(
        ranked.filter("leaves"),
        find_duplicate_keys(ranked.filter(~is_invalid).filter("originals = 1"), "id"),
        "id",
    )

    disposition = when(has_duplicate_id, QUARANTINED).otherwise(base_disposition)
    disposition_counts = create_map(
        disposition, col("originals"), lit(SURPLUS_COPY), col("rows") - col("originals")
    )
    graded_duplicates = with_version_counts.select(
        *base_columns,
        col("id").isNotNull().alias("repeated_id"),
        explode(disposition_counts).alias("fate", "times")
    )
    return graded_duplicates.filter("times > 0").union(
        with_id_counts.filter(~has_duplicate_id).select(*unique_row_columns)
    )
