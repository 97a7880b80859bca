"""Load historical dumps with all-string columns into the typed archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha1, struct, trim, when

from proxylake.functions.clock import date_of
from proxylake.functions.parsing import parse_dump_timestamp, parse_integer
from proxylake.jobs.upsert import assign_event_date_partition
from proxylake.operators.versions import content_digest
from proxylake.schemas import (
    REQUEST_SCHEMA,
    REQUEST_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import collect_file_paths
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

REJECTED_TABLE = "rejected_history_lines"
REJECTED_LINE_SCHEMA = build_schema(
    TABLE_SCHEMAS["request_history"], rejected_for=TEXT, dump=TEXT
)
EXPIRED_DAY_REASON = "expired day"

# Strings that represent null in a dump, and the non-nullable columns.
NULL_VALUES = ("", "NaN")
REQUIRED_COLUMNS = ("id", "created_at")


def parse_dump_lines(dump_df: DataFrame, cutoff: date = date.min) -> DataFrame:
    """Parse each line into a typed ``request`` struct, or keep its ``original`` text if it is rejected.

    ``rejected_for`` names the first column, in schema order, that fails to parse. Lines dated before
    ``cutoff`` are also rejected: expired days retain only aggregates, so reloaded lines cannot be deduplicated.
    """
    parsed_columns, rejection_reasons = [], []
    for field in REQUEST_SCHEMA:
        name, trimmed = field.name, trim(field.name)
        if field.dataType == TEXT:
            parsed_columns.append(col(name))
            continue
        if field.dataType == TIME:
            parsed_columns.append(parse_dump_timestamp(trimmed).alias(name))
        else:
            parsed_columns.append(parse_integer(trimmed, field.dataType).alias(name))
        expects_value = (
            lit(True) if name in REQUIRED_COLUMNS else ~trimmed.isin(*NULL_VALUES)
        )
        rejection_reasons.append(
            when(expects_value & col(f"request.{name}").isNull(), name)
        )
    if cutoff > date.min:
        rejection_reasons.append(
            when(date_of("request.created_at") < cutoff, EXPIRED_DAY_REASON)
        )
    parsed_df = dump_df.withColumn("request", struct(*parsed_columns)).withColumn(
        "rejected_for", coalesce(*rejection_reasons)
    )
    is_valid = col("rejected_for").isNull()
    return parsed_df.select(
        "line_no",
        "rejected_for",
        when(is_valid, col("request")).alias("request"),
        when(~is_valid, struct(*REQUEST_COLUMNS)).alias("original"),
    )


def _compute_dump_digest(dump_df: DataFrame) -> str:
    return dump_df.agg(sha1(content_digest(dump_df.columns).cast("string"))).first()[0]


def load_dump(lake: Lakehouse, dump_df: DataFrame, name: str | None = None) -> None:
    """Write valid lines to their UTC date partition and quarantine the rest with a rejection reason.

    The load replaces only the archived and quarantined rows of an earlier dump with the same ``name``.
    The name defaults to a content hash, so reloading the same dump is idempotent.
    """
    spark = dump_df.sparkSession
    archive = lake.archive.with_origins()
    name = name or _compute_dump_digest(dump_df)
    archive.finish_pending()
    with Workspace(spark, "history") as scratch:
        parsed_df = scratch.materialize(
            parse_dump_lines(dump_df, archive.cutoff())
        ).withColumn("dump", lit(name))
        is_valid = col("rejected_for").isNull()
        rejected_df = parsed_df.filter(~is_valid).select(
            "line_no", "original.*", "rejected_for", "dump"
        )
        lake.quarantine.merge(
            REJECTED_TABLE,
            rejected_df,
            ["dump"],
            create_local_dataframe(spark, build_schema(dump=TEXT), [(name,)]),
        )

        is_same_dump = col("dump").eqNullSafe(name)
        affected_files = collect_file_paths(archive.locate().filter(is_same_dump))
        valid_df = parsed_df.filter(is_valid).select("request.*", "dump", "line_no")
        archive.patch(
            affected_files,
            archive.read_files(affected_files).filter(~is_same_dump),
            assign_event_date_partition(valid_df, archive),
        )


def load_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text dump in ``data_dir`` into a new archive and return both the archived and the rejected lines."""
    lake = create_scratch_lakehouse(spark)
    load_dump(lake, read_table(spark, data_dir, "request_history"))
    rejected_df = lake.quarantine.read(REJECTED_TABLE, REJECTED_LINE_SCHEMA).select(
        "line_no", "rejected_for"
    )
    valid_df = lake.archive.with_origins().read().select("line_no", *REQUEST_COLUMNS)
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)
