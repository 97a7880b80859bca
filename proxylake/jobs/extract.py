"""Daily extraction from the source, plus read-only source previews."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from proxylake.intervals import Interval
from proxylake.outcomes import JobOutcome
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.requests import RequestSource, latest_first
from proxylake.sources.tables import open_source

# Request columns included in previews.
PREVIEW_COLUMNS = (
    "id",
    "method",
    "path",
    "status_code",
    "duration_ms",
    "upstream",
    "created_at",
)


def extract(
    source: RequestSource, archive: RawArchive, interval: Interval
) -> JobOutcome:
    """Overwrite one daily partition with that day's unmodified source rows and report row counts before and after."""
    day = interval.whole_day()
    archive.finish_pending()
    rows_before = archive.size_of(day)
    archive.replace_day(day, source.read(interval))
    return JobOutcome("archive", True, rows_before, archive.size_of(day))


def preview_source_rows(source: RequestSource, interval: Interval) -> DataFrame:
    """Return the source rows in ``interval`` in time order, with the total match count as ``rows_matched``."""
    preview_df = source.read(interval).select(*PREVIEW_COLUMNS)
    return preview_df.withColumn(
        "rows_matched", lit(preview_df.count()).cast("bigint")
    ).orderBy("created_at", "id")


def probe_source(source: RequestSource, count: int = 5) -> DataFrame:
    """Return the latest ``count`` source requests, with the table's row count as ``total_rows``."""
    position = row_number().over(Window.orderBy(*latest_first()))
    total_rows = lit(source.count()).cast("bigint")
    return source.latest(count).select(
        position.alias("position"), *PREVIEW_COLUMNS, total_rows.alias("total_rows")
    )


def extract_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 8, 18)
) -> DataFrame:
    """Extract ``day`` into a copy of the archive in ``data_dir`` and return the written partition."""
    archive = create_scratch_lakehouse(spark, archive_from=data_dir).archive
    extract(open_source(spark, data_dir), archive, Interval.of_days(day))
    return archive.read([day])


def preview_interval(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 8, 22),
    end: datetime = datetime(2026, 8, 23),
) -> DataFrame:
    """Dry-run the extract from ``start`` to ``end`` against the source in ``data_dir``."""
    return preview_source_rows(open_source(spark, data_dir), Interval(start, end))


def source_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest requests and the row count of the source in ``data_dir``."""
    return probe_source(open_source(spark, data_dir))
