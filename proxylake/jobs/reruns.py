"""Apply extract reruns so that each daily partition holds the output of its latest successful run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from proxylake.functions.clock import date_of, is_whole_day
from proxylake.jobs.inventory import count_rows_by_partition, with_stored_totals
from proxylake.schemas import BIGINT, DATE, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.tables import read_table


def get_latest_successful_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest successful run per ``run_day``, ignoring runs that do not cover exactly one full day."""
    is_eligible = (col("state") == "success") & is_whole_day(
        "data_interval_start", "data_interval_end"
    )
    return (
        runs_df.filter(is_eligible)
        .groupBy(date_of("data_interval_start").alias("run_day"))
        .agg(F.max("run_seq").alias("run_seq"))
    )


def apply_runs(
    archive: RawArchive, runs_df: DataFrame, extracted_df: DataFrame
) -> DataFrame:
    """Overwrite each rerun partition with the rows of its latest successful run and return totals for every day.

    A later run fully supersedes earlier ones, so only the latest runs are written, all in a single job.
    """
    spark = archive.spark
    archive.finish_pending()
    counts_before = count_rows_by_partition(archive)
    run_seq_by_day = dict(get_latest_successful_runs(runs_df).collect())
    latest_runs_df = create_local_dataframe(
        spark, build_schema(run_day=DATE, run_seq=BIGINT), run_seq_by_day.items()
    )
    archive.replace_days(
        run_seq_by_day.keys(),
        extracted_df.join(latest_runs_df, "run_seq"),
        col("run_day"),
    )

    report_rows = [
        (day, run_seq_by_day.get(day), counts_before.get(day, 0))
        for day in counts_before.keys() | run_seq_by_day.keys()
    ]
    schema = build_schema(day=DATE, applied_run_seq=BIGINT, rows_before=BIGINT)
    return with_stored_totals(
        create_local_dataframe(spark, schema, report_rows), archive
    )


def apply_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extract reruns in ``data_dir`` to a copy of its archive."""
    return apply_runs(
        create_scratch_lakehouse(spark, archive_from=data_dir).archive,
        read_table(spark, data_dir, "extract_runs"),
        read_table(spark, data_dir, "extract_rows"),
    )
