"""Shared CLI options and the context that resolves them into runtime objects."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from proxylake.intervals import ONE_DAY, Interval
from proxylake.jobs.refresh import FullRefresh, IncrementalRefresh, RefreshStrategy
from proxylake.schemas import TABLE_SCHEMAS
from proxylake.sources.failure_log import JobRun
from proxylake.sources.lakehouse import Lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.requests import JdbcSource, RequestSource, TableSource
from proxylake.sources.stores import ParquetStore, JdbcStore

Option = Callable[[ArgumentParser], object]

JDBC_SCHEME = "jdbc:"


def option(name: str, description: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def _load_jdbc_options(file: str) -> dict[str, str]:
    """Load JDBC options from a JSON file, which keeps credentials out of the process list."""
    return {
        key: str(value)
        for key, value in json.loads(Path(file).read_text(encoding="utf-8")).items()
    }


SOURCE_OPTIONS = (
    option(
        "--source",
        "the proxy's requests: a JDBC URL or a Parquet location",
        required=True,
    ),
    option(
        "--source-table",
        "the table to read over JDBC (default: %(default)s)",
        default="requests",
    ),
    option(
        "--source-options",
        "a JSON file of JDBC options, such as the password",
        type=_load_jdbc_options,
        default={},
    ),
)
LAKE_OPTIONS = (
    option(
        "--lake",
        "the folder that holds the archive, marts, quarantine and failure log",
        required=True,
    ),
    option("--archive", "the raw archive, if it lies elsewhere"),
    option(
        "--bucket",
        "the URI of an object store bucket that holds the raw archive, under raw/requests",
    ),
    option(
        "--serving",
        "the store that the dashboard reads, if it lies elsewhere: a JDBC URL or a folder",
    ),
    option(
        "--serving-options",
        "a JSON file of JDBC options for the serving store",
        type=_load_jdbc_options,
        default={},
    ),
)
INTERVAL_OPTIONS = (
    option(
        "--start",
        "ISO date or time, included; UTC without an offset",
        required=True,
        type=datetime.fromisoformat,
    ),
    option(
        "--end",
        "ISO date or time, excluded (default: a day after the start)",
        type=datetime.fromisoformat,
    ),
)
DAY_RANGE_OPTIONS = (
    option("--first", "the first day", required=True, type=date.fromisoformat),
    option(
        "--last", "the last day, included (default: the first)", type=date.fromisoformat
    ),
)
OPTIONAL_DAY_RANGE_OPTIONS = (
    option(
        "--first",
        "the first archived day to work on (default: the earliest)",
        type=date.fromisoformat,
    ),
    option(
        "--last",
        "the last archived day to work on (default: the latest)",
        type=date.fromisoformat,
    ),
)
BEFORE_OPTION = option(
    "--before",
    "the first day to leave as it is",
    required=True,
    type=date.fromisoformat,
)
INCREMENTAL_OPTION = option(
    "--incremental",
    "read only the archived days that have changed",
    action="store_true",
)
RUN_ID_OPTION = option(
    "--run-id", "the name of this run in the failure log (default: from the clock)"
)
OUTPUT_OPTION = option(
    "--output",
    "write the whole result to this new Parquet folder instead of showing its first rows",
)


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed options for one command invocation."""

    spark: SparkSession
    options: Namespace

    @property
    def source(self) -> RequestSource:
        location = self.options.source
        if location.startswith(JDBC_SCHEME):
            return JdbcSource(
                self.spark,
                location,
                self.options.source_table,
                self.options.source_options,
            )
        return TableSource(self.table("requests", location))

    @property
    def lake(self) -> Lakehouse:
        lake = Lakehouse.under(self.spark, self.options.lake)
        serving_uri = self.options.serving
        if self.options.bucket:
            bucket_archive = RawArchive.in_bucket(
                self.spark, self.options.bucket, lake.archive.expired_root
            )
            lake = replace(lake, archive=bucket_archive)
        elif self.options.archive:
            lake = replace(
                lake, archive=replace(lake.archive, root=self.options.archive)
            )
        if serving_uri and serving_uri.startswith(JDBC_SCHEME):
            return replace(
                lake,
                serving=JdbcStore(
                    self.spark, serving_uri, self.options.serving_options
                ),
            )
        return (
            replace(lake, serving=ParquetStore(self.spark, serving_uri))
            if serving_uri
            else lake
        )

    @property
    def interval(self) -> Interval:
        return Interval(
            self.options.start, self.options.end or self.options.start + ONE_DAY
        )

    @property
    def days(self) -> Interval:
        return Interval.of_days(self.options.first, self.options.last)

    @property
    def archived_days(self) -> list[date] | None:
        """The archived days within the given bounds, or None for the whole archive."""
        first = self.options.first
        last = self.options.last
        if not first and not last:
            return None
        return [
            day
            for day in self.lake.archive.days()
            if (first or date.min) <= day <= (last or date.max)
        ]

    @property
    def archived(self) -> DataFrame:
        return self.lake.archive.read(self.archived_days)

    @property
    def refresh(self) -> RefreshStrategy:
        return (
            IncrementalRefresh(self.state("daily"))
            if self.options.incremental
            else FullRefresh()
        )

    @property
    def run(self) -> JobRun:
        job_name = self.options.command
        return (
            JobRun(job_name, self.options.run_id)
            if self.options.run_id
            else JobRun(job_name)
        )

    def state(self, job_name: str) -> str:
        """Return the directory where a job persists its state between runs."""
        return f"{self.options.lake}/state/{job_name}"

    def table(self, name: str, location: str) -> DataFrame:
        """Read Parquet files with the declared schema of the input table ``name``."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)
