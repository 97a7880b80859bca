"""CLI subcommands. Each handler's docstring is used as its help text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from proxylake.cli.catalog import (
    MODELS,
    REPORTS,
    STREAMS,
    read_stream_input,
    build_stream_job,
)
from proxylake.cli.options import (
    BEFORE_OPTION,
    DAY_RANGE_OPTIONS,
    INCREMENTAL_OPTION,
    INTERVAL_OPTIONS,
    LAKE_OPTIONS,
    OPTIONAL_DAY_RANGE_OPTIONS,
    OUTPUT_OPTION,
    RUN_ID_OPTION,
    SOURCE_OPTIONS,
    CommandContext,
    Option,
    option,
)
from proxylake.functions.clock import partition_date
from proxylake.jobs import (
    backfill,
    daily,
    extract,
    history,
    inventory,
    masking,
    reruns,
    retention,
    upkeep,
    upsert,
)
from proxylake.learning.forecast import forecast_hourly_requests
from proxylake.outcomes import JobOutcome
from proxylake.plans import publishing, staging
from proxylake.quality import alerts, audits, declared, freshness, gates
from proxylake.quality.suite import Verdict, log_failed_days
from proxylake.sources.archive import Archive
from proxylake.sources.inherited import read_legacy_archive

CommandHandler = Callable[
    [CommandContext],
    DataFrame | Verdict | daily.RunReport | list[JobOutcome] | list[str] | None,
]


@dataclass(frozen=True)
class Command:
    action: CommandHandler
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


def _input_option(description: str) -> Option:
    return option("--input", description, required=True)


_RERUN_OPTIONS = (
    option("--runs", "Parquet files that describe the extraction runs", required=True),
    _input_option("Parquet files of the rows that the runs fetched"),
)
_FEED_OPTION = _input_option("Parquet files of the change feed")
_MODEL_OPTIONS = (
    option("name", "the model", choices=MODELS),
    option("--model", "the folder of the model", required=True),
)


@command(
    "daily",
    *SOURCE_OPTIONS,
    *LAKE_OPTIONS,
    *INTERVAL_OPTIONS,
    INCREMENTAL_OPTION,
    RUN_ID_OPTION,
)
def _daily(call: CommandContext) -> daily.RunReport:
    """Extract one day, build the marts, test, and publish if every assertion passes."""
    return daily.run_day(call.source, call.lake, call.interval, call.run, call.refresh)


@command("extract", *SOURCE_OPTIONS, *LAKE_OPTIONS, *INTERVAL_OPTIONS)
def _extract(call: CommandContext) -> list[JobOutcome]:
    """Overwrite one daily archive partition with the source rows for that day."""
    return [extract.extract(call.source, call.lake.archive, call.interval)]


@command("build", *LAKE_OPTIONS, INCREMENTAL_OPTION)
def _build(call: CommandContext) -> None:
    """Build the four marts from the archive."""
    call.refresh.build(call.lake)


@command("test", *LAKE_OPTIONS, INCREMENTAL_OPTION)
def _test(call: CommandContext) -> Verdict:
    """Run the 17 assertions on the archive and the built marts."""
    return call.refresh.test(call.lake)


@command("publish", *LAKE_OPTIONS)
def _publish(call: CommandContext) -> list[JobOutcome]:
    """Copy the built marts to the serving store, without testing them."""
    return publishing.publish(call.lake)


@command("served-columns", *LAKE_OPTIONS, OUTPUT_OPTION)
def _served_columns(call: CommandContext) -> DataFrame:
    """List the columns and types of the serving tables exposed to the dashboard."""
    return publishing.describe_serving_columns(call.lake.serving)


@command("publish-clean-rows", *LAKE_OPTIONS, OUTPUT_OPTION)
def _publish_clean_rows(call: CommandContext) -> DataFrame:
    """Quarantine invalid archive rows and publish marts built from the valid rows."""
    return gates.publish_clean_rows(call.lake.archive.read(), call.lake)


@command("publish-clean-days", *LAKE_OPTIONS, RUN_ID_OPTION, OUTPUT_OPTION)
def _publish_clean_days(call: CommandContext) -> DataFrame:
    """Publish marts for the days that pass validation, and log the excluded days."""
    return gates.publish_passing_days(call.lake.archive.read(), call.lake, call.run)


@command("pending", *LAKE_OPTIONS, OUTPUT_OPTION)
def _pending(call: CommandContext) -> DataFrame:
    """List the mart rows that publishing would add, remove or change."""
    return publishing.find_pending_changes(call.lake)


@command("dashboard", *LAKE_OPTIONS, OUTPUT_OPTION)
def _dashboard(call: CommandContext) -> DataFrame:
    """Read the data points for the dashboard widgets from the serving store."""
    return publishing.build_dashboard_widgets(call.lake.serving)


@command("probe", *SOURCE_OPTIONS, OUTPUT_OPTION)
def _probe(call: CommandContext) -> DataFrame:
    """Show the source's five latest requests and its size."""
    return extract.probe_source(call.source)


@command("preview", *SOURCE_OPTIONS, *INTERVAL_OPTIONS, OUTPUT_OPTION)
def _preview(call: CommandContext) -> DataFrame:
    """Show the source rows within an interval."""
    return extract.preview_source_rows(call.source, call.interval)


@command("backfill", *SOURCE_OPTIONS, *LAKE_OPTIONS, *DAY_RANGE_OPTIONS, OUTPUT_OPTION)
def _backfill(call: CommandContext) -> DataFrame:
    """Extract a date range, then verify the written partitions against the source."""
    return backfill.backfill(
        call.source, call.lake.archive, call.options.first, call.options.last
    )


@command("catch-up", *SOURCE_OPTIONS, *LAKE_OPTIONS, OUTPUT_OPTION)
def _catch_up(call: CommandContext) -> DataFrame:
    """Extract the days missing from the archive and refresh its latest partitions."""
    return backfill.catch_up(call.source, call.lake.archive)


@command("apply-reruns", *LAKE_OPTIONS, *_RERUN_OPTIONS, OUTPUT_OPTION)
def _apply_reruns(call: CommandContext) -> DataFrame:
    """Overwrite each re-run day with the rows from its last successful extract."""
    runs_df = call.table("extract_runs", call.options.runs)
    extracted_df = call.table("extract_rows", call.options.input)
    return reruns.apply_runs(call.lake.archive, runs_df, extracted_df)


@command("merge-feed", *LAKE_OPTIONS, _FEED_OPTION)
def _merge_feed(call: CommandContext) -> None:
    """Upsert late-arriving and corrected requests into the archive by id."""
    upsert.merge_feed(call.lake, call.table("request_feed", call.options.input))


@command(
    "load-dump",
    *LAKE_OPTIONS,
    _input_option(
        "Parquet files of numbered lines in which every request column is text"
    ),
    option(
        "--name",
        "replace what an earlier dump of this name loaded (default: a digest of the content)",
    ),
)
def _load_dump(call: CommandContext) -> None:
    """Load a text dump into the archive, and quarantine invalid lines."""
    history.load_dump(
        call.lake, call.table("request_history", call.options.input), call.options.name
    )


@command(
    "import-archive",
    *LAKE_OPTIONS,
    _input_option("the root of a year/month/day archive that another tool wrote"),
)
def _import_archive(call: CommandContext) -> None:
    """Import a legacy archive with schema drift across its daily partitions."""
    call.lake.archive.load(
        read_legacy_archive(Archive(call.spark, call.options.input)), partition_date()
    )


@command("compact", *LAKE_OPTIONS, *OPTIONAL_DAY_RANGE_OPTIONS, OUTPUT_OPTION)
def _compact(call: CommandContext) -> DataFrame:
    """Move rows to their correct partitions, drop exact duplicates and compact small files."""
    return upkeep.compact(call.lake.archive, call.archived_days)


@command("repair", *LAKE_OPTIONS)
def _repair(call: CommandContext) -> list[str]:
    """Complete an interrupted rewrite, and print the orphaned directories that can be deleted."""
    call.lake.archive.finish_pending()
    return call.lake.archive.leftovers()


@command("mask", *LAKE_OPTIONS, BEFORE_OPTION)
def _mask(call: CommandContext) -> list[str]:
    """Irreversibly mask IP addresses, query strings and user agents in old partitions. Print orphaned directories."""
    masking.mask_clients(call.lake.archive, call.options.before)
    return call.lake.archive.leftovers()


@command("expire", *LAKE_OPTIONS, BEFORE_OPTION)
def _expire(call: CommandContext) -> list[str]:
    """Aggregate old partitions to preserve mart history, and print the directories that can then be deleted."""
    archive = call.lake.archive
    return [
        *map(archive.folder, retention.expire(call.lake, call.options.before)),
        *archive.leftovers(),
    ]


@command("inventory", *LAKE_OPTIONS, OUTPUT_OPTION)
def _inventory(call: CommandContext) -> DataFrame:
    """List the archive's partitions with their row count, file count and size."""
    return inventory.build_inventory(call.lake.archive).orderBy("folder")


@command("read", *LAKE_OPTIONS, *INTERVAL_OPTIONS, OUTPUT_OPTION)
def _read(call: CommandContext) -> DataFrame:
    """Read the staged requests in a time range."""
    return staging.read_range(call.lake.archive, call.interval)


@command("reconcile", *SOURCE_OPTIONS, *LAKE_OPTIONS, *DAY_RANGE_OPTIONS, OUTPUT_OPTION)
def _reconcile(call: CommandContext) -> DataFrame:
    """Reconcile the archive with the source at row level for a date range."""
    return audits.reconcile(
        call.source.read(call.days), call.lake.archive.read(call.days.days())
    )


@command(
    "restatement", *SOURCE_OPTIONS, *LAKE_OPTIONS, *DAY_RANGE_OPTIONS, OUTPUT_OPTION
)
def _restatement(call: CommandContext) -> DataFrame:
    """Show the hourly traffic that backfilling a date range would change."""
    return audits.find_restated_hours(
        call.source.read(call.days), call.lake.archive.read(call.days.days())
    )


@command("arrivals", _FEED_OPTION, OUTPUT_OPTION)
def _arrivals(call: CommandContext) -> DataFrame:
    """Measure request arrival lag, to size the lookback window for re-runs."""
    return freshness.compute_arrival_lags(
        call.table("request_feed", call.options.input)
    )


@command("anomalies", *LAKE_OPTIONS, *DAY_RANGE_OPTIONS, OUTPUT_OPTION)
def _anomalies(call: CommandContext) -> DataFrame:
    """Score hourly request volume in a date range against a baseline of comparable hours."""
    return freshness.score_hourly_volume(call.lake.archive.read(), call.days)


@command("test-days", *LAKE_OPTIONS, *OPTIONAL_DAY_RANGE_OPTIONS, RUN_ID_OPTION)
def _test_days(call: CommandContext) -> None:
    """Test each archived day independently, and log every failed assertion."""
    log_failed_days(call.archived, call.lake.failures, call.run)


@command(
    "test-rules",
    *LAKE_OPTIONS,
    *OPTIONAL_DAY_RANGE_OPTIONS,
    _input_option("Parquet files of the declared rules"),
    OUTPUT_OPTION,
)
def _test_rules(call: CommandContext) -> DataFrame:
    """Run declarative data quality rules on the archive."""
    return declared.run_rules(
        call.archived, call.table("check_rules", call.options.input)
    )


@command(
    "load-alerts",
    *LAKE_OPTIONS,
    _input_option("text files with one JSON alert per line"),
)
def _load_alerts(call: CommandContext) -> None:
    """Load a failure log into a table, and quarantine malformed lines."""
    alerts.load_alerts(call.spark.read.text(call.options.input).toDF("line"), call.lake)


@command(
    "report",
    option("name", "the report", choices=REPORTS),
    *LAKE_OPTIONS,
    *OPTIONAL_DAY_RANGE_OPTIONS,
    OUTPUT_OPTION,
)
def _report(call: CommandContext) -> DataFrame:
    """Run a report on the archive."""
    return REPORTS[call.options.name](call.archived)


@command("forecast", *LAKE_OPTIONS, *DAY_RANGE_OPTIONS, OUTPUT_OPTION)
def _forecast(call: CommandContext) -> DataFrame:
    """Train on a date range, and forecast each upstream's hourly requests for the following week."""
    return forecast_hourly_requests(call.lake.archive.read(), call.days)


@command("train", *_MODEL_OPTIONS, *LAKE_OPTIONS, *OPTIONAL_DAY_RANGE_OPTIONS)
def _train(call: CommandContext) -> None:
    """Train a model on archived requests, and save it to a new directory."""
    train, _ = MODELS[call.options.name]
    train(call.archived, call.options.model)


@command(
    "score", *_MODEL_OPTIONS, *LAKE_OPTIONS, *OPTIONAL_DAY_RANGE_OPTIONS, OUTPUT_OPTION
)
def _score(call: CommandContext) -> DataFrame:
    """Score archived requests with a saved model."""
    _, score = MODELS[call.options.name]
    return score(call.archived, call.options.model)


@command(
    "stream",
    option("name", "the streaming job", choices=STREAMS),
    *LAKE_OPTIONS,
    _input_option("the folder in which files land"),
    option(
        "--every",
        "keep running, with a batch this often, such as '1 minute' (default: catch up, then stop)",
    ),
)
def _stream(call: CommandContext) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    name, lake = call.options.name, call.lake
    state_dir = call.state(name)
    stream_df = read_stream_input(name, lake, call.options.input)
    build_stream_job(name, lake, state_dir).start(
        stream_df, f"{state_dir}/checkpoint", call.options.every
    ).awaitTermination()
