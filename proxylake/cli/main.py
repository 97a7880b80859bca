"""CLI entry point: parse the arguments, run the command and output its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from proxylake.cli.commands import COMMANDS
from proxylake.cli.options import CommandContext
from proxylake.jobs.daily import RunReport
from proxylake.quality.suite import Verdict
from proxylake.session import build_session

# Distinct from a crash (1) and a usage error (2), so a scheduler can skip retries for failed assertions.
EXIT_ASSERTIONS_FAILED = 3

MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_CHARS = 60


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "proxylake",
        description="Archive, test and publish the telemetry of a reverse proxy.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.action.__doc__, description=command.action.__doc__
        )
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    result = COMMANDS[options.command].action(
        CommandContext(spark or build_session(), options)
    )
    match result:
        case [_, *_]:
            print(*result, sep="\n")
        case Verdict() | RunReport():
            print(result)
            return 0 if result.passed else EXIT_ASSERTIONS_FAILED
        case DataFrame() if options.output:
            result.write.parquet(options.output)
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_CHARS)
    return 0
