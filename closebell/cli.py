"""Command-line interface with one subcommand per entry point and an option for each of its parameters."""

import argparse
import datetime as dt
from collections.abc import Sequence

from closebell import commands
from closebell.plans.analyses import ANALYSES
from closebell.queries.catalog import all_queries
from closebell.subcommands import parser_for, run_command

COMMANDS = (
    commands.nightly,
    commands.ingest,
    commands.features,
    commands.signals,
    commands.health,
    commands.latest_report,
    commands.backfill_history,
    commands.apply_corrections,
    commands.catch_up_features,
    commands.backfill_features,
    commands.refresh_features,
    commands.rebuild_signals,
    commands.repair_manifests,
    commands.export_manifests,
    commands.retire,
    commands.compact,
    commands.upgrade_features,
    commands.validate_bars,
    commands.bar_history,
    commands.import_tables,
    commands.stream_ingest,
    commands.stream,
    commands.analyze,
    commands.query,
)

OPTIONS = {
    "root": {"help": "root folder of the lake"},
    "archive": {"help": "root folder of the archive lake"},
    "universe": {"help": "text file with one ticker per line"},
    "run_date": {
        "help": "date of the run, as YYYY-MM-DD",
        "type": dt.date.fromisoformat,
    },
    "since": {"help": "first date, as YYYY-MM-DD", "type": dt.date.fromisoformat},
    "source": {"help": "folder to read"},
    "out": {"help": "folder to write"},
    "calendar": {"help": "Parquet table of each exchange's trading days"},
    "benchmark": {"help": "ticker of the benchmark index"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of ending when caught up"
    },
    "by_ticker": {"help": "write one folder per ticker", "action": "store_true"},
    "untyped": {
        "help": "read files whose column types differ from one to the next",
        "action": "store_true",
    },
    "table": {"help": "the live table", "choices": list(commands.LIVE_TABLES)},
    "analysis": {
        "help": "one of: %(choices)s",
        "choices": list(ANALYSES),
        "metavar": "NAME",
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(all_queries()),
        "metavar": "NAME",
    },
}


def build_parser() -> argparse.ArgumentParser:
    return parser_for(
        "closebell", "Jobs for a lake of end-of-day market data.", COMMANDS, OPTIONS
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)
