"""Run the data lake jobs, manually or from a scheduler.

A command exits with status 0 only if its job completed in full.
"""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from roadlake.commands import COMMANDS, STREAMS
from roadlake.errors import LakeError
from roadlake.layout import Lake
from roadlake.plans.definitions import discover_queries
from roadlake.session import build_session
from roadlake.sources.database import ExternalTable

log = logging.getLogger(__name__)


def _settings(path: str) -> dict:
    """Load settings from a JSON file, which keeps passwords out of the process list."""
    try:
        return json.loads(Path(path).read_text("utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _database(path: str) -> ExternalTable:
    options = _settings(path)
    return ExternalTable(options.pop("format", "jdbc"), options)


# argparse settings for each command parameter. Parameters with a default become optional flags.
ARGUMENTS = {
    "lake": {"type": Lake, "help": "root folder or URI of the lake"},
    "tables": {"help": "folder of the raw Parquet tables"},
    "folder": {
        "help": "folder for the job's tables and checkpoints; reuse it to resume"
    },
    "arrivals": {"help": "folder or URI that holds the downloaded data.zip"},
    "year": {"type": int, "help": "year of the accident files"},
    "day": {
        "type": datetime.date.fromisoformat,
        "help": "snapshot day (default: today)",
    },
    "snapshot": {"help": "snapshot folder to format (default: the latest dated one)"},
    "bucket": {"help": "folder or URI to copy to"},
    "store": {
        "type": _settings,
        "help": "JSON file with the bucket's endpoint and credentials",
    },
    "changed_only": {
        "action": "store_true",
        "help": "skip the files that the bucket has",
    },
    "database": {
        "type": _database,
        "help": "JSON file with Spark's options for the table",
    },
    "destination": {
        "type": _database,
        "help": "JSON file with the Spark format and its options",
    },
    "bulk_bytes": {"type": int, "help": "largest size of a bulk file"},
    "job": {"choices": STREAMS},
    "kafka": {
        "type": _settings,
        "help": "JSON file with the options of the Kafka connector",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "batch_bytes": {
        "type": int,
        "help": "take files of about this total size per batch",
    },
    "topic_partitions": {
        "type": int,
        "help": "partitions to hear from before a window closes",
    },
    "alerts_per_file": {"type": int, "help": "most alerts in a file"},
    "name": {"help": "a name that the command 'queries' lists"},
    "output": {"help": "Parquet table to replace by the result"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in ``argv``, preview its result and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    command_name = args.pop("command")
    if command_name == "queries":
        for query_name, query in sorted(discover_queries().items()):
            print(f"{query_name}: {_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadlake").setLevel(logging.INFO)
    command = args.pop("run")
    preview_rows = args.pop("show")
    spark = SparkSession.getActiveSession() or build_session(f"roadlake {command_name}")
    try:
        result = command(spark, **args)
    except LakeError as error:
        log.error("%s failed: %s", command_name, error)
        return 1
    if result is not None:
        result.show(preview_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="roadlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = _summary(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(run=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            name, default = parameter.name, parameter.default
            if default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}", default=default, **ARGUMENTS[name]
                )
        subparser.add_argument(
            "--show", type=int, default=10, help="rows of the result to print"
        )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
