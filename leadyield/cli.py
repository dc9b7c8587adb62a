"""Command-line interface to list jobs, run batch or streaming jobs, and compact tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from leadyield.jobs import JOB_GROUPS, JOBS, STREAMS
from leadyield.session import create_session
from leadyield.sources.warehouse import Warehouse
from leadyield.streaming.inputs import DEFAULT_FILES_PER_BATCH
from leadyield.terms import Period

_SOURCE_HELP = "a folder of raw tables, catalog:<database>, or mart:<folder>"
_TARGET_HELP = "the folder of the mart"

# The argparse settings for each optional job parameter.
_JOB_OPTIONS: dict[str, dict[str, Any]] = {
    "target": {"help": f"{_TARGET_HELP} (default: a new scratch folder)"},
    "period": {
        "type": Period.parse,
        "metavar": "FIRST:LAST",
        "help": "months, as 2024-01:2024-06",
    },
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the day of the snapshot",
    },
    "cut": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "where the batches are cut",
    },
    "strict": {"action": "store_true", "help": "fail if any value is unreadable"},
    "size": {"type": int, "help": "the length of each list"},
    "clusters": {"type": int, "help": "the number of clusters"},
    "topics": {"type": int, "help": "the number of topics"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exceptions propagate, resulting in a non-zero exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadyield").setLevel(logging.INFO)
    options.command(options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "leadyield", description="Sales-funnel jobs for Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(subparsers, "list", _list_jobs)
    _add_job_parsers(_add_command(subparsers, "run", _run_job))
    _add_stream_parsers(_add_command(subparsers, "stream", _follow_stream))
    compact_parser = _add_command(subparsers, "compact", _compact_table)
    compact_parser.add_argument("target", help=_TARGET_HELP)
    compact_parser.add_argument("table")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List all jobs and their descriptions."""
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:32}{_get_doc_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job and show or write its result."""
    job = JOBS[options.job]
    result = job(
        _get_session(options),
        options.source,
        **_get_supported_kwargs(options, job, _JOB_OPTIONS),
    )
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(options.rows, truncate=False)


def _follow_stream(options: argparse.Namespace) -> None:
    """Stream files from a landing folder, resuming from the last checkpoint."""
    job_factory = STREAMS[options.stream]
    warehouse = Warehouse(_get_session(options), options.target)
    job = job_factory(
        warehouse, **_get_supported_kwargs(options, job_factory, ["source"])
    )
    job.start(
        options.landing, options.files_per_batch, options.every
    ).awaitTermination()


def _compact_table(options: argparse.Namespace) -> None:
    """Compact a table's appended data and list its unused folders."""
    warehouse = Warehouse(_get_session(options), options.target)
    warehouse.compact(options.table)
    for folder in warehouse.unused_folders(options.table):
        print(folder)


def _add_job_parsers(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        parser.add_argument("source", help=_SOURCE_HELP)
        _spark, _source, *optional_parameters = inspect.signature(job).parameters
        for parameter in optional_parameters:
            parser.add_argument(
                f"--{parameter.replace('_', '-')}", **_JOB_OPTIONS[parameter]
            )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        parser.add_argument(
            "--output", help="write the result to this new folder instead"
        )
        parser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )


def _add_stream_parsers(stream_parser: argparse.ArgumentParser) -> None:
    subparsers = stream_parser.add_subparsers(
        dest="stream", required=True, metavar="STREAM"
    )
    for name, job_factory in STREAMS.items():
        parser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job_factory),
            description=_get_doc_summary(job_factory),
        )
        parser.add_argument(
            "landing", help="a folder with one subfolder of files per raw table"
        )
        parser.add_argument("target", help=_TARGET_HELP)
        if "source" in inspect.signature(job_factory).parameters:
            parser.add_argument("--source", required=True, help=_SOURCE_HELP)
        parser.add_argument(
            "--every", help='keep looking for files this often, as "1 minute"'
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
        )


def _add_command(
    subparsers: Any, name: str, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
    )
    parser.set_defaults(command=handler)
    return parser


def _get_supported_kwargs(
    options: argparse.Namespace, func: Callable, names: Iterable[str]
) -> dict[str, Any]:
    """Return the options in ``names`` that ``func`` accepts and that are not None."""
    supported = inspect.signature(func).parameters.keys() & names
    return {
        name: value
        for name in supported
        if (value := getattr(options, name)) is not None
    }


def _get_session(options: argparse.Namespace) -> SparkSession:
    return create_session(options.master)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
