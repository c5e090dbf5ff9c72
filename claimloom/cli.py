"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from claimloom.jobs import BATCH_JOBS, STREAMING_JOBS
from claimloom.session import build_session
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store
from claimloom.streaming.runner import Streams

_ALL_JOBS = (*BATCH_JOBS, *STREAMING_JOBS)
_CONVERTERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int: int,
    int | None: int,
    float: float,
    Fraction: Fraction,
}
_DIRECTORY_HELP = {
    "source_dir": "folder of the source tables",
    "store_dir": "folder of the derived tables",
    "landing_dir": "folder with a subfolder of arriving files per table",
}


def main(
    arguments: Sequence[str] | None = None, jobs: Sequence[Callable] = _ALL_JOBS
) -> None:
    """Run one job, and write its result to the --output directory or show its first rows."""
    options = vars(build_parser(jobs).parse_args(arguments))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session(f"claimloom {job.__name__}")
    if job in STREAMING_JOBS:
        static_tables = SourceFolder(spark, options.pop("source_dir"))
        store = Store(spark, options.pop("store_dir"))
        result = job(Streams(static=static_tables, store=store, **options))
    else:
        result = job(spark, **options)

    if output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(output)


def build_parser(jobs: Sequence[Callable] = _ALL_JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs."""
    parser = argparse.ArgumentParser(prog="claimloom", description=main.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        if job in STREAMING_JOBS:
            for name in ("source_dir", "store_dir"):
                subparser.add_argument(
                    _to_flag(name), required=True, help=_DIRECTORY_HELP[name]
                )
            _add_parameters(subparser, Streams, skipped=("static", "store"))
        else:
            _add_parameters(subparser, job, skipped=("spark",))
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def _add_parameters(
    subparser: argparse.ArgumentParser, target: Callable, skipped: Sequence[str]
) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name in skipped:
            continue
        required = parameter.default is parameter.empty
        subparser.add_argument(
            _to_flag(name),
            type=_CONVERTERS.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
            help=_DIRECTORY_HELP.get(
                name, None if required else "default: %(default)s"
            ),
        )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
