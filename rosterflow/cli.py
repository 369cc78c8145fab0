"""Command-line interface: run a job on a data directory, apply batches of request files, or process a stream."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import SparkSession

from rosterflow.plans import (
    chats,
    fields,
    identities,
    incremental,
    members,
    models,
    reports,
    signups,
)
from rosterflow.session import build_session
from rosterflow.sources.folders import discarding_intermediates

Jobs = dict[str, Callable]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_TYPES = {
    int: int,
    int | None: int,
    float: float,
    float | None: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def discover_jobs() -> Jobs:
    """Return all jobs in ``rosterflow.plans``, keyed by name."""
    return find_jobs_in_modules(
        signups, incremental, members, fields, chats, reports, identities, models
    )


def find_jobs_in_modules(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="rosterflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.name == "model":
                subparser.add_argument(
                    option,
                    required=True,
                    type=pkgutil.resolve_name,
                    metavar="MODULE:FUNCTION",
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(option, required=True)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            else:
                parse = _OPTION_TYPES.get(parameter.annotation, str)
                subparser.add_argument(
                    option,
                    type=parse,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def run(
    spark: SparkSession, job: Callable, result_dir: str | None = None, **options
) -> None:
    """Run a job, write or show its result, and clean up its intermediate tables."""
    with discarding_intermediates(spark):
        result = job(spark, **options)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(truncate=60)


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Parse the arguments and run the selected job from ``offered``, which defaults to the built-in jobs."""
    options = vars(build_parser(offered).parse_args(argv))
    run(
        SparkSession.getActiveSession() or build_session(),
        (offered or discover_jobs())[options.pop("job")],
        **options,
    )
