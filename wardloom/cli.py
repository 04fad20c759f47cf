"""Command-line interface: ``python -m wardloom`` or ``spark-submit wardloom/__main__.py``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from wardloom.jobs import (
    addresses,
    api,
    audits,
    consolidation,
    exchange,
    identities,
    intake,
    publication,
    research,
    updates,
)
from wardloom.plans.documents import DEFAULT_URIS, Uris
from wardloom.session import build_session
from wardloom.sources import csv_files
from wardloom.sources.sinks import write_table
from wardloom.sources.tables import read_extracts_as_stored

_JOB_MODULES = (
    intake,
    consolidation,
    publication,
    api,
    exchange,
    audits,
    identities,
    addresses,
    research,
    updates,
)
# Parsers keyed by the type of an option's default. Options that default to None are directories.
_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat, type(None): str}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _publish(args: argparse.Namespace) -> None:
    spark = build_session()
    publish_args = (args.output, args.run_date)
    uris = Uris(args.identifier_system, args.extension_url)
    options = {"uris": uris, "files": args.files, "compression": args.compression}
    if args.format == "delivery":
        lines_df = csv_files.read_delivery_lines(spark, args.input)
        report = publication.publish_delivery(lines_df, *publish_args, **options)
    elif args.format == "parquet":
        extracts = read_extracts_as_stored(spark, args.input)
        report = publication.publish_extracts(extracts, *publish_args, **options)
    else:
        multiline = args.format == "multiline-csv"
        report = publication.publish_csv_extracts(
            spark, args.input, *publish_args, multiline, **options
        )
    print(
        f"{report.patients} patients and {report.rejects} rejects written to {args.output}"
    )


def _parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` strings into job arguments, using the type of each one's default."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if type(param.default) in _OPTION_PARSERS
    }
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it has {sorted(defaults)}"
            )
        options[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
    return options


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    common_options = {
        "out_dir": args.output,
        "run_date": args.run_date,
        "uris": Uris(args.identifier_system, args.extension_url),
    }
    job_params = inspect.signature(job).parameters
    options = {
        name: value for name, value in common_options.items() if name in job_params
    }
    options |= _parse_job_options(job, args.set)
    result_df = job(build_session(), args.input, **options)
    if "out_dir" not in options:
        result_df = write_table(result_df, f"{args.output}/{args.job}.parquet")
    print(f"{args.job}: {result_df.count()} rows, stored under {args.output}")


def _list(args: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder of the input files or tables")
    parser.add_argument("output", help="folder for the results")
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument("--identifier-system", default=DEFAULT_URIS.identifier_system)
    parser.add_argument("--extension-url", default=DEFAULT_URIS.extension_url)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    parser = argparse.ArgumentParser(
        "wardloom", description="Patient consolidation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="turn four extracts into Patient documents"
    )
    _add_run_options(publish_parser)
    publish_parser.add_argument(
        "--format",
        choices=["csv", "multiline-csv", "delivery", "parquet"],
        default="csv",
        help="delivery: any number of <extract>_<n>.csv files, each with its own header",
    )
    publish_parser.add_argument(
        "--files", type=int, help="number of NDJSON and of reject files"
    )
    publish_parser.add_argument(
        "--compression",
        choices=["none", "gzip"],
        default="none",
        help="of the NDJSON files",
    )
    publish_parser.set_defaults(command=_publish)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from 'list'"
    )
    _add_run_options(run_parser)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    args = parser.parse_args(argv)
    args.command(args)
