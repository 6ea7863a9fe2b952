"""Command-line interface for listing and running queries, jobs and streams."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from crossfoot.catalog import Entrypoint, discover_entrypoints
from crossfoot.clock import now
from crossfoot.policy import DailyJobConfig
from crossfoot.session import build_session
from crossfoot.sources.reports import EXPORT_FORMATS, export_report

# Options forwarded to the entrypoint parameter of the same name.
_FORWARDED_OPTIONS = (
    "output_dir",
    "as_of",
    "first_day",
    "last_day",
    "run_id",
    "ordered",
    "rules_file",
)
_RULE_OPTIONS = tuple(field.name for field in fields(DailyJobConfig))


def _parse_local_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "the tables' timestamps have no zone, so give a time without one"
        )
    return timestamp


def _build_parser(entrypoint_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crossfoot", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name everything that can be run")
    run = subparsers.add_parser("run", help="run a query, job or stream")
    run.add_argument("name", choices=entrypoint_names, metavar="NAME")
    run.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables, or catalog:<namespace>",
    )
    run.add_argument(
        "--output-dir",
        help="where a job or stream keeps its tables; without it they are discarded",
    )
    run.add_argument(
        "--as-of",
        type=_parse_local_datetime,
        help="the run's clock, like 2024-01-30T18:00 (default: now)",
    )
    run.add_argument(
        "--first-day", type=date.fromisoformat, help="first day of a backfill"
    )
    run.add_argument(
        "--last-day", type=date.fromisoformat, help="last day of a backfill"
    )
    run.add_argument(
        "--run-id",
        help="name of a reconciliation run, so that a retry replaces its audit entry",
    )
    run.add_argument(
        "--ordered",
        action="store_true",
        default=None,
        help="sort the extract, latest first",
    )
    run.add_argument("--rules-file", help="JSON list of the quality rules to check")
    run.add_argument(
        "--threshold-days", type=int, help="days after which a settlement is late"
    )
    run.add_argument(
        "--z-threshold",
        type=float,
        help="standard deviations beyond which an amount is an outlier",
    )
    run.add_argument(
        "--null-safe",
        action="store_true",
        default=None,
        help="reconcile null like any other value",
    )
    run.add_argument(
        "--fill-gaps",
        action="store_true",
        default=None,
        help="list days without rows in the trend",
    )
    run.add_argument(
        "--export-dir",
        help="write the returned rows to this folder instead of showing the first of them",
    )
    run.add_argument(
        "--format",
        choices=list(EXPORT_FORMATS),
        default="parquet",
        help="file format of the export",
    )
    return parser


def _build_kwargs(
    entrypoint: Entrypoint, args: argparse.Namespace, parser: argparse.ArgumentParser
) -> dict:
    parameters = inspect.signature(entrypoint).parameters
    kwargs = {
        name: value
        for name in _FORWARDED_OPTIONS + _RULE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    for name in (
        kwargs.keys()
        - parameters.keys()
        - set(_RULE_OPTIONS if "rules" in parameters else ())
    ):
        parser.error(f"{args.name} does not take --{name.replace('_', '-')}")
    if rule_overrides := {
        name: kwargs.pop(name) for name in _RULE_OPTIONS if name in kwargs
    }:
        kwargs["rules"] = DailyJobConfig(**rule_overrides)
    if "as_of" in parameters:
        kwargs.setdefault("as_of", now())
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    entrypoints = discover_entrypoints()
    parser = _build_parser(list(entrypoints))
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:29}{inspect.getdoc(func).splitlines()[0]}"
                for name, func in entrypoints.items()
            )
        )
        return

    entrypoint = entrypoints[args.name]
    kwargs = _build_kwargs(entrypoint, args, parser)
    if "as_of" in kwargs:
        print(f"Running {args.name} with --as-of {kwargs['as_of'].isoformat()}")
    if "output_dir" in inspect.signature(entrypoint).parameters and not args.output_dir:
        print("This is a trial run: without --output-dir, what it writes is discarded.")
    result = entrypoint(
        build_session(f"crossfoot {args.name}"), args.data_dir, **kwargs
    )
    if args.export_dir:
        print("Wrote", export_report(result, args.export_dir, args.name, args.format))
    else:
        result.show(50, truncate=40)
