"""Command-line interface: ``cardtrail list`` and ``cardtrail run JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from cardtrail.plans import (
    charges,
    features,
    loading,
    models,
    preparation,
    profiling,
    samples,
    scores,
    streams,
    study,
    updates,
)
from cardtrail.session import get_spark

_JOB_MODULES = (
    loading,
    profiling,
    charges,
    features,
    samples,
    scores,
    preparation,
    models,
    study,
    updates,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """List the jobs in ``offered`` (default: ``get_jobs()``), or run one and show or write its result."""
    offered = offered or get_jobs()
    parser = _build_parser(list(offered))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in offered.items():
            print(
                f"{name:{max(map(len, offered))}}  {inspect.getdoc(job).splitlines()[0]}"
            )
        return

    job = offered[args.job]
    settings = dict(args.settings)
    if unknown_params := settings.keys() - _get_configurable_params(job):
        valid_params = ", ".join(_get_configurable_params(job)) or "none"
        parser.error(
            f"{args.job} has no setting {', '.join(sorted(unknown_params))}; it has {valid_params}"
        )
    if args.store:
        if "store" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} stores nothing; use --output to keep its result")
        settings["store"] = args.store

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(get_spark(args.master), args.data, **settings)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _get_configurable_params(job: Callable[..., DataFrame]) -> list[str]:
    """Return the names of the job parameters that can be set from a string or JSON value."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if isinstance(parameter.default, (int, float, Sequence))
    ]


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardtrail", description="Card-transaction analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=names, metavar="JOB", help="one of the names that 'list' prints"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--store",
        help="the folder in which the job keeps its tables and models, and resumes from",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the result is shown",
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job, such as width=7d or folds=5; lists are written as JSON",
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=30,
        help="how many rows to show (default: %(default)s)",
    )
    run_parser.add_argument(
        "--master",
        help="the Spark master, such as local[8], unless spark-submit sets it",
    )
    return parser
