"""Run a job from the command line: ``scoreloom JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from scoreloom import plans, streaming
from scoreloom.runtime import build_session
from scoreloom.sources.output import Output
from scoreloom.sources.tables import Audited


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions registered with :func:`scoreloom.plans.job`, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job and write its main output to the ``result`` table, or list ``jobs`` if none is selected."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.help:
        print(inspect.getdoc(jobs[args.job]) if args.job else parser.format_help())
    elif args.job is None:
        for name, job_func in jobs.items():
            print(f"{name:32} {inspect.getdoc(job_func).splitlines()[0]}")
    elif args.output and (args.data or args.table):
        _run(jobs[args.job], args)
    else:
        parser.error("a job needs --output, and --data or --table")


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scoreloom", description="Run a job, or list them all.", add_help=False
    )
    parser.add_argument("job", nargs="?", choices=job_names, metavar="JOB")
    parser.add_argument(
        "-h",
        "--help",
        action="store_true",
        help="show this help, or what the named job does",
    )
    inputs = parser.add_mutually_exclusive_group()
    inputs.add_argument(
        "--data",
        metavar="FOLDER",
        help="the folder that holds the input tables under their names",
    )
    inputs.add_argument(
        "--table",
        action="append",
        type=_pair,
        metavar="NAME=PATH",
        help="one input table",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="where the result and the reports go"
    )
    parser.add_argument(
        "--set",
        action="append",
        type=_pair,
        metavar="NAME=VALUE",
        help="a job's optional argument",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_setting_value(text: str) -> object:
    """Parse a JSON value such as a number, boolean or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _run(job_func: Callable[..., DataFrame], args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    job_kwargs = {name: _parse_setting_value(value) for name, value in args.set or ()}
    if "output_dir" in inspect.signature(job_func).parameters:
        job_kwargs["output_dir"] = args.output
    spark = build_session(args.master)
    writer = Output(spark, args.job, args.output)
    result_df = job_func(
        spark, Audited(args.data or dict(args.table), writer), **job_kwargs
    )
    writer.table("result", result_df).show(truncate=40)
