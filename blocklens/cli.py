"""Command-line interface: `python -m blocklens <job> <source> [options]`.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.errors import JobError
from blocklens.ml import jobs as ml_jobs
from blocklens.plans import (
    catalog,
    change,
    exports,
    ingest,
    marts,
    places,
    quality,
    refresh,
    reporting,
    sensitivity,
    staging,
    statistics,
    steps,
)
from blocklens.session import build_session
from blocklens.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refresh,
    catalog,
    ingest,
    staging,
    marts,
    quality,
    reporting,
    exports,
    sensitivity,
    places,
    change,
    statistics,
    ml_jobs,
    streaming_jobs,
    steps,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print its first rows or write the full result to Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blocklens").setLevel(logging.INFO)

    job = JOBS[args.job]
    options = {name: getattr(args, name) for name in _options(job)}
    try:
        result_df = job(build_session(), args.source, model=_model(args), **options)
    except JobError as error:
        raise SystemExit(f"{args.job} stopped: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="folder of census tables, or a refreshed warehouse"
    )
    common.add_argument("--output", help="new folder for the whole result, as Parquet")
    common.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    settings = common.add_argument_group("model settings")
    settings.add_argument("--years", type=int, nargs="+", default=DEFAULT_MODEL.years)
    settings.add_argument(
        "--min-households", type=int, default=DEFAULT_MODEL.min_households
    )
    settings.add_argument(
        "--risk-threshold", type=float, default=DEFAULT_MODEL.scoring.threshold
    )
    components = tuple(
        component.name.upper() for component in DEFAULT_MODEL.scoring.components
    )
    settings.add_argument(
        "--weights", type=float, nargs=len(components), metavar=components
    )

    parser = argparse.ArgumentParser(
        prog="blocklens", description="Run a census job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for option, kwargs in _options(job).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def _options(job: Job) -> dict[str, dict[str, object]]:
    """Return `argparse` settings for the job's numeric, string and list keyword parameters."""
    hints = typing.get_type_hints(job)
    options = {}
    for name, default in job.__kwdefaults__.items():
        arg_type, nargs = hints[name], None
        if type(None) in typing.get_args(arg_type):
            arg_type = typing.get_args(arg_type)[0]
        if typing.get_origin(arg_type) is Sequence:
            arg_type = typing.get_args(arg_type)[0]
            nargs = "+"
        if arg_type in (int, float, str):
            help_text = None if default is None else "default: %(default)s"
            options[name] = {
                "type": arg_type,
                "nargs": nargs,
                "default": default,
                "help": help_text,
            }
    return options


def _model(args: argparse.Namespace) -> Model:
    scoring = replace(DEFAULT_MODEL.scoring, threshold=args.risk_threshold)
    return replace(
        DEFAULT_MODEL.for_years(*args.years),
        min_households=args.min_households,
        scoring=scoring.with_weights(args.weights) if args.weights else scoring,
    )
