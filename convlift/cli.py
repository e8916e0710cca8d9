"""Command-line interface: ``python -m convlift <job> --data <folder> --store <folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from convlift.plans import (
    encoding,
    evaluation,
    features,
    history,
    ingest,
    insights,
    preparation,
    samples,
    scoring,
    submissions,
    tuning,
)
from convlift.runtime import create_session
from convlift.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    insights,
    preparation,
    history,
    features,
    encoding,
    samples,
    tuning,
    submissions,
    scoring,
    evaluation,
    streaming_jobs,
)


def available_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Discover the public functions in ``modules`` that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    }


def parse_job_arguments(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    """Validate options against a job's signature, merging boosting hyperparameters into ``settings``."""
    signature = inspect.signature(job)
    arguments = dict(options)
    if "settings" in signature.parameters:
        defaults = signature.parameters["settings"].default
        arguments["settings"] = replace(
            defaults,
            **{key: arguments.pop(key) for key in asdict(defaults) if key in options},
        )
    signature.bind(SparkSession, "data_dir", **arguments)
    return arguments


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and either write its result as Parquet or show the first rows."""
    jobs = available_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    if args.store is not None:
        options["store_dir"] = args.store
    try:
        job_kwargs = parse_job_arguments(job, options)
    except (TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("convlift").setLevel(logging.INFO)
    result_df = job(create_session(), args.data, **job_kwargs)
    if args.output is None:
        result_df.show(args.rows)
    else:
        result_df.write.parquet(args.output)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="convlift", description="Ad-click conversion analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(store=None, set=[])
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        if "store_dir" in parameters:
            required = parameters["store_dir"].default is inspect.Parameter.empty
            subparser.add_argument(
                "--store",
                required=required,
                help="folder for stages, models, exports and reports",
            )
        if options := _option_names(parameters):
            help_text = f"one of {', '.join(options)}; the value is JSON or plain text"
            subparser.add_argument(
                "--set",
                action="append",
                type=_option,
                metavar="NAME=VALUE",
                help=help_text,
            )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show if there is no --output",
        )
    return parser


def _option_names(parameters: Mapping[str, inspect.Parameter]) -> list[str]:
    names = []
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            names += asdict(parameter.default) if name == "settings" else [name]
    return names


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
