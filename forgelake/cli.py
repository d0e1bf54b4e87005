"""Command-line interface: ``python -m forgelake JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from forgelake.plans import preparation
from forgelake.session import build_session
from forgelake.sources.lake import Lake

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "gold",
    "quality",
    "analytics",
    "graph",
    "sketches",
    "models",
    "streaming",
)
_COMMON_PARAMETERS = ("spark", "data_dir", "lake")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every package's ``jobs`` module, keyed by name."""
    return get_public_functions(
        *(import_module(f"forgelake.{package}.jobs") for package in _PACKAGES)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single event lake job."""
    run_command({**get_public_functions(preparation), **discover_jobs()}, argv)


def run_command(jobs: dict[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and show its result or write it as Parquet."""
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forgelake").setLevel(logging.INFO)

    spark = build_session(args["master"], dict(args["conf"]))
    job = jobs[args["job"]]
    storage_options = dict(args["storage_option"])
    job_kwargs = {
        parameter.name: args[parameter.name] for parameter in _get_job_parameters(job)
    }
    if args.get("lake"):
        job_kwargs["lake"] = Lake.at(spark, args["lake"], storage_options)
    result = job(spark, args["data"], **job_kwargs)

    if args["output"]:
        result.write.options(**storage_options).parquet(
            args["output"], mode="errorifexists"
        )
    else:
        result.printSchema()
        result.show(args["show"], truncate=60)


def get_public_functions(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forgelake", description="Run a job and show or store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        _add_job_options(subparser, job)
        _add_common_options(subparser)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    lake_parameter = inspect.signature(job).parameters.get("lake")
    if lake_parameter and lake_parameter.default is None:
        parser.add_argument(
            "--lake",
            help="root of the lake (default: a new one in spark.checkpoint.dir)",
        )
    elif lake_parameter:
        parser.add_argument("--lake", required=True, help="root of the lake")
    for parameter in _get_job_parameters(job):
        flag = f"--{parameter.name.replace('_', '-')}"
        kwargs = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **kwargs)
        else:
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    kwargs = {
        "type": lambda arg: arg.partition("=")[::2],
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", help="Spark setting; may be repeated", **kwargs)
    parser.add_argument(
        "--storage-option",
        help="setting to reach the lake and the output; may be repeated",
        **kwargs,
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _COMMON_PARAMETERS
    ]


def _get_argument_options(kind: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for parsing a parameter of the given type."""
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(kind, UnionType):
        return _get_argument_options(get_args(kind)[0])
    if get_origin(kind) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(kind)[0])}
    return {"type": date.fromisoformat if kind is date else kind}
