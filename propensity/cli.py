"""Command-line interface: ``python -m propensity JOB --input SOURCE --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from propensity.plans import (
    comparisons,
    experiments,
    exploration,
    handover,
    ingestion,
    linear,
    neighbors,
    preparation,
    reports,
    score_log,
    splitting,
    trees,
)
from propensity.runtime import build_session
from propensity.sources.folders import Folder
from propensity.streaming import deciding, monitoring, scoring, upserting

_MODULES = (
    ingestion,
    preparation,
    splitting,
    exploration,
    neighbors,
    linear,
    trees,
    reports,
    comparisons,
    handover,
    experiments,
    score_log,
    upserting,
    scoring,
    deciding,
    monitoring,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the jobs in ``modules`` by name. A job is a public function starting with parameters ``spark, source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "source", "output")
    ]


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="propensity", description="Run one of the ready-made Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input",
            required=True,
            help="a folder of tables, one Parquet table, or CSV files",
        )
        command.add_argument(
            "--output",
            required=True,
            help="the folder for the result and the job's other files",
        )
        command.add_argument(
            "--master",
            help="a Spark master such as local[*], when not run through spark-submit",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            type_ = str if option.default is None else type(option.default)
            arg_kwargs = {"action": "store_true"} if type_ is bool else {"type": type_}
            command.add_argument(
                flag, default=option.default, help="default: %(default)s", **arg_kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, write its DataFrame to ``result`` in the output folder, and show the first rows."""
    offered = offered or discover_jobs()
    arguments = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("propensity").setLevel(logging.INFO)

    job = offered[arguments.job]
    spark = build_session(arguments.master)
    job_kwargs = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = arguments.output
    Folder(spark, arguments.output).write(
        "result", job(spark, arguments.input, **job_kwargs)
    ).show()
