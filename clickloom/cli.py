"""Command-line interface: ``python -m clickloom JOB INPUT_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame

from clickloom import storage
from clickloom.models.stopping_metrics import Metric
from clickloom.plans import (
    blending,
    candidates,
    clicks,
    evaluation,
    features,
    ingest,
    refresh,
    screening,
    stacking,
    training,
)
from clickloom.session import build_session
from clickloom.streaming import clicks as click_streams
from clickloom.streaming import scores as score_streams

JOB_MODULES = (
    ingest,
    clicks,
    features,
    candidates,
    refresh,
    screening,
    training,
    evaluation,
    blending,
    stacking,
    click_streams,
    score_streams,
)

# Maps a job parameter's type annotation to argparse kwargs. Other parameters keep their defaults.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    str | Metric: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    Fraction: {"type": Fraction},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take (spark, input_dir, ...) and can be run from the CLI."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and func.__module__ == module.__name__
        if _is_job(func)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="clickloom",
        description="Run a job and store its result under OUTPUT_DIR/result.",
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir")
        for parameter in _get_job_options(job):
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            type_kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            subparser.add_argument(
                flag, default=parameter.default, required=required, **type_kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the arguments, run the selected job and write its result."""
    args = build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    result_df = job(build_session(args.master), **job_kwargs)
    storage.write_table(result_df, f"{args.output_dir}/result").show(truncate=False)


def _is_job(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters.values())
    return (
        not func.__name__.startswith("_")
        and [parameter.name for parameter in parameters[:2]] == ["spark", "input_dir"]
        and all(
            p.annotation in ARGPARSE_KWARGS_BY_TYPE or p.default is not p.empty
            for p in parameters[2:]
        )
    )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return [
        p
        for p in extra_params
        if p.name != "output_dir" and p.annotation in ARGPARSE_KWARGS_BY_TYPE
    ]
