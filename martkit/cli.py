"""Command-line interface: ``python -m martkit JOB DATA_DIR [options]``.

Every public function in a job module with the signature ``(spark, data_dir, ...)`` is exposed as a
job, and its remaining parameters become command-line options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.claims import jobs as claims_jobs
from martkit.plans.commerce import jobs as commerce_jobs
from martkit.plans.market import jobs as market_jobs
from martkit.plans.racing import jobs as racing_jobs
from martkit.plans.webshop import jobs as webshop_jobs
from martkit.session import build_session
from martkit.sources.csv_files import write_csv
from martkit.streaming import claims, commerce, market, racing, webshop

BATCH_MODULES = (commerce_jobs, claims_jobs, market_jobs, racing_jobs, webshop_jobs)
STREAM_MODULES = (commerce, claims, market, racing, webshop)
JOB_MODULES = (*BATCH_MODULES, *STREAM_MODULES)

ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(typing.get_args(param_type)) - {NoneType}
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if typing.get_origin(param_type) is Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(param_type)[0]}
    else:
        kwargs = {"type": ARGUMENT_PARSERS.get(param_type, param_type)}
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="martkit", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(job_parser, parameter)
        output_group = job_parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show", type=int, default=20, help="print this many result rows"
        )
        output_group.add_argument(
            "--save", help="write the result to a new folder; as CSV if NAME.csv"
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments and print or save its result."""
    options = vars(args).copy()
    job, num_rows, output_path = (options.pop(name) for name in ("job", "show", "save"))
    result_df = job(spark, **options)
    if output_path is None:
        result_df.show(num_rows, truncate=40)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with build_session(f"martkit {args.job.__name__}") as spark:
        run_job(spark, args)
