"""Command-line interface: ``python -m aislewise JOB --data-dir DIR [options]``. Options come from job signatures."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from aislewise import plans, streaming
from aislewise.session import build_session
from aislewise.sources.outputs import Outputs

JobRegistry = dict[str, Callable[..., DataFrame]]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def get_all_jobs() -> JobRegistry:
    """Return all batch and streaming jobs, keyed by name."""
    subpackages = [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]
    packages = [
        *[
            importlib.import_module(f"{plans.__name__}.{subpackage}")
            for subpackage in subpackages
        ],
        streaming,
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Retail and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="publish the result here as Parquet instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run one job, then write its result or show its first rows."""
    jobs = jobs or get_all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name = args.pop("job")
    result_dir = args.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    spark = build_session()
    result_df = jobs[job_name](spark, **args)
    if result_dir:
        Outputs(spark, result_dir).write_table(job_name, result_df)
    else:
        result_df.show(truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if typing.get_origin(arg_type) is tuple:
        kwargs["nargs"] = "+"
    if typing.get_origin(arg_type) in (tuple, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _PARSERS.get(arg_type, arg_type)
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
