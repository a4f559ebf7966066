"""Command-line interface: ``python -m rowsteward JOB --input-dir FOLDER [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from rowsteward.jobs.catalogue import JOB_GROUPS
from rowsteward.session import build_session

JobGroups = Mapping[str, Sequence[Callable]]

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    subjects: JobGroups = JOB_GROUPS,
) -> None:
    arguments = vars(build_parser(subjects).parse_args(argv))
    job = arguments.pop("job")
    result_dir = arguments.pop("result_dir")
    num_rows = arguments.pop("show")
    conf = dict(entry.split("=", 1) for entry in arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowsteward").setLevel(logging.INFO)
    result = job(spark or build_session(conf=conf), **arguments)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows, truncate=60)


def build_parser(subjects: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{group_name}:",
                *(f"  {job.__name__:<25}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for group_name, jobs in subjects.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="rowsteward", epilog=epilog, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of the jobs below"
    )
    for job in (job for jobs in subjects.values() for job in jobs):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=raw_formatter
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to show",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    is_required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        **kwargs,
        **_ARGPARSE_KWARGS_BY_TYPE[param_type],
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]
