"""Command-line interface with one subcommand per job, exposing the job's keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import to_local_date
from rollbook.jobs import all_jobs
from rollbook.session import build_session, configured
from rollbook.settings import CONF_PREFIX, Settings
from rollbook.sinks.files import write_files


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data_dir, cores, result_dir, overrides = (
        options.pop(name) for name in ("job", "data_dir", "cores", "result", "set")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(cores)
    settings = {
        f"{CONF_PREFIX}run_date": str(
            vars(Settings.load(spark)).get("run_date") or _today(spark)
        )
    } | dict(overrides)
    with configured(spark, settings):
        result = all_jobs()[job](spark, data_dir, **options)
        if result_dir:
            write_files(result, result_dir, "parquet")
        else:
            result.show()


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="folder that holds the platform's tables as <name>.parquet"
    )
    common.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads instead of the submitted master",
    )
    common.add_argument(
        "--result",
        help="new folder for the job's result as Parquet; without it, some rows are shown",
    )
    common.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting",
    )

    parser = argparse.ArgumentParser(
        prog="rollbook", description="Spark jobs for a learning platform."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        text = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=text.splitlines()[0], description=text
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for ``parameter``, inferring how to parse it from the type names in its annotation."""
    converters = {
        "datetime": _parse_timestamp,
        "date": date.fromisoformat,
        "int": int,
        "float": float,
    }
    converters |= dict.fromkeys(("Layout", "Mapping"), json.loads)
    type_names = set(re.findall(r"\w+", parameter.annotation))
    if "bool" in type_names:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": next(
                (
                    converter
                    for name, converter in converters.items()
                    if name in type_names
                ),
                str,
            ),
            "nargs": "*" if type_names & {"Sequence", "BatchIds"} else None,
        }
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag,
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **kwargs,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    if name not in Settings.__annotations__:
        raise argparse.ArgumentTypeError(f"unknown setting {name}")
    return CONF_PREFIX + name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _today(spark: SparkSession) -> date:
    return (
        spark.range(1)
        .select(to_local_date(Settings.load(spark).local_zone, F.current_timestamp()))
        .first()[0]
    )
