"""Command-line interface. Each public job function is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from textwrap import shorten
from types import NoneType, UnionType
from typing import get_args

from tallyhouse import operations
from tallyhouse.analytics import jobs as analytics_jobs
from tallyhouse.cleaning import jobs as cleaning_jobs
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.session import create_spark_session
from tallyhouse.shop import jobs as shop_jobs
from tallyhouse.staff import files as staff_files
from tallyhouse.staff import jobs as staff_jobs
from tallyhouse.warehouse import jobs as warehouse_jobs
from tallyhouse.warehouse.model import Settings


def get_public_functions(*modules) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


TABLE_JOBS = get_public_functions(
    warehouse_jobs, analytics_jobs, cleaning_jobs, quality_jobs, shop_jobs, staff_jobs
)
COMMANDS = {**get_public_functions(operations, staff_files), **TABLE_JOBS}


def _json_file(path: str) -> list | dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        [annotation] = [
            member for member in get_args(annotation) if member is not NoneType
        ]
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence[str]: {"nargs": "*"},
        Sequence[Mapping]: {"type": _json_file, "metavar": "JSON_FILE"},
        Settings: {
            "type": lambda path: Settings(**_json_file(path)),
            "metavar": "JSON_FILE",
        },
    }
    return kwargs_by_type.get(annotation, {"type": annotation})


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the whole result as Parquet in this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _spark_param, dir_param, *option_params = inspect.signature(
            function
        ).parameters.values()
        subparser.add_argument(dir_param.name)
        for param in option_params:
            has_default = param.default is not param.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=not has_default,
                default=argparse.SUPPRESS,
                help=(
                    shorten(f"default: {param.default}", 80)
                    if has_default and param.default is not None
                    else None
                ),
                **_get_argparse_kwargs(param.annotation),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run a command and return its exit code: 1 if it reports a failure, otherwise 0."""
    args = vars(build_parser(commands).parse_args(argv))
    master, conf_entries, save_path, num_rows, command = map(
        args.pop, ("master", "conf", "save", "show", "command")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = create_spark_session(
        master, dict(entry.split("=", 1) for entry in conf_entries)
    )
    try:
        result_df, exit_code = commands[command](spark, **args), 0
    except operations.Unsuccessful as error:
        result_df, exit_code = error.report, 1
    if result_df is None:
        return exit_code
    if save_path:
        result_df.write.parquet(save_path, "error")
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=False)
    return exit_code
