"""CLI that exposes each job and command as a subcommand, with options derived from its signature."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from epiloom import commands
from epiloom.session import build_session
from epiloom.sources.warehouse import MissingTable, Warehouse

JOB_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "learning",
)

_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
    datetime.date | None: datetime.date.fromisoformat,
}
_HELP = {
    "data_dir": "folder that holds the input tables",
    "output": "root folder of the warehouse (default: a new one under spark.checkpoint.dir)",
    "warehouse": "root folder of the warehouse",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs, keyed by name: public `(spark, data_dir, ...) -> DataFrame` functions."""
    candidates = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"epiloom.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            candidates |= find_public_functions(
                importlib.import_module(module.name), "spark", "data_dir"
            )
    return {
        name: job
        for name, job in candidates.items()
        if job.__annotations__["return"] is DataFrame
    }


def build_parser(
    functions: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to all commands and jobs."""
    parser = argparse.ArgumentParser(prog="epiloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (
        functions or find_public_functions(commands, "warehouse") | jobs()
    ).items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    """Run a subcommand and print the first rows of its result or save it in full as Parquet."""
    options = vars(build_parser(functions).parse_args(argv))
    function, master, save_path, num_rows = map(
        options.pop, ("function", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("epiloom").setLevel(logging.INFO)

    spark = build_session(master)
    first_arg = (
        Warehouse(spark, options.pop("warehouse")) if "warehouse" in options else spark
    )
    try:
        result = function(first_arg, **options)
    except (MissingTable, ValueError) as exc:
        raise SystemExit(f"epiloom: {exc}") from exc
    if not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)


def find_public_functions(
    module: ModuleType, *leading_params: str
) -> dict[str, Callable]:
    """Return public functions defined in `module` whose signatures start with `leading_params`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[: len(leading_params)]
        == leading_params
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    help_text = _HELP.get(name, "default: %(default)s")
    if default is parameter.empty:
        parser.add_argument(name, help=_HELP.get(name))
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        parser.add_argument(flag, action=action, default=default, help=help_text)
    else:
        arg_type = _ARGUMENT_PARSERS.get(parameter.annotation, str)
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)
