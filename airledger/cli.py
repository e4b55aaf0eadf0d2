"""Command-line interface, generated from the function signatures in `commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import SparkSession

from airledger.commands import COMMANDS
from airledger.session import start_session
from airledger.sources.export import Export
from airledger.store import Store

# Parameters of these types are passed as paths and instantiated after the Spark session starts.
DIRECTORY_TYPES = (Store, Export)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session()
    for name, parameter in inspect.signature(command).parameters.items():
        param_type = _get_parameter_type(parameter)
        if param_type is SparkSession:
            arguments[name] = spark
        elif param_type in DIRECTORY_TYPES and arguments[name] is not None:
            arguments[name] = param_type(spark, arguments[name])
    command(**arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, mapping keyword-only parameters to options."""
    parser = argparse.ArgumentParser(
        prog="airledger", description="Air-quality data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if _get_parameter_type(parameter) is not SparkSession:
                _add_argument(subparser, parameter)
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


CONVERTERS: dict[Any, Callable] = {
    int: int,
    date: date.fromisoformat,
    datetime: instant,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _get_parameter_type(parameter)
    option = "--" + parameter.name.replace("_", "-")
    choices = get_args(param_type) if get_origin(param_type) is Literal else None
    kwargs = {"type": CONVERTERS.get(param_type, str), "choices": choices}
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True, **kwargs)
    else:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return a parameter's type annotation, unwrapping optional types."""
    if get_origin(parameter.annotation) in (Union, UnionType):
        return next(
            type_arg
            for type_arg in get_args(parameter.annotation)
            if type_arg is not NoneType
        )
    return parameter.annotation
