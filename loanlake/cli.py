"""Command-line interface for running a data lake job or querying a directory of input tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanlake.catalog import all_queries
from loanlake.commands import Commands, Tables, all_commands
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.session import build_session
from loanlake.storage import files
from loanlake.streaming import runner


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanlake").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    first_arg = spark if args.command == "query" else Commands(spark, args.rules)
    kwargs = {
        param.name: getattr(args, param.name) for param in _parameters(args.function)
    }
    _deliver(spark, args.function(first_arg, **kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a nested ``query`` subcommand per query."""
    parser = argparse.ArgumentParser(prog="loanlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, method in all_commands().items():
        command_parser = _add_command(subparsers, name.replace("_", "-"), method)
        command_parser.add_argument("--rules", **_infer_option_kwargs(DEFAULT_RULES))
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=function.__doc__, description=function.__doc__
    )
    parser.set_defaults(function=function)
    for param in _parameters(function):
        if param.default is param.empty:
            parser.add_argument(param.name)
        else:
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag, **_infer_option_kwargs(param.default, param.annotation)
            )

    return_type = inspect.signature(function).return_annotation
    if return_type in (DataFrame, Tables):
        parser.add_argument("--out", help="write the result to this new Parquet folder")
        parser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
    elif return_type is DataStreamWriter:
        parser.add_argument(
            "--checkpoint", required=True, help="folder for progress and state"
        )
        parser.add_argument(
            "--every", help="keep running, such as '1 minute'; else catch up once"
        )
    return parser


def _parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _infer_option_kwargs(default: Any, annotation: Any = None) -> dict[str, Any]:
    """Infer ``add_argument`` kwargs from the default value and, for sequences, the element type."""
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, Rules):
        return kwargs | {
            "type": _rules_from_json,
            "help": 'changes, such as {"max_age": 90}',
        }
    if isinstance(default, date):
        return kwargs | {"type": type(default).fromisoformat}
    if isinstance(default, tuple):
        return kwargs | {"type": get_args(annotation)[0], "nargs": "+"}
    return kwargs | {"type": str if default is None else type(default)}


def _rules_from_json(text: str) -> Rules:
    overrides = json.loads(text)
    return Rules(
        **{
            name: tuple(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        }
    )


def _deliver(spark: SparkSession, result: Any, args: argparse.Namespace) -> None:
    if isinstance(result, DataStreamWriter):
        runner.start(spark, result, args.checkpoint, args.every).awaitTermination()
    elif isinstance(result, DataFrame):
        _write_or_show_table(result, args.out, args.show)
    elif isinstance(result, Tables):
        for name, df in result.items():
            print(name)
            _write_or_show_table(df, args.out and files.join(args.out, name), args.show)
    else:
        print(json.dumps(result))


def _write_or_show_table(df: DataFrame, output_dir: str | None, num_rows: int) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(num_rows, truncate=False)
