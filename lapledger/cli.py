"""Command-line interface that exposes each plan as a subcommand and its keyword args as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from lapledger.plans.catalog import PLANS, DISPLAY_ORDER, Plan
from lapledger.schemas import SchemaError
from lapledger.session import build_session
from lapledger.sources.csv import write_csv
from lapledger.sources.raw_files import read_response_files, read_standings_files
from lapledger.sources.tables import replace_table
from lapledger.streaming.feeds import FeedRewrittenError

# argparse settings per type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}

_IMPORT_COMMANDS = {
    "import_responses": ("feed_responses", read_response_files),
    "import_standings": ("standings_files", read_standings_files),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="lapledger", description="Motor-racing timing analytics."
    )
    subparsers = add_commands(parser, PLANS)
    for name, (table, _) in _IMPORT_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=f"Store a folder of downloaded files as {table}."
        )
        subparser.add_argument("data_dir", help="the folder to store the table in")
        subparser.add_argument(
            "--files", required=True, help="the folder of downloaded files"
        )
        subparser.set_defaults(run=_import_files)
    return parser


def add_commands(
    parser: argparse.ArgumentParser, plans: Mapping[str, Plan]
) -> argparse.Action:
    """Add one subcommand per plan and return the subparsers action so callers can add more."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in plans.items():
        description = inspect.getdoc(plan).replace("``", "")
        summary = description.split("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), plan
        )
    return subparsers


def _add_options(subparser: argparse.ArgumentParser, plan: Plan) -> None:
    subparser.set_defaults(run=partial(_run_plan, plan))
    subparser.add_argument("data_dir", help="the folder of the input tables")
    for option in _get_option_parameters(plan):
        flag = f"--{option.name.replace('_', '-')}"
        if option.name == "output_dir":
            subparser.add_argument(flag, required=True, help="the folder to write into")
        else:
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[option.annotation]
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    result_group = subparser.add_argument_group("the result")
    result_group.add_argument(
        "--where", help="keep the rows that meet this SQL condition"
    )
    result_group.add_argument("--order-by", help="sort by these SQL expressions")
    result_group.add_argument(
        "--csv", help="write all rows to this CSV folder instead of showing some"
    )
    result_group.add_argument(
        "--show", type=int, default=20, help="how many rows to show"
    )


def _get_option_parameters(plan: Plan) -> list[inspect.Parameter]:
    extra_params = list(inspect.signature(plan).parameters.values())[2:]
    return [
        param for param in extra_params if param.annotation in _ARGPARSE_KWARGS_BY_TYPE
    ]


def _import_files(spark: SparkSession, given: argparse.Namespace) -> None:
    table, read_files = _IMPORT_COMMANDS[given.command]
    imported_df = replace_table(
        read_files(spark, given.files), given.data_dir, table, skip_empty=True
    )
    print(f"{table}: {imported_df.count()} files")


def _run_plan(plan: Plan, spark: SparkSession, given: argparse.Namespace) -> None:
    options = {
        option.name: getattr(given, option.name)
        for option in _get_option_parameters(plan)
    }
    result_df = plan(spark, given.data_dir, **options)
    if given.where:
        result_df = result_df.where(given.where)
    if order_by := given.order_by or DISPLAY_ORDER.get(given.command):
        result_df = spark.sql(
            "SELECT * FROM {rows} ORDER BY " + order_by, rows=result_df
        )
    if given.csv:
        write_csv(result_df, given.csv)
    else:
        result_df.show(given.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a subcommand. Exit with a message and non-zero status on a missing table or column."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, SchemaError, FeedRewrittenError) as exc:
        raise SystemExit(f"lapledger: {exc}") from exc
