"""Run a job on a directory of tables, or inspect a directory of CSV snapshots."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plantstack.operators import archive, explore, merit, stack
from plantstack.plans.catalog import JOBS
from plantstack.session import build_session
from plantstack.sources import snapshots
from plantstack.sources.tables import MissingColumnsError


def _read_latest_snapshot(
    spark: SparkSession,
    path: str,
    name_prefix: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    if path.rstrip("/").endswith(".csv"):
        return snapshots.csv_scan(spark, path, required_columns)
    return snapshots.latest_snapshot(spark, path, "full", required_columns, name_prefix)


def ls(spark: SparkSession, path: str, n: int = 5, name_prefix: str = "") -> DataFrame:
    """List the latest snapshots in a directory."""
    return archive.snapshot_catalog(
        snapshots.list_snapshots(spark, path), n, name_prefix
    ).orderBy("rank_no")


def search(
    spark: SparkSession,
    path: str,
    term: str | None = None,
    column: str | None = None,
    name_prefix: str = "",
) -> dict[str, DataFrame]:
    """Search a snapshot (or the latest in a directory), or summarise it if no term is given."""
    return explore.explore(
        _read_latest_snapshot(spark, path, name_prefix),
        term,
        snapshots.COLUMN_NAMES.get(column, column),
    )


def show_stack(spark: SparkSession, path: str, name_prefix: str = "") -> DataFrame:
    """Aggregate capacity by source for a snapshot (or the latest in a directory)."""
    return stack.sort_by_capacity(
        stack.power_stack(
            _read_latest_snapshot(spark, path, name_prefix, ["Source", "Output_MW"])
        )
    )


def show_merit_order(
    spark: SparkSession, path: str, name_prefix: str = ""
) -> DataFrame:
    """Build the merit order for a snapshot (or the latest in a directory)."""
    plants_df = _read_latest_snapshot(
        spark, path, name_prefix, ["Source", "Method", "Output_MW"]
    )
    return merit.sort_by_cost(merit.merit_order(plants_df))


COMMANDS = {
    **JOBS,
    "ls": ls,
    "search": search,
    "stack": show_stack,
    "merit": show_merit_order,
    "gather": archive.read_folders,
}


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add each parameter after the session as a positional argument, or as an option if it has a default."""
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            arg_type = (
                parameter.annotation if parameter.annotation in (int, float) else str
            )
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantstack", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__.splitlines()[0], description=func.__doc__
        )
        _add_parameters(subparser, func)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet, and print nothing",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print; default: %(default)s",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plantstack").setLevel(logging.INFO)

    try:
        result = COMMANDS[command](
            spark or build_session(f"plantstack {command}"), **options
        )
    except (
        FileNotFoundError,
        MissingColumnsError,
        snapshots.UnreadableSnapshotError,
    ) as error:
        raise SystemExit(f"plantstack {command}: {error}") from error
    for name, df in result.items() if isinstance(result, dict) else [("", result)]:
        if save_path:
            df.write.parquet(f"{save_path}/{name}")
        else:
            df.show(n_rows, truncate=60)
