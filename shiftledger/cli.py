"""Command-line interface. See `python -m shiftledger --help`."""

import argparse
import logging
import sys
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.jobs.consolidate import NothingLoadedError, consolidate_detected
from shiftledger.jobs.file_ledger import FileLoader
from shiftledger.jobs.production_run import run_production_report
from shiftledger.plans.catalog import QUERIES
from shiftledger.session import build_session
from shiftledger.sources.folders import read_inbox, read_register
from shiftledger.streaming.watch import FolderWatcher

_POSITION_COLUMNS = ("place", "row_no", "label_no")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiftledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except NothingLoadedError as error:
        _show_table("failed_files", error.statuses, options)
        print(error, file=sys.stderr)
        return 1
    return 0


def run(options: argparse.Namespace) -> None:
    """Write the master CSV with its audit and KPI tables, and print them."""
    reports = run_production_report(*_read_register_and_inbox(options), options.output)
    del reports["ingest_status"]
    _show_table(
        "failed_files",
        build_session().read.parquet(f"{options.output}/failed_files"),
        options,
    )
    for name, df in reports.items():
        _show_table(name, df, options)


def detect(options: argparse.Namespace) -> None:
    """Build a master table from all files whose layout can be detected, registered or not."""
    _show_table(
        "master",
        consolidate_detected(*_read_register_and_inbox(options), options.output),
        options,
    )


def load(options: argparse.Namespace) -> None:
    """Load files that are not yet in the ledger, or resume an interrupted load."""
    register, inbox = _read_register_and_inbox(options)
    loader = FileLoader(register, options.output)
    load_no = loader.load(inbox)
    _show_table(f"load {load_no}", loader.ledger.read_load(load_no), options)


def watch(options: argparse.Namespace) -> None:
    """Ingest new files, track the status of every file, and refresh the master CSV."""
    register = read_register(build_session(), options.register)
    watcher = FolderWatcher(register, options.inbox, options.output)
    _show_table("board", watcher.catch_up(), options)
    _show_table("master", watcher.master.read(), options)
    while options.every:
        time.sleep(options.every)
        watcher.catch_up()


def query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    result = QUERIES[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_table(options.name, result, options)


def queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<31}{query_fn.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftledger", description="Consolidate production reports."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (run, detect, load, watch, query, queries):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)
    for command in (run, detect, load, watch):
        add_arg = parsers[command].add_argument
        add_arg(
            "--register",
            required=True,
            help="CSV file with file_name,source_label,layout",
        )
        add_arg("--inbox", required=True, help="folder of report files")
        add_arg(
            "--output", required=True, help="folder under which the results are written"
        )
    for command in (run, detect, load, watch, query):
        parsers[command].add_argument(
            "--rows", type=int, default=20, help="rows to print per table"
        )
    parsers[watch].add_argument(
        "--every", type=float, help="seconds to wait between looks; else catch up once"
    )
    parsers[query].add_argument("name", choices=QUERIES, metavar="name")
    parsers[query].add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    parsers[query].add_argument(
        "--output", help="new folder for the result as Parquet; else print"
    )
    return parser


def _read_register_and_inbox(
    options: argparse.Namespace,
) -> tuple[DataFrame, DataFrame]:
    spark = build_session()
    return read_register(spark, options.register), read_inbox(spark, options.inbox)


def _show_table(title: str, df: DataFrame, options: argparse.Namespace) -> None:
    sort_columns = [column for column in _POSITION_COLUMNS if column in df.columns]
    print(title)
    (df.orderBy(*sort_columns) if sort_columns else df).show(options.rows, truncate=40)
