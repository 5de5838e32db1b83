"""Command-line interface for loading, maintaining and querying the warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import maintenance
from fleetlake.plans.refresh import RefreshJob
from fleetlake.plans.request import (
    INCREMENTAL,
    MODES,
    InvalidRequest,
    RunRequest,
    parse_date_param,
    parse_date_window,
    utc_now,
)
from fleetlake.queries.catalog import QUERIES
from fleetlake.session import build_session
from fleetlake.sources.array_objects import array_records, read_array_objects
from fleetlake.sources.lake import Lake
from fleetlake.sources.landing import read_landing_folder, stream_landing_folder
from fleetlake.sources.warehouse import CORE_TABLES, Warehouse
from fleetlake.streaming.ingest import ingest_landing_stream
from fleetlake.window import ALL_DAYS, DateWindow

_FOLDER_OPTIONS = {
    "landing": "the folder into which event files are delivered",
    "lake": "the folder of the raw layer, the dated copies and the quarantine",
    "warehouse": "the folder of the warehouse tables",
    "checkpoint": "the folder in which the stream keeps its progress",
    "export": "a folder with the feed, the raw layer and the warehouse as one Parquet table each",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except InvalidRequest as error:
        parser.error(str(error))


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _refresh(options: Namespace) -> None:
    """Ingest the delivered files and load the warehouse. Rerun the command to resume an interrupted run."""
    request = RunRequest(
        options.mode,
        options.run_date,
        options.reload_from,
        options.reload_to,
        options.drop_tables,
        strict=not options.lenient,
        keep_bad_lines=not options.fail_on_bad_lines,
    )
    spark = _get_session(options)
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    lines = read_landing_folder(spark, options.landing) if options.landing else None

    def read_array_records(window: DateWindow) -> DataFrame:
        return array_records(
            read_array_objects(spark, options.raw_arrays, window), lake, window
        )

    RefreshJob(
        lake, warehouse, lines, read_array_records if options.raw_arrays else None
    ).run(request)
    if options.database:
        warehouse.publish(options.database)


def _watch(options: Namespace) -> None:
    """Stream event files into the raw layer as they arrive."""
    spark = _get_session(options)
    lines = stream_landing_folder(spark, options.landing, options.max_files)
    writer = ingest_landing_stream(lines, Lake(spark, options.lake), options.checkpoint)
    trigger = (
        {"availableNow": True} if options.once else {"processingTime": options.every}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _repair(options: Namespace) -> None:
    """Reassign fact rows to their current periods, then recompute their numbering and flags across all runs."""
    warehouse = Warehouse(_get_session(options), options.warehouse)
    reassigned_count = maintenance.backfill_periods(
        warehouse.fact, warehouse.periods.read()
    ).count()
    renumbered_count = maintenance.renumber_fact(warehouse.fact).count()
    print(
        f"{reassigned_count} rows moved to another period, {renumbered_count} rows renumbered"
    )
    if options.rebuild_mart:
        maintenance.rebuild_mart(warehouse, ALL_DAYS)


def _rebuild_mart(options: Namespace) -> None:
    """Rebuild the mart's periods in a date range from the fact table, deleting stale rows."""
    window = parse_date_window(options.start, options.end)
    maintenance.rebuild_mart(
        Warehouse(_get_session(options), options.warehouse), window
    )


def _apply_retention(options: Namespace) -> None:
    """Delete data older than a cutoff date from the raw layer and the warehouse."""
    keep_from = parse_date_param("--keep-from", options.keep_from)
    spark = _get_session(options)
    maintenance.apply_retention(
        Lake(spark, options.lake), Warehouse(spark, options.warehouse), keep_from
    )


def _compact(options: Namespace) -> None:
    """Compact small files in the raw layer."""
    if options.records_per_file < 1:
        raise InvalidRequest("--records-per-file must be positive")
    compacted_days = Lake(_get_session(options), options.lake).raw.compact(
        options.records_per_file
    )
    print(f"{len(compacted_days)} days compacted")


def _restore(options: Namespace) -> None:
    """Drop the warehouse tables and restore them from the lake's copies as of a run date."""
    as_of = parse_date_param("--as-of", options.as_of)
    spark = _get_session(options)
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.restore_warehouse(lake, warehouse, as_of, options.database)


def _snapshot(options: Namespace) -> None:
    """Write a full snapshot of the core tables to the lake under the run date."""
    spark = _get_session(options)
    warehouse = Warehouse(spark, options.warehouse)
    tables = {name: warehouse.table(name) for name in CORE_TABLES}
    maintenance.snapshot_core(tables, Lake(spark, options.lake), options.run_date)


def _sql(options: Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _output_result(
        Warehouse(_get_session(options), options.warehouse).sql(options.text), options
    )


def _query(options: Namespace) -> None:
    """Run a predefined query against an export."""
    _output_result(
        QUERIES[options.name](_get_session(options), options.export), options
    )


def _list_queries(options: Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *folders: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for folder in folders:
            command_parser.add_argument(
                f"--{folder}",
                required=True,
                metavar="FOLDER",
                help=_FOLDER_OPTIONS[folder],
            )
        return command_parser

    refresh = add_command("refresh", _refresh, "lake", "warehouse")
    source_group = refresh.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw-arrays",
        metavar="FOLDER",
        help="load from this older raw layer of JSON arrays",
    )
    source_group.add_argument(
        "--landing",
        metavar="FOLDER",
        help=f"{_FOLDER_OPTIONS['landing']}, unless they have landed already",
    )
    refresh.add_argument("--mode", choices=MODES, default=INCREMENTAL)
    refresh.add_argument(
        "--from", dest="reload_from", metavar="DATE", help="the first day of a reload"
    )
    refresh.add_argument(
        "--to", dest="reload_to", metavar="DATE", help="the last day of a reload"
    )
    refresh.add_argument(
        "--drop-tables", action="store_true", help="drop the warehouse tables first"
    )
    refresh.add_argument(
        "--lenient",
        action="store_true",
        help="keep vehicles with an inconsistent lifecycle",
    )
    refresh.add_argument(
        "--fail-on-bad-lines",
        action="store_true",
        help="stop rather than quarantine a line",
    )

    watch = add_command("watch", _watch, "landing", "lake", "checkpoint")
    watch.add_argument(
        "--every",
        default="1 minute",
        metavar="INTERVAL",
        help="the time between batches",
    )
    watch.add_argument("--max-files", type=int, help="the most files in one batch")
    watch.add_argument(
        "--once",
        action="store_true",
        help="stop when all files delivered so far have landed",
    )

    repair = add_command("repair", _repair, "warehouse")
    repair.add_argument(
        "--rebuild-mart",
        action="store_true",
        help="afterwards, replace the mart from the whole fact",
    )

    rebuild = add_command("rebuild-mart", _rebuild_mart, "warehouse")
    rebuild.add_argument(
        "--from", dest="start", metavar="DATE", help="the first day, if there is one"
    )
    rebuild.add_argument(
        "--to", dest="end", metavar="DATE", help="the last day, if there is one"
    )

    retain = add_command("retain", _apply_retention, "lake", "warehouse")
    retain.add_argument(
        "--keep-from", required=True, metavar="DATE", help="the first day to keep"
    )

    compact = add_command("compact", _compact, "lake")
    compact.add_argument(
        "--records-per-file", type=int, default=maintenance.RECORDS_PER_FILE
    )

    restore = add_command("restore", _restore, "lake", "warehouse")
    restore.add_argument(
        "--as-of",
        required=True,
        metavar="DATE",
        help="the last run date whose copies count",
    )
    for load_parser in (refresh, restore):
        load_parser.add_argument(
            "--database",
            help="afterwards, declare the tables in this database of the catalog",
        )

    snapshot = add_command("snapshot", _snapshot, "lake", "warehouse")
    for run_date_parser in (refresh, snapshot):
        run_date_parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=utc_now().date(),
            help="today, in UTC",
        )

    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("text")
    query = add_command("query", _query, "export")
    query.add_argument("name", choices=QUERIES, metavar="name")
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )
        query_parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print without --output",
        )

    add_command("list", _list_queries)
    return parser
