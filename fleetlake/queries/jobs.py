"""End-to-end refresh jobs for each run mode, and warehouse maintenance jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models.events import flatten
from fleetlake.operators.frames import with_columns, null_safe_join, aggregate_by
from fleetlake.plans import maintenance
from fleetlake.plans.dry_run import plan_requests
from fleetlake.plans.refresh import RefreshJob
from fleetlake.plans.request import (
    FULL_REFRESH,
    INCREMENTAL,
    RELOAD,
    RunRequest,
    parse_date_param,
    parse_date_window,
)
from fleetlake.plans.sandbox import RAW, Sandbox
from fleetlake.quality.layers import summarize_fact_by_day
from fleetlake.scratch import materialize
from fleetlake.sources.array_objects import array_records
from fleetlake.sources.export import Export
from fleetlake.sources.lake import Lake
from fleetlake.sources.warehouse import (
    CORE_TABLES,
    FACT,
    MART,
    PERIODS,
    TABLES,
    VEHICLES,
    Warehouse,
)


def _refresh_from_files(sandbox: Sandbox) -> RefreshJob:
    return RefreshJob(
        sandbox.lake, sandbox.warehouse, lines=sandbox.export.feed_lines()
    )


def _refresh_from_raw_layer(sandbox: Sandbox) -> RefreshJob:
    """Create a job that reads the exported raw layer in place, reusing the sandbox's paths but no in-memory state."""
    spark = sandbox.export.spark
    return RefreshJob(
        Lake(spark, sandbox.lake.root),
        Warehouse(spark, sandbox.warehouse.root),
        read_raw=sandbox.export.raw_layer,
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the source files and return the mart."""
    sandbox = Sandbox(spark, data_dir)
    _refresh_from_files(sandbox).run(RunRequest(FULL_REFRESH, date.today()))
    return sandbox.content(MART)


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-06",
    end: str = "2024-03-12",
) -> DataFrame:
    """Reload a date range into the existing raw layer and warehouse, and return the mart."""
    request = RunRequest(RELOAD, date.today(), start, end)
    sandbox = Sandbox(spark, data_dir, RAW, *TABLES)
    _refresh_from_files(sandbox).run(request)
    return sandbox.content(MART)


def warehouse_incremental(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-20"
) -> DataFrame:
    """Load the days not yet in the warehouse as of ``run_date`` and return the vehicle dimension."""
    request = RunRequest(INCREMENTAL, run_date)
    sandbox = Sandbox(spark, data_dir, RAW, *TABLES)
    _refresh_from_files(sandbox).run(request)
    return sandbox.content(VEHICLES)


def warehouse_restart(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-16"
) -> DataFrame:
    """Interrupt an incremental run after the fact table is written, restart it, and return the mart."""
    request = RunRequest(INCREMENTAL, run_date)
    sandbox = Sandbox(spark, data_dir, *TABLES)
    _refresh_from_raw_layer(sandbox).run(request, stop_after="fact")
    _refresh_from_raw_layer(sandbox).run(request)
    return sandbox.content(MART)


def warehouse_daily_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = ("2024-03-12", "2024-03-13", "2024-03-13", "2024-03-17"),
) -> DataFrame:
    """Incrementally load periods and facts for each of ``run_dates`` and summarize the fact table by day."""
    requests = [
        RunRequest(INCREMENTAL, run_date, last_step="fact") for run_date in run_dates
    ]
    sandbox = Sandbox(spark, data_dir, PERIODS, FACT)
    for request in requests:
        _refresh_from_raw_layer(sandbox).run(request)
    return summarize_fact_by_day(sandbox.warehouse.fact.read())


def warehouse_reset(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-16"
) -> DataFrame:
    """Drop the warehouse tables, run the first incremental load, and return per-table row counts before and after."""
    request = RunRequest(INCREMENTAL, run_date, drop_tables=True)
    sandbox = Sandbox(spark, data_dir, *TABLES)
    counts_before = materialize(_count_rows_by_table(sandbox.warehouse, "rows_before"))
    _refresh_from_raw_layer(sandbox).run(request)
    return counts_before.join(
        _count_rows_by_table(sandbox.warehouse, "rows_after"), "table_name"
    )


def _count_rows_by_table(warehouse: Warehouse, count_column: str) -> DataFrame:
    counts = (
        aggregate_by(
            warehouse.table(name),
            [],
            table_name=f"'{name}'",
            **{count_column: "count(*)"},
        )
        for name in TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def warehouse_from_raw_arrays(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-11",
    end: str = "2024-02-15",
) -> DataFrame:
    """Reload a date range into the existing warehouse from the legacy raw JSON arrays and return the mart."""
    request = RunRequest(RELOAD, date.today(), start, end)
    sandbox = Sandbox(spark, data_dir, *TABLES)
    RefreshJob(
        sandbox.lake,
        sandbox.warehouse,
        read_raw=partial(array_records, sandbox.export.raw_objects(), sandbox.lake),
    ).run(request)
    return sandbox.content(MART)


def warehouse_restore(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-03-13",
    snapshot_date: str = "2024-03-11",
    reloads: Sequence[tuple[str, str, str]] = (
        ("2024-03-13", "2024-03-06", "2024-03-12"),
        ("2024-03-18", "2024-03-10", "2024-03-17"),
    ),
) -> DataFrame:
    """Take a snapshot, run ``reloads`` (run date, start date, end date), then roll the warehouse back to ``as_of``.

    Returns the mart joined to the other three restored tables, all read by name through the catalog.
    """
    requests = [RunRequest(RELOAD, *dates, last_step="vehicles") for dates in reloads]
    sandbox = Sandbox(spark, data_dir, *TABLES)
    database = f"rehearsal_{uuid.uuid4().hex}"
    sandbox.warehouse.publish(database)
    tables = {name: sandbox.warehouse.table(name) for name in CORE_TABLES}
    maintenance.snapshot_core(
        tables, sandbox.lake, parse_date_param("snapshot_date", snapshot_date)
    )
    for request in requests:
        _refresh_from_raw_layer(sandbox).run(request)
    maintenance.restore_warehouse(
        sandbox.lake, sandbox.warehouse, parse_date_param("as_of", as_of), database
    )
    return spark.sql(f"""
        SELECT vehicle_id, operating_period_id, first_op_update_at, last_op_update_at, distance_km, fact_rows,
               registered_at, started_at
        FROM {database}.{MART}
        JOIN (SELECT vehicle_id, operating_period_id, count(*) AS fact_rows FROM {database}.{FACT} GROUP BY ALL)
            USING (vehicle_id, operating_period_id)
        LEFT JOIN {database}.{VEHICLES} USING (vehicle_id)
        LEFT JOIN {database}.{PERIODS} USING (operating_period_id)
        """)


def mart_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-02-25",
    end: str | None = "2024-03-02",
) -> DataFrame:
    """Rebuild mart rows from the fact table for the periods in a date range and return the mart."""
    window = parse_date_window(start, end)
    sandbox = Sandbox(spark, data_dir, MART)
    maintenance.rebuild_mart(sandbox.warehouse, window, sandbox.export.fact())
    return sandbox.content(MART)


def warehouse_retention(
    spark: SparkSession, data_dir: str, keep_from: str = "2024-03-06"
) -> DataFrame:
    """Delete expired data from the raw layer and warehouse, and return daily row counts before and after."""
    cutoff_date = parse_date_param("keep_from", keep_from)
    sandbox = Sandbox(spark, data_dir, RAW, *TABLES)
    counts_before = materialize(_count_rows_by_day(sandbox, "rows_before"))
    maintenance.apply_retention(sandbox.lake, sandbox.warehouse, cutoff_date)
    return null_safe_join(
        counts_before,
        _count_rows_by_day(sandbox, "rows_after"),
        ["table_name", "row_date"],
        "left",
    ).fillna(0)


def _count_rows_by_day(sandbox: Sandbox, count_column: str) -> DataFrame:
    dates_by_table = {RAW: sandbox.lake.raw.read().select("event_date")}
    dates_by_table |= {
        name: sandbox.warehouse.table(name).selectExpr(date_expr)
        for name, date_expr in maintenance.ROW_DATE_EXPRESSIONS.items()
    }
    labeled_dates = (
        with_columns(df.toDF("row_date"), table_name=f"'{name}'")
        for name, df in dates_by_table.items()
    )
    return aggregate_by(
        reduce(DataFrame.union, labeled_dates),
        ["table_name", "row_date"],
        **{count_column: "count(*)"},
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files created by appends to the raw layer and return each record with its data file."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_as_delivered()
    sandbox.lake.raw.compact(maintenance.RECORDS_PER_FILE)
    records = flatten(sandbox.lake.raw.read())
    data_file_expr = "substring_index(input_file_name(), '/', -2) AS data_file"
    return records.selectExpr("event_date", data_file_expr, *records.columns[1:])


def run_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted run requests and report the date range and raw data volume each would load."""
    export = Export(spark, data_dir)
    return plan_requests(
        export.run_requests(), export.raw_layer(), export.last_loaded_day()
    )


def core_lake_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = ("2024-03-11", "2024-03-12", "2024-03-12"),
) -> DataFrame:
    """Snapshot the core tables to the lake for each of ``run_dates`` and summarize the snapshots."""
    sandbox = Sandbox(spark, data_dir)
    tables = {name: sandbox.export.table(name) for name in CORE_TABLES}
    for run_date in run_dates:
        maintenance.snapshot_core(tables, sandbox.lake, date.fromisoformat(run_date))
    return maintenance.describe_snapshots(sandbox.lake)


def fact_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill period IDs in the stored fact table and return the reassigned rows."""
    sandbox = Sandbox(spark, data_dir, FACT)
    return maintenance.backfill_periods(
        sandbox.warehouse.fact, sandbox.export.periods()
    )


def fact_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored fact table's event indexes and update flags across all runs and return the changed rows."""
    return maintenance.renumber_fact(Sandbox(spark, data_dir, FACT).warehouse.fact)
