"""Maintenance jobs for previously loaded data: backfills, snapshots, retention and restores."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from fleetlake.models.fact import (
    FLAG_COLUMNS,
    reassign_periods,
    recompute_indexes_and_flags,
)
from fleetlake.models.period_stats import MART_KEY, build_period_stats
from fleetlake.models.periods import PERIOD_ID
from fleetlake.operators.frames import (
    with_columns,
    observe_metrics,
    materialize_lookup,
    aggregate_by,
)
from fleetlake.plans.journal import Journal
from fleetlake.plans.request import InvalidRequest, with_audit_column, utc_now
from fleetlake.schemas import AUDIT_COLUMN
from fleetlake.scratch import materialize, scope
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import (
    DailyTable,
    collect_distinct_dates,
    build_date_filter,
)
from fleetlake.sources.warehouse import (
    CORE_TABLES,
    FACT,
    MART,
    PERIODS,
    VEHICLES,
    Warehouse,
)
from fleetlake.window import DateWindow

# Maximum number of records per compacted raw-layer file.
RECORDS_PER_FILE = 35_000

# Per-table SQL expression for the date that is compared with the retention cutoff.
ROW_DATE_EXPRESSIONS = {
    FACT: "event_date",
    MART: "date(last_op_update_at)",
    VEHICLES: "date(deregistered_at)",
    PERIODS: "date(ended_at)",
}


def backfill_periods(fact: DailyTable, periods: DataFrame) -> DataFrame:
    """Reassign fact rows to their current period after periods were created late, revised or removed.

    Returns the reassigned rows. Flags are not updated; use :func:`renumber_fact` to recompute them.
    """
    fact.recover()
    corrected = reassign_periods(fact.read(), periods)
    reassigned = materialize(
        corrected.filter("is_changed").selectExpr(
            "vehicle_id",
            "event_at",
            "event_index",
            "event_date",
            "old_period_id",
            f"{PERIOD_ID} AS new_period_id",
        )
    )
    _write_changed_days(fact, corrected, collect_distinct_dates(reassigned))
    return reassigned


def renumber_fact(fact: DailyTable) -> DataFrame:
    """Recompute event indexes and flags so they are consistent across runs. Returns the changed rows."""
    fact.recover()
    corrected = materialize(recompute_indexes_and_flags(fact.read()))
    changed = corrected.filter("is_changed")
    _write_changed_days(fact, corrected, collect_distinct_dates(changed))
    return changed.selectExpr(
        "vehicle_id", "event_at", "old_index", "event_index AS new_index", *FLAG_COLUMNS
    )


def _write_changed_days(
    fact: DailyTable, corrected: DataFrame, days: set[date]
) -> None:
    updated = with_columns(
        corrected,
        **{
            AUDIT_COLUMN: f"IF(is_changed, TIMESTAMP_NTZ '{utc_now()}', {AUDIT_COLUMN})"
        },
    )
    fact.rewrite(
        days,
        lambda existing: updated.filter(build_date_filter(days)).select(
            *existing.columns
        ),
    )


@scope()
def rebuild_mart(
    warehouse: Warehouse, window: DateWindow, fact: DataFrame | None = None
) -> None:
    """Fully rebuild the mart rows of every period that appears in the fact table or the mart within the window.

    Vehicle-period pairs that the fact table no longer produces are deleted. Other periods and tables are unchanged.
    If given, ``fact`` is used instead of the warehouse's fact table.
    """
    warehouse.recover()
    fact = warehouse.fact.read() if fact is None else fact
    in_window = " OR ".join(
        f"({window.condition(f'date({prefix}_op_update_at)')})"
        for prefix in ("first", "last")
    )
    period_ids = (
        fact.filter(window.condition())
        .select(PERIOD_ID)
        .union(warehouse.table(MART, in_window).select(PERIOD_ID))
    )
    affected_periods = materialize_lookup(period_ids.dropna().distinct())
    stats = with_audit_column(
        build_period_stats(fact.join(affected_periods, PERIOD_ID, "left_semi")),
        utc_now(),
    )
    warehouse.mart.upsert(stats, replacing=affected_periods)


@scope()
def apply_retention(lake: Lake, warehouse: Warehouse, keep_from: date) -> None:
    """Delete data older than ``keep_from``, except vehicles and periods still referenced by the fact table or mart.

    Dimensions are purged last to preserve referential integrity if the job is interrupted. A rerun completes it.
    """
    lake.raw.recover()
    warehouse.recover()
    for table in (lake.raw, warehouse.fact):
        table.clear_partitions([day for day in table.days() if day < keep_from])

    def select_expired_keys(name: str) -> DataFrame:
        return warehouse.table(
            name, f"{ROW_DATE_EXPRESSIONS[name]} < DATE '{keep_from}'"
        ).select(*warehouse.tables[name].keys)

    warehouse.mart.delete(materialize(select_expired_keys(MART)))
    references = (
        warehouse.fact.read()
        .select(*MART_KEY)
        .union(warehouse.mart.read().select(*MART_KEY))
    )
    for name in (VEHICLES, PERIODS):
        table = warehouse.tables[name]
        referenced_keys = references.select(*table.keys).distinct()
        table.delete(
            materialize(
                select_expired_keys(name).join(referenced_keys, table.keys, "left_anti")
            )
        )


@scope()
def restore_warehouse(
    lake: Lake, warehouse: Warehouse, as_of: date, database: str | None = None
) -> None:
    """Drop the four tables and rebuild them from lake copies dated ``as_of`` or earlier. The copies are not modified.

    Each period, vehicle and whole fact partition comes from the latest copy that contains it, and the mart is rebuilt
    from the restored fact table. Nothing is dropped if no eligible copy exists. If ``database`` is given, the tables
    are re-registered in it.
    """
    restorable_tables = [
        name
        for name in CORE_TABLES
        if any(day <= as_of for day in lake.copy_dates(name))
    ]
    if not restorable_tables:
        raise InvalidRequest(f"the lake has no copy of {as_of} or earlier")
    warehouse.drop(database)
    warehouse.set_up()
    Journal.of(warehouse).abandon()

    def restore_table(name: str) -> None:
        copies = lake.read_copies(name).filter(f"run_date <= DATE '{as_of}'")
        table = warehouse.tables[name]
        if table.keys:
            table.replace(
                aggregate_by(
                    copies, table.keys, newest="max_by(struct(*), run_date)"
                ).select("newest.*")
            )
        else:
            table.replace(
                _select_latest_day_versions(copies, oldest=min(lake.copy_dates(name)))
            )

    run_concurrently(
        lake.spark, [partial(restore_table, name) for name in restorable_tables]
    )
    warehouse.mart.replace(
        with_audit_column(build_period_stats(warehouse.fact.read()), utc_now())
    )
    if database:
        warehouse.publish(database)


def _select_latest_day_versions(copies: DataFrame, oldest: date) -> DataFrame:
    """Select each whole fact partition from the latest of the ``copies`` that contains it.

    The copy with the ``oldest`` run date usually holds the full history and is left out of the version lookup: it
    supplies the partitions found in no later copy. Later copies are re-read only if they supply a partition.
    """
    later_copies = copies.filter(f"run_date > DATE '{oldest}'")
    latest_run_dates, metrics = observe_metrics(
        aggregate_by(later_copies, ["event_date"], run_date="max(run_date)"),
        days="collect_set(string(event_date))",
        run_dates="collect_set(run_date)",
    )
    lookup = materialize_lookup(latest_run_dates)
    latest_rows = later_copies.filter(
        build_date_filter(metrics.get["run_dates"], "run_date")
    ).join(lookup, lookup.columns, "left_semi")
    base_copy = copies.filter(f"run_date = DATE '{oldest}' AND event_date IS NOT NULL")
    return base_copy.filter(
        f"NOT {build_date_filter(metrics.get['days'])}"
    ).unionByName(latest_rows)


def snapshot_core(tables: Mapping[str, DataFrame], lake: Lake, run_date: date) -> None:
    """Write full snapshots of the core tables to the lake, overwriting any copy with the same run date."""
    run_concurrently(
        lake.spark,
        [
            partial(lake.write_copy, name, run_date, tables[name])
            for name in CORE_TABLES
        ],
    )


def describe_snapshots(lake: Lake) -> DataFrame:
    """Return one summary row per core table and run date in the lake, including empty copies."""

    def read_snapshot_rows(name: str) -> DataFrame:
        key = PERIOD_ID if name == PERIODS else "vehicle_id"
        rows = lake.read_copies(name).selectExpr(
            "run_date", f"{key} AS id", AUDIT_COLUMN
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in lake.copy_dates(name))
        placeholders = lake.spark.sql(
            f"SELECT explode(array({date_literals})) AS run_date"
        )
        return with_columns(
            rows.unionByName(placeholders, allowMissingColumns=True),
            table_name=f"'{name}'",
        )

    return aggregate_by(
        reduce(DataFrame.unionByName, map(read_snapshot_rows, CORE_TABLES)),
        ["table_name", "run_date"],
        row_count="count(id)",
        distinct_ids="count(DISTINCT id)",
        newest_update=f"max({AUDIT_COLUMN})",
    )
