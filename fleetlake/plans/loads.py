"""The steps of a load. Each step is idempotent."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fleetlake.models.events import (
    IS_PERIOD,
    clean_records,
    select_period_records,
    select_vehicle_events,
)
from fleetlake.models.fact import filter_consistent_vehicles, build_lenient_fact
from fleetlake.models.period_stats import build_period_stats
from fleetlake.models.periods import build_periods
from fleetlake.models.vehicles import build_vehicles
from fleetlake.operators.frames import with_columns, observe_metrics
from fleetlake.plans.request import Run, with_audit_column
from fleetlake.quality import checks
from fleetlake.scratch import staged
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.landing import (
    get_quarantined_lines,
    filter_event_files,
    sort_out,
)
from fleetlake.sources.tables import BucketedTable, build_date_filter
from fleetlake.sources.warehouse import FACT, PERIODS, VEHICLES, Warehouse
from fleetlake.window import DateWindow

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """Output of the landing step, reused by downstream loads in the same run."""

    records: DataFrame  # staged copy of the landed records, including ``event_at`` and ``is_period``
    other_days: set[
        date
    ]  # raw partitions in the window that received no records and are unchanged


def land_files(
    lines: DataFrame,
    lake: Lake,
    window: DateWindow,
    keep_bad_lines: bool = True,
    keep_in: ExitStack | None = None,
) -> LandingResult | None:
    """Write the window's delivered records to the raw layer, partitioned by UTC event date.

    Partitions that receive records are overwritten; all others are unchanged. Lines that are malformed or lack a valid
    timestamp are quarantined or, if ``keep_bad_lines`` is false, fail the step before anything is written.

    If ``keep_in`` is given, the parsed records are returned and remain readable until that stack closes.
    """
    if window.is_empty:
        return None
    classified, metrics = observe_metrics(
        sort_out(filter_event_files(lines, window), keep_bad_lines),
        days="collect_set(event_date)",
    )
    flagged = with_columns(classified, is_period="on_entity = 'operating_period'")
    with ExitStack() as stack:
        parsed = (keep_in or stack).enter_context(staged(flagged))
        records = parsed.filter(f"reason IS NULL AND {window.condition()}")
        writes = (
            lambda: lake.quarantine(
                "lines", window.label, get_quarantined_lines(parsed)
            ),
            lambda: lake.raw.replace_partitions(records),
        )
        run_concurrently(lake.spark, writes)
    return (
        LandingResult(records, set(lake.raw.days(window)) - set(metrics.get["days"]))
        if keep_in
        else None
    )


@dataclass(frozen=True)
class Batch:
    """The cleaned ``records`` of a window and their row count."""

    records: DataFrame
    about_periods: DataFrame  # the operating-period subset of ``records``
    size: int


@contextmanager
def checked_batch(
    raw: DataFrame, landed: LandingResult | None = None
) -> Iterator[Batch]:
    """Clean raw records once for all loads in the block, and log warnings for data-quality violations.

    Partitions of ``raw`` that were just ``landed`` are already parsed, so they are not re-read from the raw layer.
    """
    with ExitStack() as stack:
        if landed and not landed.other_days:
            records, period_records = _clean_for_load(landed.records), _clean_for_load(
                landed.records.filter("is_period")
            )
        else:
            if landed:
                raw = raw.filter(build_date_filter(landed.other_days)).union(
                    landed.records.select(*raw.columns)
                )
            # Parquet skips pages where the flag is never true. With the entity name, one outlier can prevent skipping.
            flagged = stack.enter_context(
                staged(with_columns(_clean_for_load(raw), is_period=IS_PERIOD))
            )
            records, period_records = flagged.drop("is_period"), flagged.filter(
                "is_period"
            ).drop("is_period")
        yield Batch(
            records,
            period_records,
            size=checks.log_violations(checks.count_violations(records)),
        )


def load_periods(run: Run, batch: Batch, lake: Lake, warehouse: Warehouse) -> None:
    """Load the period dimension from the batch's period records. An empty batch is a no-op."""
    if not batch.size:
        log.info("no records in %s: %s stays as it is", run.window.label, PERIODS)
        return
    periods = _copy_to_lake(
        run, lake, PERIODS, build_periods(select_period_records(batch.about_periods))
    )
    _replace_or_upsert(run, warehouse.periods, periods)


def load_fact(
    run: Run, batch: Batch, periods: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Load the batch's vehicle events, matched against all known ``periods``. An empty batch is a no-op.

    A full refresh overwrites the fact table. Other runs overwrite only the partitions for which they have rows.
    """
    if not batch.size:
        log.info("no records in %s: %s stays as it is", run.window.label, FACT)
        return
    events = build_lenient_fact(
        select_vehicle_events(batch.records), periods, row_bound=batch.size
    )
    accepted_events = (
        filter_consistent_vehicles(events)
        if run.request.strict
        else events.drop("is_consistent")
    )
    fact = _copy_to_lake(run, lake, FACT, accepted_events)
    if run.is_full_refresh:
        warehouse.fact.replace(fact)
    else:
        warehouse.fact.replace_partitions(fact)


def load_vehicles(run: Run, fact: DataFrame, lake: Lake, warehouse: Warehouse) -> None:
    """Load the vehicle dimension from the fact rows in the run's window."""
    vehicles = _copy_to_lake(
        run, lake, VEHICLES, build_vehicles(fact.filter(run.window.condition()))
    )
    _replace_or_upsert(run, warehouse.vehicles, vehicles)


def load_mart(run: Run, fact: DataFrame, warehouse: Warehouse) -> None:
    """Load the mart from the fact rows in the run's window."""
    stats = with_audit_column(
        build_period_stats(fact.filter(run.window.condition())), run.started_at
    )
    if run.is_full_refresh:
        warehouse.mart.replace(stats)
    else:
        with staged(stats) as rows:
            warehouse.mart.upsert(rows)


def _clean_for_load(raw: DataFrame) -> DataFrame:
    return clean_records(raw).drop("source_file", "event_date")


def _copy_to_lake(run: Run, lake: Lake, table: str, rows: DataFrame) -> DataFrame:
    """Write the lake copy and return it as the source for the table load, so the model is computed only once."""
    return lake.write_copy(
        table, run.request.run_date, with_audit_column(rows, run.started_at)
    )


def _replace_or_upsert(run: Run, table: BucketedTable, rows: DataFrame) -> None:
    if run.is_full_refresh:
        table.replace(rows)
    else:
        table.upsert(rows)
