"""Build and load individual warehouse tables. Each load returns the full table without its audit column."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import lifecycle
from fleetlake.models.events import (
    CLEAN_COLUMNS,
    MODEL_COLUMNS,
    clean_records,
    select_period_records,
    select_vehicle_events,
)
from fleetlake.models.fact import build_lenient_fact
from fleetlake.models.periods import build_periods, build_period_versions
from fleetlake.models.vehicles import build_lenient_vehicles
from fleetlake.plans import loads
from fleetlake.plans.request import FULL_REFRESH, RELOAD, Run, RunRequest
from fleetlake.plans.sandbox import Sandbox
from fleetlake.scratch import materialize, staged
from fleetlake.sources.export import Export
from fleetlake.sources.warehouse import FACT, MART, PERIODS, VEHICLES


def _begin_full_refresh() -> Run:
    return RunRequest(FULL_REFRESH, date.today()).begin()


def _begin_reload(start: str, end: str) -> Run:
    return RunRequest(RELOAD, date.today(), start, end).begin()


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with flattened, renamed and typed columns."""
    return clean_records(Export(spark, data_dir).raw_records()).select(*CLEAN_COLUMNS)


def periods_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the period dimension from the full raw layer."""
    sandbox = Sandbox(spark, data_dir)
    return _load_periods(_begin_full_refresh(), sandbox)


def periods_upsert(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-05",
    end: str = "2024-03-12",
) -> DataFrame:
    """Upsert the period records in an event date range into the stored dimension."""
    run = _begin_reload(start, end)
    sandbox = Sandbox(spark, data_dir, PERIODS)
    return _load_periods(run, sandbox)


def _load_periods(run: Run, sandbox: Sandbox) -> DataFrame:
    with loads.checked_batch(
        sandbox.export.raw_layer(run.window).filter("on_entity = 'operating_period'")
    ) as batch:
        loads.load_periods(run, batch, sandbox.lake, sandbox.warehouse)
    return sandbox.content(PERIODS)


def period_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each period with its validity interval (SCD Type 2)."""
    return build_period_versions(
        select_period_records(clean_records(Export(spark, data_dir).raw_records()))
    )


def vehicle_events_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the full raw layer, using periods derived from the same data."""
    sandbox = Sandbox(spark, data_dir)
    with (
        loads.checked_batch(sandbox.export.raw_layer()) as batch,
        staged(build_periods(select_period_records(batch.records))) as periods,
    ):
        loads.load_fact(
            _begin_full_refresh(), batch, periods, sandbox.lake, sandbox.warehouse
        )
    return sandbox.content(FACT)


def vehicle_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the full raw layer, keeping all vehicles and flagging lifecycle consistency."""
    cleaned = materialize(
        clean_records(Export(spark, data_dir).raw_records()).select(*MODEL_COLUMNS)
    )
    return build_lenient_fact(
        select_vehicle_events(cleaned),
        materialize(build_periods(select_period_records(cleaned))),
    )


def vehicle_events_reload(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-05",
    end: str = "2024-03-12",
) -> DataFrame:
    """Rebuild a date range of the fact table using the stored periods and overwrite the affected partitions."""
    run = _begin_reload(start, end)
    sandbox = Sandbox(spark, data_dir, FACT)
    with loads.checked_batch(sandbox.export.raw_layer(run.window)) as batch:
        loads.load_fact(
            run, batch, sandbox.export.periods(), sandbox.lake, sandbox.warehouse
        )
    return sandbox.content(FACT)


def vehicles_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vehicle dimension from the full fact table."""
    sandbox = Sandbox(spark, data_dir)
    loads.load_vehicles(
        _begin_full_refresh(), sandbox.export.fact(), sandbox.lake, sandbox.warehouse
    )
    return sandbox.content(VEHICLES)


def vehicles_upsert(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-25",
    end: str = "2024-03-06",
) -> DataFrame:
    """Upsert vehicles from a date range of the fact table into the stored dimension."""
    run = _begin_reload(start, end)
    sandbox = Sandbox(spark, data_dir, VEHICLES)
    loads.load_vehicles(run, sandbox.export.fact(), sandbox.lake, sandbox.warehouse)
    return sandbox.content(VEHICLES)


def vehicles_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension directly from the raw layer, including active and incomplete vehicles."""
    return build_lenient_vehicles(
        select_vehicle_events(clean_records(Export(spark, data_dir).raw_records()))
    )


def period_stats_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the full fact table."""
    sandbox = Sandbox(spark, data_dir)
    loads.load_mart(_begin_full_refresh(), sandbox.export.fact(), sandbox.warehouse)
    return sandbox.content(MART)


def period_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-25",
    end: str = "2024-03-06",
) -> DataFrame:
    """Upsert rows built from a date range of the fact table into the stored mart."""
    run = _begin_reload(start, end)
    sandbox = Sandbox(spark, data_dir, MART)
    loads.load_mart(run, sandbox.export.fact(), sandbox.warehouse)
    return sandbox.content(MART)


def lifecycle_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vehicle events, excluding those sent while the vehicle was not registered."""
    return lifecycle.trim_to_shifts(
        materialize(
            select_vehicle_events(clean_records(Export(spark, data_dir).raw_records()))
        )
    )


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each vehicle's register and deregister events into shifts."""
    events = select_vehicle_events(clean_records(Export(spark, data_dir).raw_records()))
    return lifecycle.build_shifts(
        materialize(events.select("vehicle_id", "event", "event_at"))
    )
