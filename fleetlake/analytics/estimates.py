"""Approximate fleet metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.analytics.fleet import ORGANIZATION_DAY_KEY
from fleetlake.functions.times import seconds_between
from fleetlake.models.events import filter_updates
from fleetlake.models.fact import STORAGE_SORT_ORDER
from fleetlake.operators.frames import with_columns, null_safe_join, aggregate_by
from fleetlake.operators.timeline import Timeline, lag_row
from fleetlake.schemas import Schema
from fleetlake.scratch import materialize

DAILY_SKETCHES_SCHEMA: Schema = {
    "organization_id": "string",
    "sketch": "binary",
    "event_date": "date",
}

# 2^15 registers give a standard error of 0.6 % in at most 32 KiB.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_vehicle_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the active vehicles for each organization and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    return aggregate_by(
        fact,
        ORGANIZATION_DAY_KEY,
        sketch=f"hll_sketch_agg(xxhash64(vehicle_id), {_HLL_LG_CONFIG_K})",
    )


def estimate_active_vehicles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct vehicles for each day with a sketch and for its trailing window of ``days`` days."""
    window_sketches = sketches.selectExpr(
        "organization_id",
        "sketch",
        f"posexplode(sequence(event_date, event_date + {days - 1})) AS (age, event_date)",
    )
    estimates = aggregate_by(
        window_sketches,
        ORGANIZATION_DAY_KEY,
        vehicles_1d="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
        **{f"vehicles_{days}d": "hll_sketch_estimate(hll_union_agg(sketch))"},
    )
    return estimates.filter("vehicles_1d IS NOT NULL")


def estimate_report_interval_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 interval between a vehicle's same-day updates, per organization."""
    updates = filter_updates(fact).select(
        "vehicle_id", "event_date", "organization_id", *STORAGE_SORT_ORDER
    )
    with_previous = Timeline.of(
        updates, ["vehicle_id", "event_date"], STORAGE_SORT_ORDER
    ).annotate(before=lag_row("event_at"))
    intervals = with_columns(
        with_previous.filter("before IS NOT NULL"),
        seconds=seconds_between("before.event_at", "event_at"),
    )
    quantiles = aggregate_by(
        intervals,
        ["organization_id"],
        intervals="count(*)",
        found=f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "organization_id",
        "intervals",
        "found[0] AS p50_seconds",
        "found[1] AS p90_seconds",
        "found[2] AS p99_seconds",
    )


def find_heavy_hitter_vehicles(raw: DataFrame, k: int = 100) -> DataFrame:
    """Return the vehicles that sent at least ``1 / k`` of their organization's records.

    Map-side aggregation leaves one count per vehicle before the shuffle, so exact counts are cheap enough.
    """
    records = with_columns(
        raw.filter("on_entity = 'vehicle' AND data.id IS NOT NULL"),
        vehicle_id="data.id",
    )
    counts = materialize(
        aggregate_by(
            records, ["organization_id", "vehicle_id"], estimated_records="count(*)"
        )
    )
    totals = aggregate_by(
        counts, ["organization_id"], organization_records="sum(estimated_records)"
    )
    # At most `k` vehicles can qualify. Spark applies this limit in each task, so a large fleet cannot cause skew.
    rank_expr = "row_number() OVER (PARTITION BY organization_id ORDER BY estimated_records DESC, vehicle_id)"
    top_vehicles = (
        with_columns(counts, place=rank_expr).filter(f"place <= {k}").drop("place")
    )
    with_totals = null_safe_join(top_vehicles, totals, ["organization_id"])
    return with_totals.filter(f"estimated_records * {k} >= organization_records")
