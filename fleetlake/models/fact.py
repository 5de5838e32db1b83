"""Vehicle event fact table: events indexed per vehicle and assigned to periods, with first and last updates flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.models.events import IS_UPDATE, LIFECYCLE_RANK
from fleetlake.models.lifecycle import IS_CONSISTENT, LIFECYCLE_TIMES
from fleetlake.models.periods import PERIOD_ID, assign_period
from fleetlake.operators.frames import with_columns
from fleetlake.operators.timeline import (
    Timeline,
    max_before,
    partition_aggregate,
    row_number,
)
from fleetlake.schemas import VEHICLES_EVENTS, content_columns

# Sort order of a vehicle's rows in the stored fact table, where each run indexes its events independently.
STORAGE_SORT_ORDER = ("event_at", "event_index")

_EVENT_ORDER = (
    "event_at",
    "lifecycle_rank",
    "latitude",
    "longitude",
    "event",
    "organization_id",
)
_UPDATE_TIME = f"IF({IS_UPDATE}, event_at, NULL)"

_NUMBERING_MEASURES = {
    "place": row_number(),
    "update_before": max_before(_UPDATE_TIME),
    "last_update": partition_aggregate("max", _UPDATE_TIME),
    "op_update_before": max_before(_UPDATE_TIME, per=PERIOD_ID),
    "last_op_update": partition_aggregate("max", _UPDATE_TIME, per=PERIOD_ID),
}

# If several updates share the latest timestamp, the first in sort order is flagged as the last update.
_IN_PERIOD = f"{IS_UPDATE} AND {PERIOD_ID} IS NOT NULL"
_FLAG_EXPRESSIONS = {
    "is_first_update": f"{IS_UPDATE} AND update_before IS NULL",
    "is_last_update": f"{IS_UPDATE} AND event_at <=> last_update AND NOT event_at <=> update_before",
    "is_first_op_update": f"{_IN_PERIOD} AND op_update_before IS NULL",
    "is_last_op_update": f"{_IN_PERIOD} AND event_at <=> last_op_update AND NOT event_at <=> op_update_before",
}
FLAG_COLUMNS = tuple(_FLAG_EXPRESSIONS)


def build_fact(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Build one fact row per event for vehicles with a consistent lifecycle, keeping duplicates."""
    return filter_consistent_vehicles(build_lenient_fact(events, periods))


def build_lenient_fact(
    events: DataFrame, periods: DataFrame, row_bound: int | None = None
) -> DataFrame:
    """Build one fact row per vehicle event, with an ``is_consistent`` flag for the vehicle's lifecycle.

    The lifecycle check, indexes and flags are computed from the given events only, and share a single shuffle.
    ``row_bound`` is an optional upper bound on the event count.
    """
    lifecycle_measures = {
        name: partition_aggregate(*spec) for name, spec in LIFECYCLE_TIMES.items()
    }
    indexed = (
        Timeline.of(
            with_columns(events, lifecycle_rank=LIFECYCLE_RANK),
            ["vehicle_id"],
            _EVENT_ORDER,
            row_bound,
        )
        .enrich(lambda df: assign_period(df, periods))
        .annotate(**_NUMBERING_MEASURES, **lifecycle_measures)
    )
    fact = with_columns(
        indexed,
        event_index="int(place)",
        event_date="date(event_at)",
        **_FLAG_EXPRESSIONS,
    )
    return fact.selectExpr(
        *content_columns(VEHICLES_EVENTS), f"{IS_CONSISTENT} AS is_consistent"
    )


def filter_consistent_vehicles(lenient_fact: DataFrame) -> DataFrame:
    """Leave out every vehicle with an inconsistent lifecycle entirely, even one that is merely still driving."""
    return lenient_fact.filter("is_consistent").drop("is_consistent")


def recompute_indexes_and_flags(fact: DataFrame) -> DataFrame:
    """Recompute event indexes and flags across all runs, adding ``old_index`` and ``is_changed``."""
    indexed = Timeline.of(fact, ["vehicle_id"], STORAGE_SORT_ORDER).annotate(
        **_NUMBERING_MEASURES
    )
    column_exprs = {"event_index": "int(place)", **_FLAG_EXPRESSIONS}
    is_changed = " OR ".join(
        f"{name} != ({expr})" for name, expr in column_exprs.items()
    )
    recomputed = with_columns(
        indexed, old_index="event_index", is_changed=is_changed, **column_exprs
    )
    return recomputed.select(*fact.columns, "old_index", "is_changed")


def reassign_periods(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Reassign fact rows using the current period definitions, adding ``old_period_id`` and ``is_changed``."""
    reassigned = assign_period(
        fact.withColumnRenamed(PERIOD_ID, "old_period_id"), periods
    )
    return with_columns(reassigned, is_changed=f"NOT {PERIOD_ID} <=> old_period_id")
