"""Vehicle dimension: registration and deregistration times, and first and last known positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.picks import earliest, latest, position_columns
from fleetlake.models.events import IS_REGISTER, IS_UPDATE
from fleetlake.models.lifecycle import IS_CONSISTENT, LIFECYCLE_AGGREGATES
from fleetlake.operators.frames import aggregate_by

_COLUMNS = (
    "vehicle_id",
    "registration.organization_id",
    "registration.event_at AS registered_at",
    "last_deregister_at AS deregistered_at",
    *position_columns("first_update", "first_location_update_at", "first_location"),
    *position_columns("last_update", "last_location_update_at", "last_location"),
)


def build_vehicles(fact: DataFrame) -> DataFrame:
    """Build one row per vehicle in the fact table that has a register, a deregister, and a first and last update.

    Each run sets its own flags, so there may be several of each. The earliest start and latest end events are used.
    """
    aggregates = {
        "registration": earliest("event_index", "organization_id", where=IS_REGISTER),
        "last_deregister_at": LIFECYCLE_AGGREGATES["last_deregister_at"],
        "first_update": earliest(
            "event_index", "latitude", "longitude", where="is_first_update"
        ),
        "last_update": latest(
            "event_index", "latitude", "longitude", where="is_last_update"
        ),
    }
    boundary_events = fact.filter(
        "event IN ('register', 'deregister') OR is_first_update OR is_last_update"
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in aggregates)
    return (
        aggregate_by(boundary_events, ["vehicle_id"], **aggregates)
        .filter(is_complete)
        .selectExpr(*_COLUMNS)
    )


def build_lenient_vehicles(events: DataFrame) -> DataFrame:
    """Build one row per vehicle directly from its events, leaving missing attributes null."""
    vehicles = aggregate_by(
        events,
        ["vehicle_id"],
        registration=earliest("organization_id", where=IS_REGISTER),
        first_update=earliest("latitude", "longitude", where=IS_UPDATE),
        last_update=latest("latitude", "longitude", where=IS_UPDATE),
        **LIFECYCLE_AGGREGATES,
    )
    return vehicles.selectExpr(*_COLUMNS, f"{IS_CONSISTENT} AS is_consistent")
