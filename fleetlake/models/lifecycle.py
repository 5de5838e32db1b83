"""Vehicle lifecycles. A vehicle is consistent if it registers at its first timestamp and deregisters at its last."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.times import seconds_between
from fleetlake.models.events import IS_DEREGISTER, IS_REGISTER, IS_UPDATE
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.operators.timeline import Timeline, running_max

REGISTER_TIME = f"IF({IS_REGISTER}, event_at, NULL)"
DEREGISTER_TIME = f"IF({IS_DEREGISTER}, event_at, NULL)"

# Timestamps used to validate a lifecycle: column name -> (aggregate function, input expression).
LIFECYCLE_TIMES = {
    "first_at": ("min", "event_at"),
    "last_at": ("max", "event_at"),
    "first_register_at": ("min", REGISTER_TIME),
    "last_deregister_at": ("max", DEREGISTER_TIME),
}
LIFECYCLE_AGGREGATES = {
    name: f"{function}({expr})" for name, (function, expr) in LIFECYCLE_TIMES.items()
}
HAS_VALID_START = "first_register_at <=> first_at"
HAS_VALID_END = "last_deregister_at <=> last_at"
IS_CONSISTENT = f"({HAS_VALID_START} AND {HAS_VALID_END})"


def is_registered(last_register: str, last_deregister: str) -> str:
    """Build a SQL predicate for whether a vehicle is registered, given its latest timestamps. Deregister wins ties."""
    return f"({last_register} IS NOT NULL AND coalesce({last_register} > {last_deregister}, true))"


def find_inconsistent_vehicles(events: DataFrame) -> DataFrame:
    """Return the vehicles that a strict fact load drops, with flags for an invalid lifecycle start or end."""
    lifecycles = aggregate_by(
        events, ["vehicle_id"], **LIFECYCLE_AGGREGATES, event_count="count(*)"
    )
    return lifecycles.filter(f"NOT {IS_CONSISTENT}").selectExpr(
        "vehicle_id",
        "first_at",
        "last_at",
        f"NOT {HAS_VALID_START} AS bad_start",
        f"NOT {HAS_VALID_END} AS bad_end",
        "event_count",
    )


def _filter_events_while_registered(events: DataFrame) -> DataFrame:
    """Keep the events between a register and the next deregister, inclusive of both timestamps.

    ``signed_off_at`` is the vehicle's last deregister time strictly before the event, so it identifies the shift.
    Each deregister gets a marker row (``is_echo``) that sorts last within its timestamp and affects only later events.
    """
    with_markers = events.selectExpr(
        "*",
        f"explode(IF({IS_DEREGISTER}, array(false, true), array(false))) AS is_echo",
    )
    ranked = with_columns(
        with_markers,
        instant_rank=f"CASE WHEN is_echo THEN 2 WHEN {IS_REGISTER} THEN 0 ELSE 1 END",
    )
    states = Timeline.of(ranked, ["vehicle_id"], ["event_at", "instant_rank"]).annotate(
        signed_on_at=running_max(REGISTER_TIME),
        signed_off_at=running_max("IF(is_echo, event_at, NULL)"),
    )
    return states.filter(
        f"NOT is_echo AND {is_registered('signed_on_at', 'signed_off_at')}"
    )


def trim_to_shifts(events: DataFrame) -> DataFrame:
    """Apply a lenient lifecycle check that drops only the events sent while the vehicle was not registered."""
    return _filter_events_while_registered(events).select(*events.columns)


def build_shifts(events: DataFrame) -> DataFrame:
    """Sessionize events into one row per shift. A register opens one if none is open; the next deregister closes it."""
    shifts = aggregate_by(
        _filter_events_while_registered(
            events.select("vehicle_id", "event", "event_at")
        ),
        ["vehicle_id", "signed_off_at"],
        started_at="min(event_at)",
        ended_at=f"max({DEREGISTER_TIME})",
        updates=f"count_if({IS_UPDATE})",
    )
    duration = seconds_between("started_at", "ended_at")
    return shifts.selectExpr(
        "vehicle_id",
        "started_at",
        "ended_at",
        f"{duration} AS duration_seconds",
        "updates",
    )
