"""Data-quality checks for a load. Violations are counted and logged as warnings; they never fail a run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fleetlake.models.events import IS_PERIOD, IS_USABLE, IS_VEHICLE
from fleetlake.models.lifecycle import IS_CONSISTENT, LIFECYCLE_AGGREGATES
from fleetlake.operators.frames import with_columns, aggregate_by

log = logging.getLogger(__name__)

# Row-level checks on cleaned records: name -> (predicate for the rows to check, violation predicate).
_RECORD_CHECKS = {
    "location_time": ("has_location_time", "location_time_differs"),
    "period_event": (IS_PERIOD, "NOT event <=> 'create'"),
    "vehicle_bounds": (IS_VEHICLE, "has_bounds"),
    "entity": ("true", f"NOT coalesce({IS_VEHICLE} OR {IS_PERIOD}, false)"),
    "usable": ("true", f"NOT ({IS_USABLE})"),
}

_WARNING_MESSAGES = {
    "location_time": "locations carry another time than their event",
    "period_event": "period records are not 'create' events",
    "vehicle_bounds": "vehicle records carry a start or a finish",
    "entity": "records are about neither a vehicle nor a period",
    "usable": "records lack an id or a valid time",
    "lifecycle": "vehicles do not begin with a register and end with a deregister",
}


def count_violations(cleaned: DataFrame) -> DataFrame:
    """Return one row per check with its ``checked`` and ``violations`` counts, computed in a single scan."""
    count_exprs = {}
    for name, (is_checked, is_violation) in _RECORD_CHECKS.items():
        count_exprs[f"{name}_checked"] = f"count_if({is_checked})"
        count_exprs[f"{name}_violations"] = f"count_if({is_checked} AND {is_violation})"
    keyed = with_columns(
        cleaned, vehicle_id=f"IF({IS_VEHICLE} AND {IS_USABLE}, entity_id, NULL)"
    )
    totals = aggregate_by(
        aggregate_by(keyed, ["vehicle_id"], **count_exprs, **LIFECYCLE_AGGREGATES),
        [],
        **{column: f"coalesce(sum({column}), 0)" for column in count_exprs},
        lifecycle_checked="count(vehicle_id)",
        lifecycle_violations=f"count_if(vehicle_id IS NOT NULL AND NOT {IS_CONSISTENT})",
    )
    stack_args = ", ".join(
        f"'{name}', {name}_checked, {name}_violations" for name in _WARNING_MESSAGES
    )
    return totals.selectExpr(
        f"stack({len(_WARNING_MESSAGES)}, {stack_args}) AS (check_name, checked, violations)"
    )


def log_violations(report: DataFrame) -> int:
    """Log a warning for each check with violations, and return the number of records the report covers."""
    counts_by_check = {
        name: (checked, violations) for name, checked, violations in report.collect()
    }
    for name, (checked, violations) in counts_by_check.items():
        if violations:
            log.warning(
                "%s: %d of %d %s", name, violations, checked, _WARNING_MESSAGES[name]
            )
    record_count, _ = counts_by_check["usable"]
    return record_count
