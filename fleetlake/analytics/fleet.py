"""Organization- and fleet-level analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlake.functions.geo import distance
from fleetlake.models.events import IS_UPDATE
from fleetlake.models.periods import PERIOD_ID
from fleetlake.operators.frames import aggregate_by
from fleetlake.operators.timeline import Timeline, running_sum
from fleetlake.scratch import materialize

ORGANIZATION_DAY_KEY = ("organization_id", "event_date")

# Pre-aggregate the fact table by vehicle and period so that hot keys cannot skew the joins.
UPDATES_BY_OWNER_AND_PERIOD_DAY = """
    WITH activity AS (
        SELECT vehicle_id, operating_period_id, count(*) AS updates
        FROM vehicles_events
        WHERE event = 'update'
        GROUP BY vehicle_id, operating_period_id
    )
    SELECT vehicles.organization_id AS owner_organization_id,
           date(operating_periods.started_at) AS period_date,
           sum(activity.updates) AS updates,
           count(DISTINCT activity.vehicle_id) AS vehicles,
           count(DISTINCT activity.operating_period_id) AS periods
    FROM activity
    LEFT JOIN vehicles ON vehicles.vehicle_id = activity.vehicle_id
    LEFT JOIN operating_periods ON operating_periods.operating_period_id = activity.operating_period_id
    GROUP BY owner_organization_id, period_date
"""


def compute_displacements(vehicles: DataFrame) -> DataFrame:
    """Compute the distance between each vehicle's first and last position in miles, km and nautical miles."""
    endpoint_columns = [
        f"{endpoint}_location_{axis}"
        for endpoint in ("first", "last")
        for axis in ("latitude", "longitude")
    ]
    units = {"distance_miles": "M", "distance_km": "K", "distance_nautical": "N"}
    return vehicles.selectExpr(
        "vehicle_id",
        *(
            f"{distance(*endpoint_columns, unit)} AS {name}"
            for name, unit in units.items()
        ),
    )


def build_activity_rollup(fact: DataFrame) -> DataFrame:
    """Compute event and exact vehicle counts per organization and day, with both subtotals and the grand total."""
    count_aggs = {
        "event_count": "count(*)",
        "updates": f"count_if({IS_UPDATE})",
        "updates_in_period": f"count_if({IS_UPDATE} AND {PERIOD_ID} IS NOT NULL)",
    }
    # Pre-aggregate by vehicle and day because the cube expands each input row into four.
    vehicle_days = aggregate_by(
        fact, [*ORGANIZATION_DAY_KEY, "vehicle_id"], **count_aggs
    )
    group_level_expr = "array('organization_day', 'organization', 'day', 'total')[int(grouping_id())] AS group_level"
    cube_aggs = (
        group_level_expr,
        *(f"sum({name}) AS {name}" for name in count_aggs),
        "count(DISTINCT vehicle_id) AS vehicles",
    )
    cube = vehicle_days.cube(*ORGANIZATION_DAY_KEY).agg(*map(expr, cube_aggs))
    return cube.select("group_level", *ORGANIZATION_DAY_KEY, *count_aggs, "vehicles")


def compute_peak_concurrency(fact: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently active vehicles per organization and day, and when it first occurred.

    A vehicle is active from its first event of the day to its last, inclusive. This is a sweep-line algorithm: each
    span emits +1 at its start and -1 at its end, and a running sum gives the active count.
    """
    spans = aggregate_by(
        fact,
        [*ORGANIZATION_DAY_KEY, "vehicle_id"],
        first_at="min(event_at)",
        last_at="max(event_at)",
    )
    boundaries = materialize(
        spans.selectExpr(
            *ORGANIZATION_DAY_KEY,
            "vehicle_id",
            "stack(2, first_at, false, last_at, true) AS (step_at, is_return)",
        )
    )
    running_counts = Timeline.of(
        boundaries, ORGANIZATION_DAY_KEY, ["step_at", "is_return", "vehicle_id"]
    ).annotate(vehicles_out=running_sum("IF(is_return, -1, 1)"))
    peaks = aggregate_by(
        running_counts.filter("NOT is_return"),
        ORGANIZATION_DAY_KEY,
        vehicles="count(*)",
        peak="min(struct(-vehicles_out AS shortfall, step_at))",
    )
    return peaks.selectExpr(
        *ORGANIZATION_DAY_KEY,
        "vehicles",
        "-peak.shortfall AS peak_vehicles",
        "peak.step_at AS peak_at",
    )
