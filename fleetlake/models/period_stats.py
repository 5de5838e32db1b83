"""Data mart of each vehicle's first and last position per operating period, and their straight-line distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.geo import distance_between
from fleetlake.functions.picks import earliest, latest, position_columns
from fleetlake.models.periods import PERIOD_ID
from fleetlake.operators.frames import aggregate_by

MART_KEY = ("vehicle_id", PERIOD_ID)


def build_period_stats(fact: DataFrame) -> DataFrame:
    """Build one row per vehicle and period with both flags, from the earliest first update and latest last update."""
    flagged = fact.filter(
        f"{PERIOD_ID} IS NOT NULL AND (is_first_op_update OR is_last_op_update)"
    )
    endpoints = aggregate_by(
        flagged,
        MART_KEY,
        first_update=earliest(
            "event_index", "latitude", "longitude", where="is_first_op_update"
        ),
        last_update=latest(
            "event_index", "latitude", "longitude", where="is_last_op_update"
        ),
    )
    return _build_mart_rows(
        endpoints.filter("first_update IS NOT NULL AND last_update IS NOT NULL")
    )


def period_stats_of_updates(updates: DataFrame) -> DataFrame:
    """Build period stats directly from updates with a period id, without using flags. Supports streaming input."""
    endpoints = aggregate_by(
        updates.filter(f"{PERIOD_ID} IS NOT NULL"),
        MART_KEY,
        first_update=earliest("latitude", "longitude"),
        last_update=latest("latitude", "longitude"),
    )
    return _build_mart_rows(endpoints)


def _build_mart_rows(endpoints: DataFrame) -> DataFrame:
    return endpoints.selectExpr(
        *MART_KEY,
        *position_columns("first_update", "first_op_update_at", "first_op_update"),
        *position_columns("last_update", "last_op_update_at", "last_op_update"),
        f"{distance_between('first_update', 'last_update')} AS distance_km",
    )
