"""Streaming aggregations per vehicle (in Spark's state store) or per vehicle and period (in the mart itself).

Only min, max and count aggregates are used, so the results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.picks import latest
from fleetlake.models.events import filter_valid_fixes, filter_updates
from fleetlake.models.lifecycle import (
    IS_CONSISTENT,
    LIFECYCLE_AGGREGATES,
    REGISTER_TIME,
    is_registered,
)
from fleetlake.models.period_stats import MART_KEY, period_stats_of_updates
from fleetlake.models.periods import assign_period
from fleetlake.operators.frames import aggregate_by
from fleetlake.plans.request import with_audit_column, utc_now
from fleetlake.scratch import materialize
from fleetlake.sources.tables import ChangeLogTable, BucketedTable
from fleetlake.streaming.batches import for_each_batch, upsert_aggregates

_LATEST_POSITION_SCHEMA = {
    "vehicle_id": "string",
    "position_at": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "organization_id": "string",
}
_STATUS_SCHEMA = {
    "vehicle_id": "string",
    "status": "string",
    "status_at": "timestamp_ntz",
    "last_seen_at": "timestamp_ntz",
    "event_count": "bigint",
    "is_consistent": "boolean",
}


def position_table(spark: SparkSession, path: str) -> ChangeLogTable:
    return ChangeLogTable(spark, path, _LATEST_POSITION_SCHEMA, ["vehicle_id"])


def track_latest_positions(
    events: DataFrame, positions: ChangeLogTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain each vehicle's latest GPS fix. An older, late-arriving fix never overwrites it."""
    latest_fixes = aggregate_by(
        filter_valid_fixes(events),
        ["vehicle_id"],
        fix=latest("latitude", "longitude", "organization_id"),
    )
    positions_df = latest_fixes.select("vehicle_id", "fix.*").withColumnRenamed(
        "event_at", "position_at"
    )
    return upsert_aggregates(positions_df, positions, checkpoint)


def status_table(spark: SparkSession, path: str) -> ChangeLogTable:
    return ChangeLogTable(spark, path, _STATUS_SCHEMA, ["vehicle_id"])


def track_lifecycles(
    events: DataFrame, statuses: ChangeLogTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain each vehicle's status (``active``, ``signed_off`` or ``unknown``) and its eligibility for a fact load."""
    lifecycles = aggregate_by(
        events,
        ["vehicle_id"],
        **LIFECYCLE_AGGREGATES,
        last_register_at=f"max({REGISTER_TIME})",
        event_count="count(*)",
    )
    statuses_df = lifecycles.selectExpr(
        "vehicle_id",
        f"""CASE WHEN {is_registered("last_register_at", "last_deregister_at")} THEN 'active'
            WHEN last_deregister_at IS NOT NULL THEN 'signed_off' ELSE 'unknown' END AS status""",
        "greatest(last_register_at, last_deregister_at) AS status_at",
        "last_at AS last_seen_at",
        "event_count",
        f"{IS_CONSISTENT} AS is_consistent",
    )
    return upsert_aggregates(statuses_df, statuses, checkpoint)


def track_period_stats(
    events: DataFrame, periods: DataFrame, mart: BucketedTable, checkpoint: str
) -> DataStreamWriter:
    """Keep the mart current while vehicles are still driving, so without a lifecycle check. ``periods`` is static.

    A stored row stands for its first and its last update, and is merged with those of the batch. So the stream has no
    state that grows with time, and a batch reads and rewrites only its own periods.
    """
    endpoint_columns = ", ".join(
        f"{endpoint}_op_update_{field}"
        for endpoint in ("first", "last")
        for field in ("at", "latitude", "longitude")
    )

    def upsert_period_stats(batch_df: DataFrame, _: str) -> None:
        mart.recover()
        combined_df = mart.lookup(batch_df).select(*batch_df.columns).union(batch_df)
        updates = combined_df.selectExpr(
            *MART_KEY,
            f"stack(2, {endpoint_columns}) AS (event_at, latitude, longitude)",
        )
        mart.upsert(
            materialize(with_audit_column(period_stats_of_updates(updates), utc_now()))
        )

    return for_each_batch(
        assign_period(filter_updates(events), periods),
        checkpoint,
        upsert_period_stats,
        reduce=period_stats_of_updates,
    )
