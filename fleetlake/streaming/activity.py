"""Streaming activity metrics: sliding window counts per organization and each vehicle's time to first GPS fix.

Each job appends a reduced micro-batch to a date-partitioned state table, then recomputes the affected results from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.geo import is_valid_position
from fleetlake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    bucket_start,
    from_micros,
    seconds_between,
    to_micros,
)
from fleetlake.models.events import IS_REGISTER, IS_UPDATE, filter_updates
from fleetlake.operators.frames import broadcast_if_small, with_columns, aggregate_by
from fleetlake.operators.timeline import Timeline, running_max
from fleetlake.scratch import staged
from fleetlake.sources.tables import DailyTable, collect_distinct_dates
from fleetlake.streaming.batches import for_each_batch
from fleetlake.window import add_days

SLIDE_MINUTES = 15
WINDOW_MINUTES = 60
FIRST_FIX_WITHIN_SECONDS = 300

_WINDOWS_PER_DAY = 24 * 60 // SLIDE_MINUTES
_PANE_SCHEMA = {
    "organization_id": "string",
    "vehicle_id": "string",
    "pane_start": "timestamp_ntz",
    "updates": "bigint",
    "without_position": "bigint",
    "event_date": "date",
}
_WINDOW_SCHEMA = {
    "organization_id": "string",
    "window_start": "timestamp_ntz",
    "updates": "bigint",
    "vehicles": "bigint",
    "without_position": "bigint",
    "event_date": "date",
}
_EVENT_TIME_SCHEMA = {
    "vehicle_id": "string",
    "event_at": "timestamp_ntz",
    "is_register": "boolean",
    "event_date": "date",
}
_DELAY_SCHEMA = {
    "vehicle_id": "string",
    "registered_at": "timestamp_ntz",
    "first_fix_at": "timestamp_ntz",
    "delay_seconds": "double",
    "event_date": "date",
}


def window_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(
        spark, path, _WINDOW_SCHEMA, keys=["organization_id", "window_start"]
    )


def count_in_windows(
    events: DataFrame, windows: DailyTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain exact update and vehicle counts per organization in one-hour windows that slide every 15 minutes."""
    pane_table = DailyTable(windows.spark, f"{checkpoint}/panes", _PANE_SCHEMA)
    start_exprs = (
        f"pane_start - INTERVAL {minutes} MINUTES"
        for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
    )
    window_start_expr = f"explode(array({', '.join(start_exprs)})) AS window_start"

    def upsert_window_counts(batch_df: DataFrame, batch_token: str) -> None:
        pane_table.append_once(batch_df, batch_token)
        window_starts = batch_df.selectExpr(window_start_expr)
        dates = collect_distinct_dates(window_starts, "date(window_start)")
        affected_windows = broadcast_if_small(
            window_starts.distinct(), len(dates) * _WINDOWS_PER_DAY
        )
        candidate_panes = pane_table.read_days(
            {*dates, *(add_days(day, 1) for day in dates)}
        )
        counts = aggregate_by(
            candidate_panes.selectExpr("*", window_start_expr).join(
                affected_windows, "window_start", "left_semi"
            ),
            ["organization_id", "window_start"],
            updates="sum(updates)",
            vehicles="count(DISTINCT vehicle_id)",
            without_position="sum(without_position)",
            event_date="date(window_start)",
        )
        with staged(counts) as staged_counts:
            windows.upsert(staged_counts)

    return for_each_batch(
        filter_updates(events),
        checkpoint,
        upsert_window_counts,
        reduce=_aggregate_panes,
    )


def _aggregate_panes(events: DataFrame) -> DataFrame:
    """Count updates per vehicle in 15-minute panes, which are later rolled up into sliding windows."""
    pane_start_expr = bucket_start("event_at", SLIDE_MINUTES * MICROS_PER_MINUTE)
    return aggregate_by(
        with_columns(events, pane_start=pane_start_expr, event_date="date(event_at)"),
        ["organization_id", "vehicle_id", "pane_start", "event_date"],
        updates="count(*)",
        without_position="count_if(latitude IS NULL OR longitude IS NULL)",
    )


def delay_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, _DELAY_SCHEMA, keys=["vehicle_id", "registered_at"])


def match_first_fixes(
    events: DataFrame, delays: DailyTable, checkpoint: str
) -> DataStreamWriter:
    """Match each register event to the vehicle's first GPS fix in the next five minutes, or nulls if none yet."""
    event_time_table = DailyTable(
        delays.spark, f"{checkpoint}/moments", _EVENT_TIME_SCHEMA
    )
    # Time buckets are as long as the timeout, so a register event depends only on its own bucket and the next.
    bucket_expr = bucket_start("event_at", FIRST_FIX_WITHIN_SECONDS * MICROS_PER_SECOND)
    timeout = f"INTERVAL {FIRST_FIX_WITHIN_SECONDS} SECONDS"
    adjacent_buckets_expr = f"stack(3, slot - {timeout}, true, slot, true, slot + {timeout}, false) AS (slot, may_change)"

    def upsert_delays(batch_df: DataFrame, batch_token: str) -> None:
        event_time_table.append_once(batch_df, batch_token)
        expanded_df = with_columns(batch_df, slot=bucket_expr).selectExpr(
            "vehicle_id", adjacent_buckets_expr
        )
        with staged(
            aggregate_by(
                expanded_df, ["vehicle_id", "slot"], may_change="bool_or(may_change)"
            )
        ) as buckets:
            stored_df = with_columns(
                event_time_table.read_days(
                    collect_distinct_dates(buckets, "date(slot)")
                ),
                slot=bucket_expr,
            )
            candidates = stored_df.join(buckets, ["vehicle_id", "slot"]).filter(
                "may_change OR NOT is_register"
            )
            with staged(candidates.select(*_EVENT_TIME_SCHEMA)) as event_times, staged(
                _find_first_fixes(event_times)
            ) as first_fixes:
                delays.upsert(first_fixes)

    registers_and_fixes = events.filter(
        f"{IS_REGISTER} OR ({IS_UPDATE} AND {is_valid_position()})"
    )
    return for_each_batch(
        registers_and_fixes, checkpoint, upsert_delays, reduce=_extract_event_times
    )


def _extract_event_times(events: DataFrame) -> DataFrame:
    return (
        with_columns(events, is_register=IS_REGISTER, event_date="date(event_at)")
        .select(*_EVENT_TIME_SCHEMA)
        .distinct()
    )


def _find_first_fixes(event_times: DataFrame) -> DataFrame:
    """Find the first GPS fix at or after each register event by scanning each vehicle in reverse time order."""
    with_sort_key = with_columns(event_times, age=f"-{to_micros('event_at')}")
    matched_df = Timeline.of(
        with_sort_key, ["vehicle_id"], ["age", "is_register"]
    ).annotate(fix_age=running_max("IF(is_register, NULL, age)"))
    fix_at = from_micros("-fix_age")
    is_within_timeout = (
        f"{seconds_between('event_at', fix_at)} <= {FIRST_FIX_WITHIN_SECONDS}"
    )
    register_events = matched_df.filter("is_register").selectExpr(
        "vehicle_id",
        "event_at AS registered_at",
        f"IF({is_within_timeout}, {fix_at}, NULL) AS first_fix_at",
        "event_date",
    )
    return with_columns(
        register_events.distinct(),
        delay_seconds=seconds_between("registered_at", "first_fix_at"),
    )
