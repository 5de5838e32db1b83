"""Streaming jobs that sessionize each vehicle's events by inactivity gap alone: activity sessions and silence alerts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.analytics.tracks import REPORTING_GAP_SECONDS
from fleetlake.functions.times import MICROS_PER_SECOND, time_bucket
from fleetlake.models.lifecycle import DEREGISTER_TIME, REGISTER_TIME, is_registered
from fleetlake.operators.frames import with_columns, aggregate_by
from fleetlake.plans.request import utc_now
from fleetlake.sources.tables import (
    DailyTable,
    collect_distinct_dates,
    build_date_filter,
)
from fleetlake.streaming.batches import for_each_batch
from fleetlake.window import DateWindow, add_days

SESSION_GAP_SECONDS = 600
# Alerts are partitioned by the date they were cleared; active alerts use this sentinel date.
NOT_CLEARED = date.max

_SESSION_SCHEMA = {
    "vehicle_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "event_count": "bigint",
    "last_register_at": "timestamp_ntz",
    "last_deregister_at": "timestamp_ntz",
    "last_batch": "string",
    "event_date": "date",
}
_ALERT_SCHEMA = {
    "vehicle_id": "string",
    "silent_since": "timestamp_ntz",
    "raised_at": "timestamp_ntz",
    "cleared_at": "timestamp_ntz",
    "event_date": "date",
}

_VEHICLE_DAY_KEYS = ["vehicle_id", "event_date"]
_MERGE_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "event_count": "sum(event_count)",
    "last_register_at": "max(last_register_at)",
    "last_deregister_at": "max(last_deregister_at)",
}


def _build_ordered_window(keys: list[str]) -> str:
    """Build a time-ordered window spec. Its size is bounded: even a busy vehicle has few sessions per gap interval."""
    return f"PARTITION BY {', '.join(keys)} ORDER BY started_at, ended_at"


class SessionTable:
    """A table of vehicle sessions: runs of events with no gap longer than ``gap_seconds``.

    Sessions are stored split at midnight, so a batch rewrites only the date partitions of its own events.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        self.table = DailyTable(spark, path, _SESSION_SCHEMA)
        self.gap_seconds = gap_seconds
        self.gap = f"INTERVAL {gap_seconds} SECONDS"

    def pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions by gap-length time bucket, which cannot span two sessions."""
        single_event_sessions = events.selectExpr(
            "vehicle_id",
            "date(event_at) AS event_date",
            f"{time_bucket('event_at', self.gap_seconds * MICROS_PER_SECOND)} AS slot",
            "event_at AS started_at",
            "event_at AS ended_at",
            "1L AS event_count",
            f"{REGISTER_TIME} AS last_register_at",
            f"{DEREGISTER_TIME} AS last_deregister_at",
        )
        return aggregate_by(
            single_event_sessions, [*_VEHICLE_DAY_KEYS, "slot"], **_MERGE_AGGREGATES
        ).drop("slot")

    def absorb(self, partial_sessions: DataFrame, batch_token: str) -> None:
        """Merge partial sessions into the stored sessions for their dates. Late data may merge two sessions into one.

        A partition's rows are written together with the batch token, so a replay skips partitions that already have it.
        """
        self.table.recover()
        dates = collect_distinct_dates(partial_sessions)
        dates -= collect_distinct_dates(
            self.table.read_days(dates).filter(f"last_batch = '{batch_token}'")
        )

        def merge_partial_sessions(stored_df: DataFrame) -> DataFrame:
            combined_df = stored_df.unionByName(
                partial_sessions.filter(build_date_filter(dates)),
                allowMissingColumns=True,
            )
            return with_columns(
                self._merged(combined_df, _VEHICLE_DAY_KEYS),
                last_batch=f"'{batch_token}'",
            )

        self.table.rewrite(dates, merge_partial_sessions)

    def sessions(self) -> DataFrame:
        """Return the sessions, merged across midnight."""
        return self._merged(self.table.read(), ["vehicle_id"]).selectExpr(
            "vehicle_id",
            "started_at",
            "ended_at",
            "event_count",
            "last_register_at IS NOT NULL AS has_register",
        )

    def _merged(self, spells: DataFrame, keys: list[str]) -> DataFrame:
        previous_expiry = f"max(ended_at) OVER ({_build_ordered_window(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {self.gap}"
        flagged_df = with_columns(
            spells, begins=f"coalesce(started_at > {previous_expiry}, true)"
        )
        numbered_df = with_columns(
            flagged_df, spell=f"count_if(begins) OVER ({_build_ordered_window(keys)})"
        )
        return aggregate_by(numbered_df, [*keys, "spell"], **_MERGE_AGGREGATES)


def track_sessions(
    events: DataFrame, spells: SessionTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain each vehicle's activity sessions, including the latest one that is still open."""
    return for_each_batch(events, checkpoint, spells.absorb, reduce=spells.pieces)


def alert_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, _ALERT_SCHEMA)


class _WeeklySnapshots:
    """Monday snapshots, created on demand, with one row per vehicle aggregating all its earlier sessions.

    A batch starts from the latest snapshot instead of scanning all sessions. Late events invalidate later snapshots.
    """

    def __init__(self, spells: SessionTable, path: str):
        self._spells = spells.table
        self._summaries = DailyTable(spells.table.spark, path, _SESSION_SCHEMA)

    def void_after(self, day: date) -> None:
        self._summaries.clear_partitions(
            [monday for monday in self._summaries.days() if monday > day]
        )

    def before(self, day: date) -> DataFrame:
        """Return one row per vehicle aggregating its sessions before ``day``."""
        monday = add_days(day, -day.weekday())
        if self._summaries.last_day() != monday:
            snapshot = with_columns(
                self._up_to(monday), last_batch="''", event_date=f"DATE '{monday}'"
            )
            self._summaries.replace_partitions(snapshot)
        return self._up_to(day)

    def _up_to(self, day: date) -> DataFrame:
        snapshot_date = self._summaries.last_day()
        recent_sessions = self._spells.read(DateWindow(snapshot_date, day)).filter(
            f"event_date < DATE '{day}'"
        )
        return aggregate_by(
            self._summaries.read_days([snapshot_date] if snapshot_date else []).union(
                recent_sessions
            ),
            ["vehicle_id"],
            **_MERGE_AGGREGATES,
        )


def raise_silence_alerts(
    events: DataFrame,
    alerts: DailyTable,
    checkpoint: str,
    silence_seconds: int = REPORTING_GAP_SECONDS,
    clock: Callable[[], datetime] = utc_now,
    heartbeat: bool = True,
) -> DataStreamWriter:
    """Maintain an alert for each reporting gap of a registered vehicle. ``cleared_at`` is null while it is active.

    An alert is raised by the first batch after ``raised_at`` in processing time (``clock``), independent of device
    clocks: future timestamps are clamped to now. With ``heartbeat``, every trigger runs a batch even if the feed stops.
    The vehicle's next event clears the alert, and late events that fill the gap retract it.
    """
    session_table = SessionTable(alerts.spark, f"{checkpoint}/spells", silence_seconds)
    snapshots = _WeeklySnapshots(session_table, f"{checkpoint}/history")
    vehicle_window = _build_ordered_window(["vehicle_id"])

    def build_partial_sessions(batch_df: DataFrame) -> DataFrame:
        vehicle_events = batch_df.filter("vehicle_id IS NOT NULL")
        return session_table.pieces(
            with_columns(
                vehicle_events, event_at=f"least(event_at, TIMESTAMP_NTZ '{clock()}')"
            )
        )

    def update_alerts(partial_sessions: DataFrame, batch_token: str) -> None:
        # Alerts cleared before the batch's first date cannot change, so one summary row per vehicle covers that history.
        now = clock()
        window = DateWindow(
            start=min(collect_distinct_dates(partial_sessions), default=now.date())
        )
        snapshots.void_after(window.start)
        session_table.absorb(partial_sessions, batch_token)
        history = snapshots.before(window.start)
        gaps = history.unionByName(
            session_table.table.read(window).select(*history.columns)
        ).selectExpr(
            "vehicle_id",
            "ended_at AS silent_since",
            f"ended_at + {session_table.gap} AS raised_at",
            f"lead(started_at) OVER ({vehicle_window}) AS cleared_at",
            f"max(last_register_at) OVER ({vehicle_window}) AS signed_on_at",
            f"max(last_deregister_at) OVER ({vehicle_window}) AS signed_off_at",
        )
        exceeds_threshold = f"raised_at < coalesce(cleared_at, TIMESTAMP_NTZ '{now}')"
        raised_alerts = gaps.filter(
            f"{is_registered('signed_on_at', 'signed_off_at')} AND {exceeds_threshold}"
        )
        dated_alerts = with_columns(
            raised_alerts,
            event_date=f"coalesce(date(cleared_at), DATE '{NOT_CLEARED}')",
        )
        alerts.replace_partitions(dated_alerts, alerts.days(window))

    if heartbeat:
        heartbeat_stream = (
            alerts.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        events = events.unionByName(
            heartbeat_stream.selectExpr("value AS tick"), allowMissingColumns=True
        )
    return for_each_batch(
        events, checkpoint, update_alerts, reduce=build_partial_sessions
    )
