"""Queries that replay the export through each streaming job, restarting it partway, and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.files import file_closed_at
from fleetlake.models.events import clean_records, select_vehicle_events
from fleetlake.plans.request import utc_now
from fleetlake.plans.sandbox import Sandbox
from fleetlake.quality.layers import count_landed_records
from fleetlake.scratch import new_folder
from fleetlake.sources.export import Export
from fleetlake.sources.warehouse import FACT, MART
from fleetlake.streaming import activity, fact, ingest, spells, vehicle_state
from fleetlake.streaming.replay import replay


def _replay_vehicle_events(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *tables: object,
) -> None:
    raw_df = Export(spark, data_dir).raw_records()
    replay(
        raw_df,
        "source_file",
        lambda stream_df, checkpoint: job(
            select_vehicle_events(clean_records(stream_df)), *tables, checkpoint
        ),
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files as they arrive and return raw layer record counts by event date and source file."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        sandbox.export.feed_lines(),
        "file_name",
        lambda stream_df, checkpoint: ingest.ingest_landing_stream(
            stream_df, sandbox.lake, checkpoint
        ),
        deliveries=3,
    )
    return count_landed_records(sandbox.lake.raw.read(), ["event_date", "source_file"])


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated vehicle events."""
    event_table = ingest.event_table(spark, new_folder(spark))
    _replay_vehicle_events(spark, data_dir, ingest.deduplicate, event_table)
    return event_table.read().drop("event_date")


def stream_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table after each micro-batch and return its final contents."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        sandbox.export.raw_records(),
        "source_file",
        lambda stream_df, checkpoint: fact.refresh_fact_continuously(
            clean_records(stream_df), sandbox.warehouse, checkpoint
        ),
        deliveries=3,
    )
    return sandbox.content(FACT)


def stream_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for the stored periods, including vehicles with incomplete lifecycles."""
    sandbox = Sandbox(spark, data_dir)
    _replay_vehicle_events(
        spark,
        data_dir,
        vehicle_state.track_period_stats,
        sandbox.export.periods(),
        sandbox.warehouse.mart,
    )
    return sandbox.content(MART)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position."""
    position_table = vehicle_state.position_table(spark, new_folder(spark))
    _replay_vehicle_events(
        spark, data_dir, vehicle_state.track_latest_positions, position_table
    )
    return position_table.read()


def stream_lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's registration status and whether it would pass the fact load's lifecycle check."""
    status_table = vehicle_state.status_table(spark, new_folder(spark))
    _replay_vehicle_events(
        spark, data_dir, vehicle_state.track_lifecycles, status_table
    )
    return status_table.read()


def stream_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates and reporting vehicles per organization in one-hour sliding windows."""
    window_table = activity.window_table(spark, new_folder(spark))
    _replay_vehicle_events(spark, data_dir, activity.count_in_windows, window_table)
    return window_table.read().drop("event_date")


def stream_first_fix_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay between each register event and the vehicle's first position fix."""
    delay_table = activity.delay_table(spark, new_folder(spark))
    _replay_vehicle_events(spark, data_dir, activity.match_first_fixes, delay_table)
    return delay_table.read().drop("event_date")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events, splitting on inactivity gaps longer than ten minutes."""
    session_table = spells.SessionTable(spark, new_folder(spark))
    _replay_vehicle_events(spark, data_dir, spells.track_sessions, session_table)
    return session_table.sessions()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for registered vehicles, both resolved and still open when the last file closed."""
    files_df = Export(spark, data_dir).raw_records().select("source_file").distinct()
    as_of = files_df.selectExpr(
        f"least(max({file_closed_at('source_file')}), TIMESTAMP_NTZ '{utc_now()}')"
    ).first()[0]
    alert_table = spells.alert_table(spark, new_folder(spark))
    job = partial(spells.raise_silence_alerts, clock=lambda: as_of, heartbeat=False)
    _replay_vehicle_events(spark, data_dir, job, alert_table)
    return alert_table.read().drop("event_date")
