"""Streaming ingestion into the raw layer and into a deduplicated event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.times import MICROS_PER_MINUTE, time_bucket
from fleetlake.models.events import VEHICLE_EVENT_COLUMNS
from fleetlake.operators.frames import (
    with_columns,
    fits_broadcast,
    null_safe_join,
    materialize_lookup,
)
from fleetlake.schemas import EVENT_LOG
from fleetlake.sources.lake import Lake
from fleetlake.sources.landing import (
    get_quarantined_lines,
    filter_event_files,
    sort_out,
)
from fleetlake.sources.tables import DailyTable, collect_distinct_dates
from fleetlake.streaming.batches import for_each_batch


def ingest_landing_stream(
    lines: DataFrame, lake: Lake, checkpoint: str
) -> DataStreamWriter:
    """Append each record from incoming event files to its date partition in the raw layer, exactly once."""

    def ingest_batch(parsed_df: DataFrame, batch_token: str) -> None:
        lake.quarantine("lines", batch_token, get_quarantined_lines(parsed_df))
        lake.raw.append_once(parsed_df.filter("reason IS NULL"), batch_token)

    return for_each_batch(
        filter_event_files(lines), checkpoint, ingest_batch, reduce=sort_out
    )


def event_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, EVENT_LOG)


def deduplicate(
    events: DataFrame, seen: DailyTable, checkpoint: str
) -> DataStreamWriter:
    """Append each distinct vehicle event to ``seen`` once, no matter how often or how late duplicates arrive.

    The target table is the deduplication state: duplicates share a timestamp, so only the batch's dates are read.
    To limit the shuffle, stored events are prefiltered to those matching one of the batch's hashes or, if there are too
    many to broadcast, one of its one-minute buckets.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return with_columns(
            batch_df.select(*VEHICLE_EVENT_COLUMNS).distinct(),
            event_date="date(event_at)",
        )

    def append_new_events(batch_df: DataFrame, batch_token: str) -> None:
        can_broadcast = fits_broadcast(batch_df, batch_df.count())
        prefilter_expr = (
            "xxhash64(vehicle_id, event_at)"
            if can_broadcast
            else time_bucket("event_at", MICROS_PER_MINUTE)
        )
        batch_keys = materialize_lookup(
            batch_df.selectExpr(f"{prefilter_expr} AS sieve").distinct()
        )
        stored_df = with_columns(
            seen.read_days(collect_distinct_dates(batch_df)), sieve=prefilter_expr
        )
        candidates = stored_df.join(batch_keys, "sieve", "left_semi").select(
            *VEHICLE_EVENT_COLUMNS
        )
        seen.append_once(
            null_safe_join(batch_df, candidates, VEHICLE_EVENT_COLUMNS, "left_anti"),
            batch_token,
        )

    return for_each_batch(
        events, checkpoint, append_new_events, reduce=deduplicate_batch
    )
