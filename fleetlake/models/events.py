"""Cleaned layer: flattens, renames and casts raw records to form the input for every model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.functions.geo import nan_to_null, is_valid_position
from fleetlake.functions.times import parse_time
from fleetlake.operators.frames import with_column_once

# SQL predicates for the entity types and event types that the models support.
IS_VEHICLE = "event_entity_type = 'vehicle'"
IS_PERIOD = "event_entity_type = 'operating_period'"
IS_REGISTER = "event <=> 'register'"
IS_UPDATE = "event <=> 'update'"
IS_DEREGISTER = "event <=> 'deregister'"

IS_USABLE = "entity_id IS NOT NULL AND event_at IS NOT NULL"

# Tie-breaker for a vehicle's events with the same timestamp: register sorts first, deregister last.
LIFECYCLE_RANK = (
    f"CASE WHEN {IS_REGISTER} THEN 0 WHEN {IS_DEREGISTER} THEN 2 ELSE 1 END"
)

# Cleaned-layer columns read by the models.
MODEL_COLUMNS = (
    "event",
    "event_entity_type",
    "event_at",
    "organization_id",
    "entity_id",
    "latitude",
    "longitude",
    "entity_start",
    "entity_end",
)
CLEAN_COLUMNS = (*MODEL_COLUMNS, "event_date", "location_time_differs")
VEHICLE_EVENT_COLUMNS = (
    "vehicle_id",
    "event",
    "event_at",
    "organization_id",
    "latitude",
    "longitude",
)

_PAYLOAD_COLUMNS = (
    "data.id AS entity_id",
    f"{nan_to_null('data.location.lat')} AS latitude",
    f"{nan_to_null('data.location.lng')} AS longitude",
    "data.location.at AS location_at_text",
    "data.start AS start_text",
    "data.finish AS finish_text",
)


def flatten(raw_df: DataFrame) -> DataFrame:
    """Flatten the nested fields of raw-layer rows into columns, leaving string values unparsed."""
    header_columns = (
        "event_date",
        "source_file",
        "event",
        "on_entity",
        "at_text",
        "organization_id",
    )
    return raw_df.selectExpr(*header_columns, *_PAYLOAD_COLUMNS)


def with_event_time(raw_df: DataFrame) -> DataFrame:
    """Add ``event_at`` as a UTC timestamp (null if unparseable), unless the column already exists."""
    return (
        raw_df
        if "event_at" in raw_df.columns
        else with_column_once(raw_df, "event_at", parse_time("at_text"))
    )


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned columns, source file and two data quality flags for every raw record, valid or not."""
    # Flatten the payload first, because Spark cannot prune nested fields through the timestamp parsing step.
    return with_event_time(raw_df.selectExpr("*", *_PAYLOAD_COLUMNS)).selectExpr(
        "event",
        "on_entity AS event_entity_type",
        "event_at",
        "organization_id",
        "entity_id",
        "latitude",
        "longitude",
        f"{parse_time('start_text')} AS entity_start",
        f"{parse_time('finish_text')} AS entity_end",
        "date(event_at) AS event_date",
        "location_at_text IS NOT NULL AND NOT location_at_text <=> at_text AS location_time_differs",
        "location_at_text IS NOT NULL AS has_location_time",
        "start_text IS NOT NULL OR finish_text IS NOT NULL AS has_bounds",
        "source_file",
    )


def select_vehicle_events(cleaned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select vehicle events of any type that have an id and a valid timestamp, keeping duplicates."""
    valid_df = cleaned_df.filter(f"{IS_VEHICLE} AND {IS_USABLE}").withColumnRenamed(
        "entity_id", "vehicle_id"
    )
    return valid_df.select(*VEHICLE_EVENT_COLUMNS, *extra_columns)


def select_period_records(cleaned_df: DataFrame) -> DataFrame:
    """Select operating period records that have an id and a valid timestamp, regardless of event type."""
    return cleaned_df.filter(f"{IS_PERIOD} AND {IS_USABLE}").selectExpr(
        "entity_id AS operating_period_id",
        "organization_id",
        "event_at AS created_at",
        "entity_start AS started_at",
        "entity_end AS ended_at",
    )


def filter_updates(events: DataFrame) -> DataFrame:
    """Filter vehicle events or fact rows to position updates, with or without coordinates."""
    return events.filter("event = 'update'")


def filter_valid_fixes(events: DataFrame) -> DataFrame:
    """Filter to position updates with a valid latitude and longitude."""
    return filter_updates(events).filter(is_valid_position())
