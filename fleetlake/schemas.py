"""Schemas for every layer, as ordered ``column: type`` mappings. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

PAYLOAD = "struct<id:string,location:struct<lat:double,lng:double,at:string>,start:string,finish:string>"

FEED_LINES: Schema = {"file_name": "string", "line": "string"}

RAW_OBJECTS: Schema = {"object_key": "string", "body": "string"}

RAW_RECORDS: Schema = {
    "event": "string",
    "on_entity": "string",
    "at_text": "string",
    "data": PAYLOAD,
    "organization_id": "string",
    "source_file": "string",
}

RAW_LAYER: Schema = {**RAW_RECORDS, "event_date": "date"}

# Vehicle events as received, before they are indexed and assigned to operating periods.
EVENT_LOG: Schema = {
    "vehicle_id": "string",
    "event": "string",
    "event_at": "timestamp_ntz",
    "organization_id": "string",
    "latitude": "double",
    "longitude": "double",
    "event_date": "date",
}

RUN_REQUESTS: Schema = {
    "request_id": "bigint",
    "run_date": "date",
    "run_mode": "string",
    "reload_from": "string",
    "reload_to": "string",
    "drop_tables": "string",
}

# Timestamp of the run that wrote the row.
AUDIT_COLUMN = "last_updated_at"

OPERATING_PERIODS: Schema = {
    "operating_period_id": "string",
    "organization_id": "string",
    "created_at": "timestamp_ntz",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    AUDIT_COLUMN: "timestamp_ntz",
}

VEHICLES_EVENTS: Schema = {
    "event": "string",
    "event_at": "timestamp_ntz",
    "organization_id": "string",
    "vehicle_id": "string",
    "latitude": "double",
    "longitude": "double",
    "event_index": "int",
    "operating_period_id": "string",
    "is_first_update": "boolean",
    "is_last_update": "boolean",
    "is_first_op_update": "boolean",
    "is_last_op_update": "boolean",
    "event_date": "date",
    AUDIT_COLUMN: "timestamp_ntz",
}

VEHICLES: Schema = {
    "vehicle_id": "string",
    "organization_id": "string",
    "registered_at": "timestamp_ntz",
    "deregistered_at": "timestamp_ntz",
    "first_location_update_at": "timestamp_ntz",
    "first_location_latitude": "double",
    "first_location_longitude": "double",
    "last_location_update_at": "timestamp_ntz",
    "last_location_latitude": "double",
    "last_location_longitude": "double",
    AUDIT_COLUMN: "timestamp_ntz",
}

VEHICLES_OP_STATS: Schema = {
    "vehicle_id": "string",
    "operating_period_id": "string",
    "first_op_update_at": "timestamp_ntz",
    "first_op_update_latitude": "double",
    "first_op_update_longitude": "double",
    "last_op_update_at": "timestamp_ntz",
    "last_op_update_latitude": "double",
    "last_op_update_longitude": "double",
    "distance_km": "double",
    AUDIT_COLUMN: "timestamp_ntz",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def content_columns(schema: Schema) -> list[str]:
    """Return the columns a model computes: all except the audit column."""
    return [name for name in schema if name != AUDIT_COLUMN]
