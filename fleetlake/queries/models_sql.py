"""DuckDB reference queries for the table builders and loads."""

from fleetlake.queries import shared_sql as sql

_RAW_WINDOW = sql.filter_by_window(sql.RAW, sql.days("2024-03-05", "2024-03-12"))
_FACT_WINDOW = sql.filter_by_window(
    "stored_events", sql.days("2024-02-25", "2024-03-06")
)
_POSITION_ORDER = "latitude NULLS FIRST, longitude NULLS FIRST"

CLEAN_EVENTS = f"""
    SELECT event, on_entity AS event_entity_type, event_at, organization_id, entity_id, latitude, longitude,
           {sql.parse_utc_timestamp("start_text")} AS entity_start, {sql.parse_utc_timestamp("finish_text")} AS entity_end, event_date,
           location_at_text IS NOT NULL AND location_at_text IS DISTINCT FROM at_text AS location_time_differs
    FROM {sql.RAW}
"""

REBUILT_PERIODS = f"FROM {sql.build_periods(sql.RAW)}"

MERGED_PERIODS = "FROM " + sql.upsert(
    sql.drop_audit_column("stored_periods"),
    sql.build_periods(_RAW_WINDOW),
    "operating_period_id",
)

PERIOD_VERSIONS = f"""
    WITH instants AS {sql.select_first_per_key(
        sql.select_announcements(sql.RAW),
        "operating_period_id, created_at",
        "true",
        "started_at DESC NULLS LAST, ended_at DESC NULLS LAST",
    )}, changes AS (
        SELECT * FROM instants WINDOW period AS (PARTITION BY operating_period_id ORDER BY created_at)
        QUALIFY row_number() OVER period = 1
             OR started_at IS DISTINCT FROM lag(started_at) OVER period
             OR ended_at IS DISTINCT FROM lag(ended_at) OVER period
    )
    SELECT operating_period_id, (row_number() OVER period)::INT AS version_no, started_at, ended_at,
           created_at AS valid_from, lead(created_at) OVER period AS valid_to
    FROM changes WINDOW period AS (PARTITION BY operating_period_id ORDER BY created_at)
"""

REBUILT_FACT = f"WITH periods AS MATERIALIZED {sql.build_periods(sql.RAW)} FROM {sql.build_fact(sql.RAW, 'periods')}"

LENIENT_FACT = f"""
    WITH periods AS MATERIALIZED {sql.build_periods(sql.RAW)} FROM {sql.build_lenient_fact(sql.RAW, "periods")}
"""

RELOADED_FACT = "FROM " + sql.upsert(
    sql.drop_audit_column("stored_events"),
    sql.build_fact(_RAW_WINDOW, "stored_periods"),
    "event_date",
)

REBUILT_VEHICLES = f"FROM {sql.build_vehicles('stored_events')}"

MERGED_VEHICLES = "FROM " + sql.upsert(
    sql.drop_audit_column("stored_vehicles"),
    sql.build_vehicles(_FACT_WINDOW),
    "vehicle_id",
)

LENIENT_VEHICLES = f"""
    WITH sent AS MATERIALIZED {sql.VEHICLE_EVENTS}
    SELECT {sql.VEHICLE_COLUMNS}, NOT bad_start AND NOT bad_end AS is_consistent
    FROM {sql.lifecycles("sent")}
    LEFT JOIN {sql.select_first_per_key("sent", "vehicle_id", "event = 'register'", "event_at, organization_id NULLS FIRST")} r
        USING (vehicle_id)
    LEFT JOIN {sql.select_first_per_key("sent", "vehicle_id", "event = 'deregister'", "event_at DESC")} d USING (vehicle_id)
    LEFT JOIN {sql.select_first_per_key("sent", "vehicle_id", "event = 'update'", f"event_at, {_POSITION_ORDER}")} f USING (vehicle_id)
    LEFT JOIN {sql.select_first_per_key("sent", "vehicle_id", "event = 'update'", f"event_at DESC, {_POSITION_ORDER}")} l
        USING (vehicle_id)
"""

REBUILT_MART = f"FROM {sql.build_mart('stored_events')}"

MERGED_MART = "FROM " + sql.upsert(
    sql.drop_audit_column("stored_op_stats"),
    sql.build_mart(_FACT_WINDOW),
    "vehicle_id, operating_period_id",
)

EVENTS_WHILE_REGISTERED = f"""
    WITH sent AS MATERIALIZED {sql.VEHICLE_EVENTS}
    SELECT vehicle_id, event, event_at, organization_id, latitude, longitude FROM sent e
    WHERE EXISTS (
        FROM sent r WHERE r.vehicle_id = e.vehicle_id AND r.event = 'register' AND r.event_at <= e.event_at
        AND NOT EXISTS (
            FROM sent d WHERE d.vehicle_id = r.vehicle_id AND d.event = 'deregister'
            AND r.event_at <= d.event_at AND d.event_at < e.event_at))
"""

SHIFTS = f"""
    WITH sent AS MATERIALIZED {sql.VEHICLE_EVENTS}
    SELECT *, {sql.seconds("started_at", "ended_at")} AS duration_seconds,
           (SELECT count(*) FROM sent u WHERE u.vehicle_id = s.vehicle_id AND u.event = 'update'
            AND u.event_at BETWEEN s.started_at AND coalesce(s.ended_at, 'infinity')) AS updates
    FROM {sql.build_shifts("sent")} s
"""
