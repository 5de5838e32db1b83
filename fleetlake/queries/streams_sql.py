"""DuckDB SQL for the expected output of each streaming job once all records have arrived."""

from fleetlake.queries import shared_sql as sql

_VEHICLE_EVENTS_CTE = f"WITH sent AS MATERIALIZED {sql.VEHICLE_EVENTS}"
_IS_FIX = "event = 'update' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

RECORDS_PER_DAY_AND_FILE = f"""
    SELECT event_date, source_file, count(*) AS records, min(event_at) AS first_at, max(event_at) AS last_at
    FROM {sql.LANDED} GROUP BY event_date, source_file
"""

DISTINCT_EVENTS = f"""
    SELECT DISTINCT vehicle_id, event, event_at, organization_id, latitude, longitude FROM {sql.VEHICLE_EVENTS}
"""

MART_OF_ALL_UPDATES = f"""
    {_VEHICLE_EVENTS_CTE}, placed AS MATERIALIZED (
        SELECT *, {sql.lookup_period_id("stored_periods", "e.event_at")} AS operating_period_id
        FROM sent e WHERE event = 'update'
    )
    FROM {sql.build_mart("placed", "true", "true", "latitude NULLS FIRST, longitude NULLS FIRST")}
"""

LATEST_POSITIONS = f"""
    {_VEHICLE_EVENTS_CTE}
    SELECT vehicle_id, event_at AS position_at, latitude, longitude, organization_id
    FROM {sql.select_first_per_key("sent", "vehicle_id", _IS_FIX, "event_at DESC, latitude, longitude, organization_id NULLS FIRST")}
"""

LIFECYCLE_STATUSES = f"""
    {_VEHICLE_EVENTS_CTE}
    SELECT vehicle_id,
           CASE event WHEN 'register' THEN 'active' WHEN 'deregister' THEN 'signed_off' ELSE 'unknown' END AS status,
           event_at AS status_at, last_at AS last_seen_at, event_count, NOT bad_start AND NOT bad_end AS is_consistent
    FROM {sql.lifecycles("sent")}
    LEFT JOIN {sql.select_first_per_key("sent", "vehicle_id", "event IN ('register', 'deregister')", "event_at DESC, event")}
        USING (vehicle_id)
"""

SLIDING_WINDOWS = f"""
    SELECT organization_id, window_start, count(*) AS updates, count(DISTINCT vehicle_id) AS vehicles,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {sql.VEHICLE_EVENTS} WHERE event = 'update')
    GROUP BY organization_id, window_start
"""

FIRST_FIX_DELAYS = f"""
    {_VEHICLE_EVENTS_CTE}
    SELECT *, {sql.seconds("registered_at", "first_fix_at")} AS delay_seconds
    FROM (
        SELECT *, (SELECT min(event_at) FROM sent WHERE vehicle_id = r.vehicle_id AND {_IS_FIX}
                   AND event_at BETWEEN registered_at AND registered_at + INTERVAL 300 SECOND) AS first_fix_at
        FROM (SELECT DISTINCT vehicle_id, event_at AS registered_at FROM sent WHERE event = 'register') r)
"""

SESSIONS = f"""
    SELECT vehicle_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS event_count,
           count(*) FILTER (event = 'register') > 0 AS has_register
    FROM (
        SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY vehicle_id ORDER BY event_at) AS session
        FROM (SELECT *, {sql.seconds("lag(event_at) OVER (PARTITION BY vehicle_id ORDER BY event_at)", "event_at")}
                        AS pause
              FROM {sql.VEHICLE_EVENTS}))
    GROUP BY vehicle_id, session
"""

INACTIVITY_ALERTS = f"""
    WITH clock AS (
        SELECT least(max(try_strptime(source_file, '%Y-%m-%d-%H-%M-%S-events.json')) + INTERVAL 3 HOUR,
                     make_timestamp(epoch_us(now()))) AS moment
        FROM raw_events
    ), sent AS (SELECT vehicle_id, event, least(event_at, moment) AS event_at FROM {sql.VEHICLE_EVENTS}, clock)
    SELECT vehicle_id, event_at AS silent_since, event_at + INTERVAL 300 SECOND AS raised_at, cleared_at
    FROM (
        SELECT *, lead(event_at) OVER vehicle AS cleared_at, last(marker IGNORE NULLS) OVER vehicle AS state
        FROM (
            SELECT vehicle_id, event_at, min(event) FILTER (event IN ('register', 'deregister')) AS marker
            FROM sent GROUP BY vehicle_id, event_at)
        WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY event_at))
    WHERE state = 'register' AND raised_at < coalesce(cleared_at, (SELECT moment FROM clock))
"""
