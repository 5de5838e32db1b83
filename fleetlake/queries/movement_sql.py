"""DuckDB reference queries for the vehicle track and geospatial reports."""

from fleetlake.queries import shared_sql as sql


def _build_legs_query(partition_by: str) -> str:
    return f"""(
        SELECT *, {sql.kilometres("lat_before", "lng_before", "latitude", "longitude")} AS distance_km,
               {sql.seconds("at_before", "event_at")} AS elapsed_seconds
        FROM (
            SELECT *, lag(latitude) OVER track AS lat_before, lag(longitude) OVER track AS lng_before,
                   lag(event_at) OVER track AS at_before, row_number() OVER track AS place
            FROM {sql.FIXES} WINDOW track AS (PARTITION BY {partition_by} ORDER BY event_at, event_index)))"""


DRIVEN_DISTANCES = f"""
    SELECT vehicle_id, operating_period_id, fixes, path_km,
           {sql.kilometres("lat1", "lng1", "lat2", "lng2")} AS straight_km
    FROM (
        SELECT vehicle_id, operating_period_id, count(*) AS fixes, coalesce(sum(distance_km), 0) AS path_km,
               arg_min(latitude, place) AS lat1, arg_min(longitude, place) AS lng1,
               arg_max(latitude, place) AS lat2, arg_max(longitude, place) AS lng2
        FROM {_build_legs_query("vehicle_id, operating_period_id")} WHERE operating_period_id IS NOT NULL GROUP BY ALL)
"""

REPORTING_GAPS = f"""
    SELECT * EXCLUDE (event) FROM (
        SELECT vehicle_id, event, event_at AS gap_start, lead(event_at) OVER track AS gap_end,
               {sql.seconds("gap_start", "gap_end")} AS gap_seconds, operating_period_id,
               lead(event) OVER track AS next_event
        FROM stored_events WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_at, event_index))
    WHERE gap_seconds > 300 AND event IS DISTINCT FROM 'deregister'
"""

POSITION_JUMPS = f"""
    SELECT vehicle_id, event_at, event_index, distance_km, elapsed_seconds
    FROM {_build_legs_query("vehicle_id")} WHERE distance_km > 1 + elapsed_seconds / 18
"""

STOPS = f"""
    SELECT vehicle_id, min(event_at) AS started_at, max(event_at) AS ended_at, latitude, longitude, count(*) AS fixes,
           {sql.seconds("started_at", "ended_at")} AS duration_seconds
    FROM (
        SELECT *, sum(IF(latitude = lat_before AND longitude = lng_before AND elapsed_seconds <= 600, 0, 1))
                  OVER (PARTITION BY vehicle_id ORDER BY place) AS stay
        FROM {_build_legs_query("vehicle_id")})
    GROUP BY vehicle_id, stay, latitude, longitude HAVING duration_seconds >= 180
"""

POSITIONS_PER_MINUTE = f"""
    WITH pairs AS (
        SELECT vehicle_id, event_at, latitude, longitude, lead(event_at) OVER track AS next_at,
               lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
        FROM {sql.select_first_per_key(sql.FIXES, "vehicle_id, event_at", "true", "event_index")}
        WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_at)
    ), between_fixes AS (
        SELECT *,
               unnest(range(date_trunc('minute', event_at) + INTERVAL 1 MINUTE, next_at, INTERVAL 1 MINUTE))
                   AS minute_at
        FROM pairs WHERE next_at <= event_at + INTERVAL 300 SECOND
    )
    SELECT vehicle_id, event_at AS minute_at, latitude, longitude, false AS interpolated
    FROM pairs WHERE event_at = date_trunc('minute', event_at)
    UNION ALL
    SELECT vehicle_id, minute_at, latitude + (next_latitude - latitude) * part,
           longitude + (next_longitude - longitude) * part, true
    FROM (SELECT *, {sql.seconds("event_at", "minute_at")} / {sql.seconds("event_at", "next_at")} AS part
          FROM between_fixes)
"""

_ANCHOR_DISTANCE_KM = sql.kilometres(
    "state.latitude", "state.longitude", "fix.latitude", "fix.longitude"
)

CLEANED_TRACKS = f"""
    SELECT vehicle_id, event_date, len(track) AS fixes, walked.accepted::BIGINT AS accepted, walked.km AS clean_km
    FROM (
        SELECT *, list_reduce(track, lambda state, fix: CASE
            WHEN {_ANCHOR_DISTANCE_KM} <= 1 + {sql.seconds("state.event_at", "fix.event_at")} / 18
            THEN struct_update(fix, accepted := state.accepted + 1, km := state.km + {_ANCHOR_DISTANCE_KM})
            ELSE state END) AS walked
        FROM (
            SELECT vehicle_id, event_date,
                   list(struct_pack(event_at, latitude, longitude, accepted := 1, km := 0::DOUBLE)
                        ORDER BY event_at, event_index) AS track
            FROM {sql.FIXES} GROUP BY vehicle_id, event_date))
"""

HEATMAP = f"""
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
           floor(longitude * cells_per_degree)::INT AS cell_x,
           count(*) AS updates, count(DISTINCT vehicle_id) AS vehicles, max(event_at) AS last_seen_at
    FROM (SELECT *, unnest([8, 64, 512]) AS cells_per_degree FROM {sql.VEHICLE_EVENTS})
    WHERE event = 'update' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
"""

FLOWS = f"""
    SELECT *, trips / sum(trips) OVER (PARTITION BY from_y, from_x) AS origin_share
    FROM (
        SELECT floor(64 * first_op_update_latitude)::INT AS from_y,
               floor(64 * first_op_update_longitude)::INT AS from_x,
               floor(64 * last_op_update_latitude)::INT AS to_y, floor(64 * last_op_update_longitude)::INT AS to_x,
               count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
               avg({sql.seconds("first_op_update_at", "last_op_update_at")}) AS mean_seconds
        FROM stored_op_stats
        WHERE abs(first_op_update_latitude) <= 90 AND abs(first_op_update_longitude) <= 180
          AND abs(last_op_update_latitude) <= 90 AND abs(last_op_update_longitude) <= 180
        GROUP BY ALL)
"""

ZONES = f"""
    WITH RECURSIVE busy AS MATERIALIZED (
        SELECT floor(512 * latitude)::INT AS cell_y, floor(512 * longitude)::INT AS cell_x,
               count(DISTINCT vehicle_id) AS vehicles
        FROM {sql.FIXES} GROUP BY ALL HAVING vehicles >= 3
    ), links AS MATERIALIZED (
        SELECT a.cell_y AS from_y, a.cell_x AS from_x, b.cell_y, b.cell_x
        FROM (SELECT *, unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS dy, unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS dx
              FROM busy) a
        JOIN busy b ON b.cell_y = a.cell_y + dy AND b.cell_x = a.cell_x + dx
    ), reached AS (
        SELECT cell_y, cell_x, cell_y AS zone_y, cell_x AS zone_x FROM busy
        ANTI JOIN (FROM links WHERE (from_y, from_x) < (cell_y, cell_x)) USING (cell_y, cell_x)
        UNION
        SELECT l.cell_y, l.cell_x, zone_y, zone_x FROM reached r JOIN links l ON from_y = r.cell_y AND from_x = r.cell_x
    )
    SELECT cell_y, cell_x, vehicles, zone_y, zone_x, count(*) OVER (PARTITION BY zone_y, zone_x) AS zone_cells
    FROM busy JOIN {sql.select_first_per_key("reached", "cell_y, cell_x", "true", "zone_y, zone_x")} USING (cell_y, cell_x)
"""

ENCOUNTERS = f"""
    SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, count(*) AS meetings,
           min(a.event_at) AS first_at, max(a.event_at) AS last_at
    FROM (SELECT *, date_trunc('minute', event_at) + to_minutes(unnest([-1, 0, 1])) AS minute FROM {sql.FIXES}) a
    JOIN {sql.FIXES} b ON date_trunc('minute', b.event_at) = a.minute AND a.vehicle_id < b.vehicle_id
    WHERE abs(epoch_us(a.event_at) - epoch_us(b.event_at)) <= 30000000
      AND {sql.kilometres("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.1
    GROUP BY ALL
"""

SPEEDS_PER_CELL_AND_HOUR = f"""
    WITH legs AS (
        SELECT vehicle_id, floor(64 * latitude)::INT AS cell_y, floor(64 * longitude)::INT AS cell_x,
               hour(event_at)::INT AS hour_of_day, {sql.seconds("event_at", "next_at")} AS elapsed,
               {sql.kilometres("latitude", "longitude", "next_lat", "next_lng")} AS km
        FROM (
            SELECT *, lead(event_at) OVER track AS next_at, lead(latitude) OVER track AS next_lat,
                   lead(longitude) OVER track AS next_lng
            FROM {sql.select_first_per_key(sql.FIXES, "vehicle_id, event_at", "true", "event_index")}
            WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_at))
        WHERE elapsed <= 300 AND km <= 1 + elapsed / 18
    ), cells AS (SELECT cell_y, cell_x, 3600 * sum(km) / sum(elapsed) AS all_day FROM legs GROUP BY ALL)
    SELECT cell_y, cell_x, hour_of_day, count(*) AS legs, count(DISTINCT vehicle_id) AS vehicles,
           3600 * sum(km) / sum(elapsed) AS mean_kmh, mean_kmh / nullif(all_day, 0) AS relative_speed
    FROM legs JOIN cells USING (cell_y, cell_x) GROUP BY cell_y, cell_x, hour_of_day, all_day
"""
