"""DuckDB reference queries for the operating period and fleet reports."""

from fleetlake.queries import shared_sql as sql

_VALID_PERIODS = "(FROM stored_periods WHERE started_at <= ended_at)"

OVERLAPPING_PERIODS = f"""
    SELECT *, (SELECT count(*) FROM stored_events
               WHERE event_at BETWEEN overlap_start AND overlap_end) AS ambiguous_events
    FROM (
        SELECT a.operating_period_id AS period_a, b.operating_period_id AS period_b,
               greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
        FROM {_VALID_PERIODS} a JOIN {_VALID_PERIODS} b
        ON a.operating_period_id < b.operating_period_id AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at)
"""

VEHICLES_IN_PERIODS = """
    SELECT vehicle_id, operating_period_id, count(*) AS event_count, count(*) FILTER (matches > 1) AS shared_events,
           min(event_at) AS first_at, max(event_at) AS last_at
    FROM (
        SELECT vehicle_id, p.operating_period_id, event_at,
               count(*) OVER (PARTITION BY vehicle_id, event_at, event_index) AS matches
        FROM stored_events JOIN stored_periods p ON event_at BETWEEN started_at AND ended_at)
    GROUP BY vehicle_id, operating_period_id
"""

PERIOD_OF_LAST_REGISTER = f"""
    SELECT *, {sql.lookup_period_id("stored_periods", "registered_at")} AS operating_period_id
    FROM (
        SELECT vehicle_id, event_at, event_index,
               (SELECT max(r.event_at) FROM stored_events r
                WHERE r.vehicle_id = e.vehicle_id AND r.event = 'register'
                AND r.event_at <= e.event_at) AS registered_at
        FROM stored_events e)
"""

SHIFT_TIME_PER_PERIOD = f"""
    SELECT operating_period_id, count(DISTINCT vehicle_id) AS vehicles,
           coalesce(sum({sql.seconds("greatest(p.started_at, s.started_at)", "least(p.ended_at, s.ended_at)")})
                    FILTER (vehicle_id IS NOT NULL), 0) AS vehicle_seconds,
           vehicle_seconds / {sql.seconds("p.started_at", "p.ended_at")} AS mean_fleet
    FROM stored_periods p
    LEFT JOIN (FROM {sql.build_shifts("stored_events")} WHERE started_at < ended_at) s
        ON s.started_at < p.ended_at AND p.started_at < s.ended_at
    WHERE p.started_at < p.ended_at
    GROUP BY operating_period_id, p.started_at, p.ended_at
"""

ACTIVITY_BETWEEN_PERIODS = f"""
    WITH gaps AS (
        SELECT DISTINCT ended_at AS gap_start,
               (SELECT min(n.started_at) FROM {_VALID_PERIODS} n WHERE n.started_at > p.ended_at) AS gap_end
        FROM {_VALID_PERIODS} p
        WHERE NOT EXISTS (FROM {_VALID_PERIODS} o WHERE o.started_at <= p.ended_at AND p.ended_at < o.ended_at)
    )
    SELECT gap_start, gap_end, count(vehicle_id) AS updates, count(DISTINCT vehicle_id) AS vehicles
    FROM gaps LEFT JOIN (FROM stored_events WHERE event = 'update') ON gap_start < event_at AND event_at < gap_end
    WHERE gap_end IS NOT NULL GROUP BY gap_start, gap_end
"""

LAST_FIX_OF_PERIOD = f"""
    SELECT p.operating_period_id, vehicle_id, event_at AS fix_at, latitude, longitude,
           {sql.seconds("event_at", "ended_at")} AS age_seconds
    FROM stored_periods p JOIN {sql.FIXES} ON event_at BETWEEN ended_at - INTERVAL 900 SECOND AND ended_at
    QUALIFY row_number() OVER (PARTITION BY p.operating_period_id, vehicle_id ORDER BY event_at DESC, event_index) = 1
"""

DISTANCES_PER_PERIOD = """
    SELECT operating_period_id, started_at, count(vehicle_id) AS vehicles, count(km) AS measured,
           sum(km) AS total_km, avg(km) AS mean_km, median(km) AS median_km, max(km) AS max_km
    FROM stored_periods
    FULL JOIN (SELECT *, IF(isfinite(distance_km), distance_km, NULL) AS km FROM stored_op_stats)
        USING (operating_period_id)
    GROUP BY operating_period_id, started_at
"""

FARTHEST_VEHICLES = """
    SELECT operating_period_id,
           (row_number() OVER (PARTITION BY operating_period_id ORDER BY distance_km DESC, vehicle_id))::INT AS place,
           vehicle_id, distance_km,
           distance_km / nullif(sum(distance_km) OVER (PARTITION BY operating_period_id), 0) AS share
    FROM stored_op_stats WHERE isfinite(distance_km) QUALIFY place <= 3
"""

UPDATES_PER_OWNER_AND_PERIOD_DAY = """
    SELECT v.organization_id AS owner_organization_id, p.started_at::DATE AS period_date, count(*) AS updates,
           count(DISTINCT e.vehicle_id) AS vehicles, count(DISTINCT e.operating_period_id) AS periods
    FROM stored_events e
    LEFT JOIN stored_vehicles v ON v.vehicle_id = e.vehicle_id
    LEFT JOIN stored_periods p ON p.operating_period_id = e.operating_period_id
    WHERE e.event = 'update' GROUP BY ALL
"""

DISPLACEMENTS = f"""
    SELECT vehicle_id, km / 1.609344 AS distance_miles, km AS distance_km, km / 1.609344 * 0.8684 AS distance_nautical
    FROM (SELECT vehicle_id, {sql.kilometres(
        "first_location_latitude", "first_location_longitude", "last_location_latitude", "last_location_longitude"
    )} AS km FROM stored_vehicles)
"""

ACTIVITY_WITH_SUBTOTALS = """
    SELECT ['organization_day', 'organization', 'day', 'total'][grouping(organization_id, event_date) + 1]
               AS group_level,
           organization_id, event_date, count(*) AS event_count, count(*) FILTER (event = 'update') AS updates,
           count(operating_period_id) FILTER (event = 'update') AS updates_in_period,
           count(DISTINCT vehicle_id) AS vehicles
    FROM stored_events GROUP BY CUBE (organization_id, event_date) HAVING count(*) > 0
"""

DAILY_PEAKS = """
    WITH spans AS (
        SELECT organization_id, event_date, vehicle_id, min(event_at) AS first_at, max(event_at) AS last_at
        FROM stored_events GROUP BY ALL
    ), departures AS (
        SELECT a.organization_id, a.event_date, a.vehicle_id, a.first_at, count(*) AS vehicles_out
        FROM spans a JOIN spans b ON a.organization_id IS NOT DISTINCT FROM b.organization_id
            AND a.event_date = b.event_date AND a.first_at BETWEEN b.first_at AND b.last_at
        GROUP BY ALL
    )
    SELECT organization_id, event_date, count(*) AS vehicles, max(vehicles_out) AS peak_vehicles,
           first(first_at ORDER BY vehicles_out DESC, first_at) AS peak_at
    FROM departures GROUP BY organization_id, event_date
"""

HEAVY_HITTER_VEHICLES = """
    SELECT organization_id, data.id AS vehicle_id, count(*) AS estimated_records,
           (sum(count(*)) OVER (PARTITION BY organization_id))::BIGINT AS organization_records
    FROM raw_events WHERE on_entity = 'vehicle' AND data.id IS NOT NULL
    GROUP BY organization_id, data.id QUALIFY estimated_records * 100 >= organization_records
"""

# Exact baselines for validating the approximate active vehicle counts and report interval quantiles.
EXACT_ACTIVE_VEHICLES = """
    WITH active AS (SELECT DISTINCT organization_id, event_date, vehicle_id FROM stored_events)
    SELECT d.organization_id, d.event_date,
           count(DISTINCT vehicle_id) FILTER (a.event_date = d.event_date) AS vehicles_1d,
           count(DISTINCT vehicle_id) AS vehicles_7d
    FROM (SELECT DISTINCT organization_id, event_date FROM active) d
    JOIN active a ON a.organization_id IS NOT DISTINCT FROM d.organization_id
        AND a.event_date BETWEEN d.event_date - 6 AND d.event_date
    GROUP BY d.organization_id, d.event_date
"""

SORTED_REPORT_INTERVALS = f"""
    SELECT organization_id, list(seconds ORDER BY seconds) AS intervals
    FROM (
        SELECT organization_id, {sql.seconds("lag(event_at) OVER daily", "event_at")} AS seconds
        FROM stored_events WHERE event = 'update'
        WINDOW daily AS (PARTITION BY vehicle_id, event_date ORDER BY event_at, event_index))
    WHERE seconds IS NOT NULL GROUP BY organization_id
"""
