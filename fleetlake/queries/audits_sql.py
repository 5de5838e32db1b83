"""DuckDB reference SQL for the audit queries."""

from fleetlake.queries import shared_sql as sql

CHECK_COUNTS = f"""
    WITH raw AS MATERIALIZED {sql.RAW}
    SELECT 'location_time' AS check_name, count(*) AS checked,
           count(*) FILTER (at_text IS DISTINCT FROM location_at_text) AS violations
    FROM raw WHERE location_at_text IS NOT NULL
    UNION ALL SELECT 'period_event', count(*), count(*) FILTER (event IS DISTINCT FROM 'create')
    FROM raw WHERE on_entity = 'operating_period'
    UNION ALL SELECT 'vehicle_bounds', count(*), count(coalesce(start_text, finish_text))
    FROM raw WHERE on_entity = 'vehicle'
    UNION ALL SELECT 'entity', count(*),
           count(*) FILTER (coalesce(on_entity, '') NOT IN ('vehicle', 'operating_period'))
    FROM raw
    UNION ALL SELECT 'usable', count(*), count(*) FILTER (entity_id IS NULL OR event_at IS NULL) FROM raw
    UNION ALL SELECT 'lifecycle', count(*), count(*) FILTER (bad_start OR bad_end)
    FROM {sql.lifecycles(sql.select_vehicle_events("raw"))}
"""

INCONSISTENT_VEHICLES = f"""
    SELECT vehicle_id, first_at, last_at, bad_start, bad_end, event_count
    FROM {sql.lifecycles(sql.VEHICLE_EVENTS)} WHERE bad_start OR bad_end
"""

DUPLICATE_DELIVERIES = f"""
    SELECT vehicle_id, event, event_at, count(*) AS copies, count(DISTINCT source_file) AS files,
           count(DISTINCT [latitude, longitude]) AS positions
    FROM {sql.VEHICLE_EVENTS} GROUP BY vehicle_id, event, event_at HAVING count(*) > 1
"""

DAY_COVERAGE = f"""
    WITH raw AS MATERIALIZED {sql.RAW},
    calendar AS (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
                 FROM raw)
    SELECT event_date, count(event_at) AS records, count(*) FILTER (on_entity = 'vehicle') AS vehicle_records,
           count(*) FILTER (on_entity = 'operating_period') AS period_records,
           CASE WHEN records = 0 THEN 'missing'
                WHEN event_date IN (SELECT event_date FROM stored_events) THEN 'loaded' ELSE 'pending' END AS status
    FROM calendar LEFT JOIN raw USING (event_date) GROUP BY event_date
"""

RAW_FACT_RECONCILIATION = f"""
    SELECT event_date, coalesce(sum(r.n), 0)::BIGINT AS raw_rows, coalesce(sum(f.n), 0)::BIGINT AS fact_rows,
           count(r.n + f.n) AS vehicles_in_both, count(*) FILTER (f.n IS NULL) AS vehicles_raw_only,
           count(*) FILTER (r.n IS NULL) AS vehicles_fact_only
    FROM (SELECT event_at::DATE AS event_date, vehicle_id, count(*) AS n FROM {sql.VEHICLE_EVENTS} GROUP BY ALL) r
    FULL JOIN (SELECT event_date, vehicle_id, count(*) AS n FROM stored_events GROUP BY ALL) f
        USING (event_date, vehicle_id)
    GROUP BY event_date
"""

INTEGRITY_VIOLATIONS = """
    SELECT 'fact_vehicle_unknown' AS check_name, count(*) AS violations
    FROM stored_events ANTI JOIN stored_vehicles USING (vehicle_id)
    UNION ALL SELECT 'fact_period_unknown', count(operating_period_id)
    FROM stored_events ANTI JOIN stored_periods USING (operating_period_id)
    UNION ALL SELECT 'fact_first_flag_repeated', count(*)
    FROM (SELECT vehicle_id FROM stored_events WHERE is_first_update GROUP BY vehicle_id HAVING count(*) > 1)
    UNION ALL SELECT 'vehicle_without_events', count(*) FROM stored_vehicles ANTI JOIN stored_events USING (vehicle_id)
    UNION ALL SELECT 'mart_period_unknown', count(*)
    FROM stored_op_stats ANTI JOIN stored_periods USING (operating_period_id)
    UNION ALL SELECT 'mart_pair_not_in_fact', count(*)
    FROM stored_op_stats ANTI JOIN stored_events USING (vehicle_id, operating_period_id)
    UNION ALL SELECT 'fact_pair_not_in_mart', count(operating_period_id)
    FROM (SELECT DISTINCT vehicle_id, operating_period_id FROM stored_events WHERE event = 'update')
    ANTI JOIN stored_op_stats USING (vehicle_id, operating_period_id)
"""

_ENDPOINTS_MATCH = " AND ".join(
    f"s.{endpoint}_op_update_{field} IS NOT DISTINCT FROM r.{endpoint}_op_update_{field}"
    for endpoint in ("first", "last")
    for field in ("at", "latitude", "longitude")
)

DRIFTED_MART_ROWS = f"""
    SELECT vehicle_id, operating_period_id,
           CASE WHEN s.vehicle_id IS NULL THEN 'missing' WHEN r.vehicle_id IS NULL THEN 'orphaned'
                ELSE 'stale' END AS status,
           s.distance_km AS stored_km, r.distance_km AS rebuilt_km
    FROM stored_op_stats s FULL JOIN {sql.build_mart("stored_events")} r USING (vehicle_id, operating_period_id)
    WHERE NOT ({_ENDPOINTS_MATCH})
       OR (s.distance_km IS NULL) <> (r.distance_km IS NULL) OR abs(s.distance_km - r.distance_km) > 0.001
"""
