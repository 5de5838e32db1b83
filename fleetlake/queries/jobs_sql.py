"""DuckDB reference SQL for the refresh and maintenance jobs."""

from fleetlake.queries import shared_sql as sql

_MART_KEY = "vehicle_id, operating_period_id"


def _build_load_ctes(window: str, raw: str, start: str = "") -> str:
    """Build CTEs for the four warehouse tables after one run; ``start`` is a clause that filters the stored tables."""
    tables = ("periods", "events", "vehicles", "op_stats")
    existing = {
        name: f"(FROM {sql.drop_audit_column(f'stored_{name}')} {start})"
        for name in tables
    }
    return f"""
        WITH run AS MATERIALIZED {window},
        records AS MATERIALIZED {sql.filter_by_window(raw, "run")},
        periods AS MATERIALIZED {sql.upsert(existing["periods"], sql.build_periods("records"), "operating_period_id")},
        fact AS MATERIALIZED {sql.upsert(existing["events"], sql.build_fact("records", "periods"), "event_date")},
        vehicles AS {sql.upsert(existing["vehicles"], sql.build_vehicles(sql.filter_by_window("fact", "run")), "vehicle_id")},
        mart AS {sql.upsert(existing["op_stats"], sql.build_mart(sql.filter_by_window("fact", "run")), _MART_KEY)}
    """


def _build_catch_up_ctes(run_number: int, run_date: str) -> str:
    prev_periods = f"periods_{run_number - 1}"
    prev_fact = f"fact_{run_number - 1}"
    records = f"records_{run_number}"
    return f"""
        {records} AS MATERIALIZED {sql.filter_by_window("raw", sql.build_catch_up_window(prev_fact, run_date))},
        periods_{run_number} AS MATERIALIZED {sql.upsert(prev_periods, sql.build_periods(records), "operating_period_id")},
        fact_{run_number} AS MATERIALIZED {sql.upsert(prev_fact, sql.build_fact(records, f"periods_{run_number}"), "event_date")}
    """


MART_FROM_FILES = f"""
    WITH records AS MATERIALIZED {sql.LANDED},
    periods AS MATERIALIZED {sql.build_periods("records")},
    fact AS MATERIALIZED {sql.build_fact("records", "periods")}
    FROM {sql.build_mart("fact")}
"""

MART_AFTER_RELOAD = (
    _build_load_ctes(
        sql.days("2024-03-06", "2024-03-12"), sql.build_raw_after_landing("run")
    )
    + "FROM mart"
)

VEHICLES_AFTER_INCREMENTAL_RUN = (
    _build_load_ctes(
        sql.build_catch_up_window("stored_events", "2024-03-20"),
        sql.build_raw_after_landing("run"),
    )
    + "FROM vehicles"
)

MART_AFTER_UNINTERRUPTED_RUN = (
    _build_load_ctes(sql.build_catch_up_window("stored_events", "2024-03-16"), sql.RAW)
    + "FROM mart"
)

_FEBRUARY_ARRAYS = f"""(
    SELECT *, object_key AS source_file, {sql.parse_utc_timestamp("at_text")} AS event_at, event_at::DATE AS event_date
    FROM {sql.ARRAY_RECORDS} WHERE {sql.parse_date("object_key[:10]")} BETWEEN '2024-02-11' AND '2024-02-15')"""

MART_AFTER_LOADING_ARRAYS = (
    _build_load_ctes(sql.days("2024-02-11", "2024-02-15"), _FEBRUARY_ARRAYS)
    + "FROM mart"
)

RESTORED_MART = f"""
    {_build_load_ctes(sql.days("2024-03-06", "2024-03-12"), sql.RAW)}
    SELECT {_MART_KEY}, first_op_update_at, last_op_update_at, distance_km, fact_rows, registered_at, started_at
    FROM {sql.build_mart("fact")}
    JOIN (SELECT {_MART_KEY}, count(*) AS fact_rows FROM fact GROUP BY ALL) USING ({_MART_KEY})
    LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN periods USING (operating_period_id)
"""

MART_WITH_REBUILT_RANGE = f"""
    WITH affected AS (
        SELECT operating_period_id FROM (
            SELECT operating_period_id, event_date FROM stored_events
            UNION
            SELECT operating_period_id, unnest([first_op_update_at, last_op_update_at])::DATE FROM stored_op_stats)
        WHERE event_date BETWEEN '2024-02-25' AND '2024-03-02')
    FROM {sql.drop_audit_column("stored_op_stats")} ANTI JOIN affected USING (operating_period_id)
    UNION ALL BY NAME FROM {sql.build_mart("stored_events")} SEMI JOIN affected USING (operating_period_id)
"""

RETENTION_ROW_COUNTS = f"""
    WITH in_use AS (
        SELECT {_MART_KEY} FROM stored_events WHERE event_at >= '2024-03-06'
        UNION SELECT {_MART_KEY} FROM stored_op_stats WHERE last_op_update_at >= '2024-03-06'
    ), dated (table_name, row_date, is_in_use) AS (
        SELECT 'raw', event_date, false FROM {sql.RAW} WHERE event_at IS NOT NULL
        UNION ALL SELECT 'vehicles_events', event_at::DATE, false FROM stored_events
        UNION ALL SELECT 'vehicles_op_stats', last_op_update_at::DATE, false FROM stored_op_stats
        UNION ALL SELECT 'vehicles', deregistered_at::DATE, vehicle_id IN (SELECT vehicle_id FROM in_use)
        FROM stored_vehicles
        UNION ALL SELECT 'operating_periods', ended_at::DATE,
                         operating_period_id IN (SELECT operating_period_id FROM in_use)
        FROM stored_periods
    )
    SELECT table_name, row_date, count(*) AS rows_before,
           count(*) FILTER (is_in_use OR row_date IS NULL OR row_date >= '2024-03-06') AS rows_after
    FROM dated GROUP BY ALL
"""

# The compacted raw layer, excluding the data_file column.
COMPACTED_RECORDS = (
    f"SELECT {sql.FLAT_COLUMNS} FROM {sql.RAW} WHERE event_at IS NOT NULL"
)

FACT_DAYS_AFTER_CATCH_UP = f"""
    WITH raw AS MATERIALIZED {sql.RAW},
    periods_0 AS {sql.drop_audit_column("stored_periods")}, fact_0 AS {sql.drop_audit_column("stored_events")},
    {_build_catch_up_ctes(1, "2024-03-12")}, {_build_catch_up_ctes(2, "2024-03-13")},
    {_build_catch_up_ctes(3, "2024-03-13")}, {_build_catch_up_ctes(4, "2024-03-17")}
    SELECT event_date, count(*) AS fact_rows, count(DISTINCT vehicle_id) AS vehicles,
           count(operating_period_id) AS rows_in_period, count(*) FILTER (is_first_update) AS first_updates,
           max(event_index) AS max_event_index
    FROM fact_4 GROUP BY event_date
"""

RESET_ROW_COUNTS = f"""
    {_build_load_ctes(sql.days("2024-03-15", "2024-03-15"), sql.RAW, start="WHERE false")}
    SELECT 'operating_periods' AS table_name, (SELECT count(*) FROM stored_periods) AS rows_before,
           (SELECT count(*) FROM periods) AS rows_after
    UNION ALL SELECT 'vehicles_events', (SELECT count(*) FROM stored_events), (SELECT count(*) FROM fact)
    UNION ALL SELECT 'vehicles', (SELECT count(*) FROM stored_vehicles), (SELECT count(*) FROM vehicles)
    UNION ALL SELECT 'vehicles_op_stats', (SELECT count(*) FROM stored_op_stats), (SELECT count(*) FROM mart)
"""

REQUEST_PLANS = f"""
    WITH daily AS (SELECT event_date, count(*) AS records FROM {sql.RAW} WHERE event_date IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT *, {sql.parse_date("reload_from")} AS from_day, {sql.parse_date("reload_to")} AS to_day,
               CASE WHEN coalesce(run_mode, '') NOT IN ('reload', 'incremental', 'full_refresh') THEN 'mode'
                    WHEN run_mode = 'reload' AND (from_day IS NULL OR to_day IS NULL) THEN 'dates'
                    WHEN coalesce(drop_tables, '') NOT IN ('true', 'false') THEN 'drop_tables' END AS error
        FROM run_requests
    ), windows AS (
        SELECT request_id, error,
               CASE WHEN error IS NOT NULL OR run_mode = 'full_refresh' THEN NULL
                    WHEN run_mode = 'reload' THEN from_day
                    WHEN drop_tables = 'true' THEN run_date - 1
                    ELSE coalesce((SELECT max(event_date) + 1 FROM stored_events), run_date - 1) END AS window_start,
               CASE WHEN error IS NOT NULL OR run_mode = 'full_refresh' THEN NULL
                    WHEN run_mode = 'reload' THEN to_day ELSE run_date - 1 END AS window_end
        FROM judged
    )
    SELECT request_id, error, window_start, window_end,
           CASE WHEN error IS NULL THEN count(records) END AS raw_days,
           CASE WHEN error IS NULL THEN coalesce(sum(records), 0)::BIGINT END AS raw_records
    FROM windows LEFT JOIN daily ON window_start IS NULL OR event_date BETWEEN window_start AND window_end
    GROUP BY request_id, error, window_start, window_end
"""

SNAPSHOT_SUMMARY = """
    WITH copied AS (
        SELECT 'operating_periods' AS table_name, count(*) AS row_count,
               count(DISTINCT operating_period_id) AS distinct_ids, max(last_updated_at) AS newest_update
        FROM stored_periods
        UNION ALL SELECT 'vehicles_events', count(*), count(DISTINCT vehicle_id), max(last_updated_at)
        FROM stored_events
        UNION ALL SELECT 'vehicles', count(*), count(DISTINCT vehicle_id), max(last_updated_at) FROM stored_vehicles
    )
    SELECT table_name, unnest([DATE '2024-03-11', DATE '2024-03-12']) AS run_date,
           row_count, distinct_ids, newest_update
    FROM copied
"""

REASSIGNED_ROWS = f"""
    FROM (
        SELECT vehicle_id, event_at, event_index, event_date, operating_period_id AS old_period_id,
               {sql.lookup_period_id("stored_periods", "e.event_at")} AS new_period_id
        FROM stored_events e)
    WHERE old_period_id IS DISTINCT FROM new_period_id
"""

RENUMBERED_ROWS = f"""
    SELECT * EXCLUDE (old_flags) FROM (
        SELECT vehicle_id, event_at, event_index AS old_index,
               (row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, event_index))::INT AS new_index,
               {sql.build_update_flags("event_index")},
               [e.is_first_update, e.is_last_update, e.is_first_op_update, e.is_last_op_update] AS old_flags
        FROM stored_events e)
    WHERE old_index <> new_index
       OR old_flags <> [is_first_update, is_last_update, is_first_op_update, is_last_op_update]
"""
