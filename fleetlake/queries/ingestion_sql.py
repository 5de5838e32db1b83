"""DuckDB reference SQL for the ingestion queries."""

from fleetlake.queries import shared_sql as sql

LANDED_RECORDS = f"SELECT {sql.FLAT_COLUMNS} FROM {sql.LANDED}"

RELOADED_RAW_LAYER = f"SELECT {sql.FLAT_COLUMNS} FROM {sql.build_raw_after_landing(sql.days('2024-03-12', '2024-03-18'))}"

NEWLY_LANDED_DAYS = f"""
    SELECT event_date, count(*) AS records, count(DISTINCT source_file) AS files,
           count(DISTINCT entity_id) AS entities, min(event_at) AS first_at, max(event_at) AS last_at
    FROM {sql.select_landed_in_window(sql.build_catch_up_window("stored_events", "2024-03-20"))}
    GROUP BY event_date
"""

ARRAY_ELEMENTS = f"""
    SELECT object_key, element_no, event, on_entity AS event_entity_type, {sql.parse_utc_timestamp("at_text")} AS event_at,
           organization_id, entity_id, latitude, longitude,
           {sql.parse_utc_timestamp("start_text")} AS entity_start, {sql.parse_utc_timestamp("finish_text")} AS entity_end
    FROM {sql.ARRAY_RECORDS}
"""

REJECTED_LINES = f"""
    SELECT source_file AS file_name, line,
           CASE WHEN NOT is_record THEN 'malformed'
                WHEN event_at IS NULL THEN 'bad_time'
                WHEN entity_id IS NULL THEN 'no_id'
                WHEN coalesce(on_entity, '') NOT IN ('vehicle', 'operating_period') THEN 'unknown_entity' END AS reason
    FROM {sql.PARSED_LINES}
    WHERE ends_with(source_file, '.json') AND trim(line, ' ' || chr(9)) <> '' AND reason IS NOT NULL
"""

FILE_INVENTORY = f"""
    SELECT source_file AS file_name, ends_with(source_file, '.json') AS is_json, file_date, count(*) AS line_count,
           count(event_at) AS timed_records,
           CASE WHEN file_date IS NOT NULL THEN count(*) FILTER (event_date <> file_date) END AS other_day_records,
           min(event_at) AS first_at, max(event_at) AS last_at
    FROM {sql.PARSED_LINES}
    GROUP BY source_file, file_date
"""

FIELD_PROFILE = f"""
    WITH objects AS (
        SELECT file_name, unnest(['', 'data.', 'data.location.']) AS prefix,
               unnest([json, json -> '$.data', json -> '$.data.location']) AS object
        FROM {sql.JSON_LINES} WHERE ends_with(file_name, '.json') AND json_type(json) = 'OBJECT'
    ), fields AS (
        SELECT file_name, prefix || unnest(json_keys(object)) AS field_path, unnest(json_type(object, '$.*')) AS kind
        FROM objects WHERE json_type(object) = 'OBJECT'
    ), census AS (
        SELECT field_path,
               CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                    ELSE lower(kind) END AS json_type,
               count(*) AS line_count, count(DISTINCT file_name) AS file_count
        FROM fields GROUP BY ALL
    )
    SELECT *, CASE
        WHEN field_path IN ('data', 'data.location') THEN json_type IN ('object', 'null')
        WHEN field_path IN ('data.location.lat', 'data.location.lng') THEN json_type IN ('number', 'null')
        ELSE json_type IN ('string', 'null') AND field_path IN (
            'event', 'on', 'at', 'organization_id', 'data.id', 'data.start', 'data.finish', 'data.location.at')
    END AS declared
    FROM census
"""

DELIVERY_DELAYS = rf"""
    WITH named AS (
        SELECT *, try_strptime(source_file, '%Y-%m-%d-%H-%M-%S-events.json') + INTERVAL 3 HOUR AS closed_at
        FROM {sql.LANDED}
        WHERE regexp_full_match(source_file, '\d{{4}}-\d\d-\d\d(-\d\d?){{3}}-events\.json')
    )
    SELECT event_date, count(*) AS records,
           count(*) FILTER ({sql.seconds("event_at", "closed_at")} > 7200) AS late_records,
           count(*) FILTER (file_date > event_date + 1) AS missed_records,
           max({sql.seconds("event_at", "closed_at")}) AS max_delay_seconds
    FROM named WHERE closed_at IS NOT NULL GROUP BY event_date
"""

ARRAY_OBJECTS_PER_DAY = f"""
    SELECT event_date, ceil(count(*) / 10000)::BIGINT AS objects, count(*) AS records
    FROM {sql.RAW} WHERE event_at IS NOT NULL GROUP BY event_date
"""

UNLANDED_DAYS = f"""
    WITH days AS MATERIALIZED (
        SELECT event_date, sum(greatest(delivered - landed, 0))::BIGINT AS missing_records,
               count(*) FILTER (delivered > landed) AS missing_files,
               IF(sum(delivered) > 0, sum(greatest(landed - delivered, 0)), 0) AS at_risk,
               bool_or(delivered > 0 AND file_date IS NULL) AS has_undated,
               least(event_date, min(file_date) + 1) AS needs_from, greatest(event_date, max(file_date) - 1) AS needs_to
        FROM (
            SELECT event_date, max(file_date) AS file_date, sum(delivered) AS delivered, sum(1 - delivered) AS landed
            FROM (SELECT event_date, source_file, file_date, 1 AS delivered FROM {sql.LANDED}
                  UNION ALL SELECT event_date, source_file, NULL, 0 FROM {sql.RAW} WHERE event_at IS NOT NULL)
            GROUP BY event_date, source_file)
        GROUP BY event_date
    ), safe_windows AS (
        SELECT opens, closes, bool_or(has_undated) AS needs_all, sum(at_risk) AS lost
        FROM (SELECT DISTINCT needs_from AS opens FROM days), (SELECT DISTINCT needs_to AS closes FROM days), days
        WHERE event_date BETWEEN opens AND closes
        GROUP BY opens, closes HAVING min(needs_from) >= opens AND max(needs_to) <= closes
    ), shortest AS (
        SELECT *, IF(needs_all, (SELECT sum(at_risk) FROM days), lost)::BIGINT AS records_at_risk
        FROM days JOIN safe_windows ON event_date BETWEEN opens AND closes WHERE missing_records > 0
        QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY closes - opens) = 1
    )
    SELECT event_date, missing_records, missing_files,
           CASE WHEN records_at_risk > 0 THEN 'restore_files' WHEN needs_all THEN 'full_refresh' ELSE 'reload' END
               AS advice,
           IF(needs_all, NULL, opens) AS reload_from, IF(needs_all, NULL, closes) AS reload_to, records_at_risk
    FROM shortest
"""
