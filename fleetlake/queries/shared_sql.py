"""Shared SQL fragments for building the DuckDB reference queries.

The reference queries favour readability over scalability, using windows over a vehicle's full history, nested-loop
joins and correlated subqueries. They share no code with the Spark jobs, and the tests compare the results of both.
"""

from __future__ import annotations

_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
_JSON_TYPES = {
    "'VARCHAR'": (
        "event",
        "on",
        "at",
        "organization_id",
        "data.id",
        "data.start",
        "data.finish",
        "data.location.at",
    ),
    "'OBJECT'": ("data", "data.location"),
    "'DOUBLE', 'BIGINT', 'UBIGINT'": ("data.location.lat", "data.location.lng"),
}


def parse_utc_timestamp(text: str) -> str:
    local_ts = f"try_cast(regexp_replace({text}, '(Z|[+-]..:..)$', '') AS TIMESTAMP)"
    offset_minutes = f"(try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT)) * IF({text}[-6] = '-', -1, 1)"
    return f"""CASE WHEN regexp_full_match({text}, '{_TIME_PATTERN}')
        THEN {local_ts} - to_minutes(IF({text} LIKE '%Z', 0, {offset_minutes})) END"""


def parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def kilometres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance in kilometres, computed from the chord between the two points."""

    def to_cartesian(latitude: str, longitude: str) -> list[str]:
        lat_rad = f"radians({latitude})"
        lon_rad = f"radians({longitude})"
        return [
            f"cos({lat_rad}) * cos({lon_rad})",
            f"cos({lat_rad}) * sin({lon_rad})",
            f"sin({lat_rad})",
        ]

    chord_squared = " + ".join(
        f"pow({a} - {b}, 2)"
        for a, b in zip(to_cartesian(lat1, lon1), to_cartesian(lat2, lon2))
    )
    all_finite = " AND ".join(
        f"isfinite({coordinate})" for coordinate in (lat1, lon1, lat2, lon2)
    )
    return f"CASE WHEN {all_finite} THEN degrees(2 * asin(least(sqrt({chord_squared}) / 2, 1))) * 111.18957696 END"


def is_record(json: str) -> str:
    """Return a SQL predicate checking that a JSON value is an object whose known fields match their declared types."""
    type_checks = (
        f"coalesce(json_type({json}, '$.{path}'), 'NULL') IN ('NULL', {types})"
        for types, paths in _JSON_TYPES.items()
        for path in paths
    )
    return (
        f"coalesce(json_type({json}) = 'OBJECT' AND {' AND '.join(type_checks)}, false)"
    )


def extract_record_fields(json: str) -> str:
    return f"""({json} ->> '$.event') AS event, ({json} ->> '$.on') AS on_entity, ({json} ->> '$.at') AS at_text,
        ({json} ->> '$.organization_id') AS organization_id, ({json} ->> '$.data.id') AS entity_id,
        try_cast({json} ->> '$.data.location.lat' AS DOUBLE) AS latitude,
        try_cast({json} ->> '$.data.location.lng' AS DOUBLE) AS longitude,
        ({json} ->> '$.data.location.at') AS location_at_text,
        ({json} ->> '$.data.start') AS start_text, ({json} ->> '$.data.finish') AS finish_text"""


FLAT_COLUMNS = """event_date, source_file, event, on_entity, at_text, organization_id, entity_id, latitude, longitude,
    location_at_text, start_text, finish_text"""

JSON_LINES = (
    "(SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS json FROM feed_lines)"
)

PARSED_LINES = f"""(
    SELECT *, event_at::DATE AS event_date FROM (
        SELECT *, CASE WHEN is_record THEN {parse_utc_timestamp("at_text")} END AS event_at FROM (
            SELECT file_name AS source_file, line, {parse_date("file_name[:10]")} AS file_date,
                   {is_record("json")} AS is_record, {extract_record_fields("json")}
            FROM {JSON_LINES})))"""

LANDED = f"""(
    SELECT {FLAT_COLUMNS}, event_at, file_date FROM {PARSED_LINES}
    WHERE ends_with(source_file, '.json') AND event_at IS NOT NULL)"""

RAW = f"""(
    SELECT {FLAT_COLUMNS}, event_at FROM (
        SELECT *, {parse_utc_timestamp("at_text")} AS event_at, event_at::DATE AS event_date, data.id AS entity_id,
               IF(isnan(data.location.lat), NULL, data.location.lat) AS latitude,
               IF(isnan(data.location.lng), NULL, data.location.lng) AS longitude,
               data.location.at AS location_at_text, data.start AS start_text, data.finish AS finish_text
        FROM raw_events))"""

ARRAY_RECORDS = f"""(
    WITH arrays AS (
        SELECT object_key, json_extract(json, '$[*]') AS items
        FROM (SELECT object_key, CASE WHEN json_valid(body) THEN body::JSON END AS json FROM raw_objects)
        WHERE json_type(json) = 'ARRAY'
    ), elements AS (
        SELECT object_key, generate_subscripts(items, 1)::INT AS element_no, unnest(items) AS item FROM arrays
    ), readable AS (
        SELECT object_key, element_no, {extract_record_fields("item")} FROM elements
        QUALIFY bool_and({is_record("item")}) OVER (PARTITION BY object_key)
    )
    FROM readable)"""

FIXES = """(
    SELECT * FROM stored_events
    WHERE event = 'update' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""


def select_vehicle_events(raw: str) -> str:
    return f"""(
        SELECT entity_id AS vehicle_id, event, event_at, organization_id, latitude, longitude, source_file FROM {raw}
        WHERE on_entity = 'vehicle' AND entity_id IS NOT NULL AND event_at IS NOT NULL)"""


VEHICLE_EVENTS = select_vehicle_events(RAW)


def select_announcements(raw: str) -> str:
    return f"""(
        SELECT entity_id AS operating_period_id, organization_id, event_at AS created_at,
               {parse_utc_timestamp("start_text")} AS started_at, {parse_utc_timestamp("finish_text")} AS ended_at
        FROM {raw} WHERE on_entity = 'operating_period' AND entity_id IS NOT NULL AND event_at IS NOT NULL)"""


def lifecycles(events: str) -> str:
    return f"""(
        SELECT vehicle_id, first_at, last_at, count(*) AS event_count,
               count(*) FILTER (event = 'register' AND event_at = first_at) = 0 AS bad_start,
               count(*) FILTER (event = 'deregister' AND event_at = last_at) = 0 AS bad_end
        FROM (SELECT *, min(event_at) OVER vehicle AS first_at, max(event_at) OVER vehicle AS last_at
              FROM {events} WINDOW vehicle AS (PARTITION BY vehicle_id))
        GROUP BY vehicle_id, first_at, last_at)"""


def build_shifts(events: str) -> str:
    """Return SQL for shifts from a register event to the next deregister, ignoring registers during an open shift."""
    return f"""(
        WITH markers AS (SELECT DISTINCT vehicle_id, event, event_at FROM {events}
                         WHERE event IN ('register', 'deregister'))
        SELECT vehicle_id, event_at AS started_at,
               (SELECT min(d.event_at) FROM markers d
                WHERE d.vehicle_id = r.vehicle_id AND d.event = 'deregister' AND d.event_at >= r.event_at) AS ended_at
        FROM (SELECT *, lag(event) OVER (PARTITION BY vehicle_id ORDER BY event_at, event DESC) AS before
              FROM markers) r
        WHERE event = 'register' AND before IS DISTINCT FROM 'register')"""


def lookup_period_id(periods: str, timestamp: str) -> str:
    return f"(SELECT min(p.operating_period_id) FROM {periods} p WHERE {timestamp} BETWEEN p.started_at AND p.ended_at)"


def select_first_per_key(relation: str, key: str, condition: str, order_by: str) -> str:
    """Return SQL that filters by the condition and selects the first row per key in the given order."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} WHERE {condition} QUALIFY {row_number} = 1)"


def build_update_flags(tiebreaker: str) -> str:
    def build_flag(extra_keys: str, direction: str) -> str:
        row_number = f"row_number() OVER (PARTITION BY vehicle_id, event{extra_keys} ORDER BY event_at {direction}, {tiebreaker})"
        period_filter = " AND operating_period_id IS NOT NULL" if extra_keys else ""
        return (
            f"(coalesce(event = 'update', false) AND {row_number} = 1{period_filter})"
        )

    return f"""{build_flag("", "ASC")} AS is_first_update, {build_flag("", "DESC")} AS is_last_update,
        {build_flag(", operating_period_id", "ASC")} AS is_first_op_update,
        {build_flag(", operating_period_id", "DESC")} AS is_last_op_update"""


def build_periods(raw: str) -> str:
    order_by = "created_at DESC, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, organization_id DESC NULLS LAST"
    return select_first_per_key(
        select_announcements(raw), "operating_period_id", "true", order_by
    )


def build_fact(raw: str, periods: str) -> str:
    return f"(SELECT * EXCLUDE (is_consistent) FROM {build_lenient_fact(raw, periods)} WHERE is_consistent)"


def build_lenient_fact(raw: str, periods: str) -> str:
    return f"""(
        WITH sent AS MATERIALIZED {select_vehicle_events(raw)}
        SELECT event, event_at, organization_id, vehicle_id, latitude, longitude, event_index, operating_period_id,
               {build_update_flags("event_index")}, event_at::DATE AS event_date,
               NOT bad_start AND NOT bad_end AS is_consistent
        FROM (
            SELECT *, {lookup_period_id(periods, "e.event_at")} AS operating_period_id,
                   row_number() OVER (
                       PARTITION BY vehicle_id
                       ORDER BY event_at, CASE event WHEN 'register' THEN 0 WHEN 'deregister' THEN 2 ELSE 1 END,
                                latitude NULLS FIRST, longitude NULLS FIRST,
                                event NULLS FIRST, organization_id NULLS FIRST
                   )::INT AS event_index
            FROM sent e)
        JOIN {lifecycles("sent")} USING (vehicle_id))"""


VEHICLE_COLUMNS = """vehicle_id, r.organization_id, r.event_at AS registered_at, d.event_at AS deregistered_at,
    f.event_at AS first_location_update_at,
    f.latitude AS first_location_latitude, f.longitude AS first_location_longitude,
    l.event_at AS last_location_update_at,
    l.latitude AS last_location_latitude, l.longitude AS last_location_longitude"""


def build_vehicles(fact: str) -> str:
    return f"""(
        SELECT {VEHICLE_COLUMNS}
        FROM {select_first_per_key(fact, "vehicle_id", "event = 'register'", "event_at, event_index")} r
        JOIN {select_first_per_key(fact, "vehicle_id", "event = 'deregister'", "event_at DESC")} d USING (vehicle_id)
        JOIN {select_first_per_key(fact, "vehicle_id", "is_first_update", "event_at, event_index")} f USING (vehicle_id)
        JOIN {select_first_per_key(fact, "vehicle_id", "is_last_update", "event_at DESC, event_index")} l USING (vehicle_id))"""


def build_mart(
    events: str,
    is_first: str = "is_first_op_update",
    is_last: str = "is_last_op_update",
    tiebreaker: str = "event_index",
) -> str:
    join_keys = "vehicle_id, operating_period_id"
    return f"""(
        SELECT {join_keys},
               f.event_at AS first_op_update_at, f.latitude AS first_op_update_latitude,
               f.longitude AS first_op_update_longitude,
               l.event_at AS last_op_update_at, l.latitude AS last_op_update_latitude,
               l.longitude AS last_op_update_longitude,
               {kilometres("f.latitude", "f.longitude", "l.latitude", "l.longitude")} AS distance_km
        FROM {select_first_per_key(events, join_keys, is_first, f"event_at, {tiebreaker}")} f
        JOIN {select_first_per_key(events, join_keys, is_last, f"event_at DESC, {tiebreaker}")} l USING ({join_keys}))"""


def drop_audit_column(table: str) -> str:
    return f"(SELECT * EXCLUDE (last_updated_at) FROM {table})"


def upsert(target: str, source: str, key: str) -> str:
    """Return SQL that unions all source rows with the target rows whose key is not in the source."""
    return f"""(
        WITH arriving AS MATERIALIZED (FROM {source})
        SELECT old.* FROM {target} old ANTI JOIN arriving USING ({key}) UNION ALL BY NAME FROM arriving)"""


def days(start: str, end: str) -> str:
    """Return SQL for a date window as a single-row relation with first_day and last_day columns."""
    return f"(SELECT DATE '{start}' AS first_day, DATE '{end}' AS last_day)"


def build_catch_up_window(fact: str, run_date: str) -> str:
    yesterday = f"DATE '{run_date}' - 1"
    return f"(SELECT coalesce(max(event_date) + 1, {yesterday}) AS first_day, {yesterday} AS last_day FROM {fact})"


def filter_by_window(relation: str, window: str) -> str:
    return f"(SELECT r.* FROM {relation} r JOIN {window} w ON r.event_date BETWEEN w.first_day AND w.last_day)"


def select_landed_in_window(window: str) -> str:
    return f"""(
        SELECT r.* EXCLUDE (file_date) FROM {LANDED} r JOIN {window} w
        ON r.event_date BETWEEN w.first_day AND w.last_day
        AND r.file_date BETWEEN w.first_day - 1 AND w.last_day + 1)"""


def build_raw_after_landing(window: str) -> str:
    return upsert(
        f"(FROM {RAW} WHERE event_at IS NOT NULL)",
        select_landed_in_window(window),
        "event_date",
    )
