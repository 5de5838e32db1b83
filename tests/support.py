"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.schemas import VEHICLES_EVENTS, Schema, to_ddl
from fleetlake.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS

DAY = date(2024, 3, 5)

# Force large-scale query plans on small inputs by splitting hot keys and disabling broadcast joins.
SMALL_SLICES_CONF = {MIN_SLICE_ROWS.key: 3, "spark.sql.shuffle.partitions": 24}
NO_BROADCAST_CONF = {
    MAX_BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EXPORTED_TABLES = (
    "feed_lines",
    "raw_events",
    "raw_objects",
    "run_requests",
    "stored_events",
    "stored_op_stats",
    "stored_periods",
    "stored_vehicles",
)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of ``DAY``."""
    return datetime.combine(DAY, time()) + timedelta(seconds=seconds)


def frame(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from sequences or mappings, with nulls for missing fields. The data stays in the JVM."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def make_updates_df(spark: SparkSession, gps_fixes: Iterable[tuple]) -> DataFrame:
    """Build a fact table of update events from (vehicle ID, seconds into ``DAY``, latitude, longitude) tuples."""
    rows = (
        {
            "event": "update",
            "event_at": at(seconds),
            "event_date": at(seconds).date(),
            "event_index": index,
            "organization_id": "org",
            "vehicle_id": vehicle_id,
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (vehicle_id, seconds, latitude, longitude) in enumerate(
            gps_fixes, start=1
        )
    )
    return frame(spark, VEHICLES_EVENTS, rows)


def record(
    event: str | None,
    entity_id: str | None,
    timestamp_text: str | None,
    *position: float,
    **data: str,
) -> dict:
    """Build a feed record for an operating period if ``start`` or ``finish`` is given, otherwise for a vehicle."""
    entity = "operating_period" if data else "vehicle"
    location = (
        {"location": {"lat": position[0], "lng": position[1], "at": timestamp_text}}
        if position
        else {}
    )
    payload = {"id": entity_id, **location, **data}
    return {
        "event": event,
        "on": entity,
        "at": timestamp_text,
        "data": payload,
        "organization_id": "org",
    }


def write_landing_file(
    folder: Path, file_name: str, lines: Iterable[dict | str]
) -> None:
    """Write a JSON Lines file to a landing folder, serializing dicts and writing strings as is."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )


def files_under(folder: Path, pattern: str = "part-*") -> dict[Path, int]:
    """Map each path under ``folder`` that matches ``pattern`` (data files by default) to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob(pattern)}


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return in_order(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error does not affect the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values + [
            f"{row[index] + 0.0:.6f}" if row[index] is not None else ""
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = in_order(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, left, right))
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` on the export in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} are not {expected_schema}"
    assert_same_rows(actual_df, expected.fetchall())


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> dict:
    """Evaluate a SQL expression over the ``text`` column and map each value in ``texts`` to its result."""
    return dict(
        frame(spark, {"text": "string"}, zip(texts))
        .selectExpr("text", expression)
        .collect()
    )
