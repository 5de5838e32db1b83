"""The legacy raw-layer format: objects named ``YYYY-MM-DD/data-N.json``, each containing a JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetlake import filesystem
from fleetlake.functions.files import file_date
from fleetlake.functions.geo import is_finite
from fleetlake.functions.records import parse_record_array
from fleetlake.functions.times import parse_time
from fleetlake.models.events import with_event_time
from fleetlake.operators.frames import (
    with_columns,
    with_column_once,
    create_empty_df,
    repartition_if_small,
    aggregate_by,
)
from fleetlake.operators.timeline import Timeline, row_number
from fleetlake.schemas import RAW_OBJECTS
from fleetlake.scratch import materialize, staged
from fleetlake.sources.lake import Lake
from fleetlake.window import ALL_DAYS, DateWindow


def read_array_objects(
    spark: SparkSession, folder: str, window: DateWindow = ALL_DAYS
) -> DataFrame:
    """Read ``<folder>/<day>/<name>`` objects as ``object_key`` and ``body``, listing only days in the window."""
    day_folders = [
        f"{folder}/{name}"
        for name in filesystem.list_names(spark, folder)
        if window.holds_prefix(name)
    ]
    if not day_folders:
        return create_empty_df(spark, RAW_OBJECTS)
    files_df = spark.read.options(wholetext=True, recursiveFileLookup=True).text(
        day_folders
    )
    return files_df.selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS object_key", "value AS body"
    )


def write_array_objects(
    raw_df: DataFrame, folder: str, records_per_object: int = 10_000
) -> None:
    """Write raw-layer rows to a new folder, using as few JSON arrays per day as ``records_per_object`` allows.

    Records keep their source format, except that non-finite coordinates are omitted because JSON cannot encode them.
    """
    data = col("data")
    for field in ("location.lat", "location.lng"):
        data = data.withField(
            field, expr(f"IF({is_finite(f'data.{field}')}, data.{field}, NULL)")
        )
    record_expr = "to_json(struct(event, on_entity AS `on`, at_text AS `at`, data, organization_id)) AS record"
    with staged(
        raw_df.withColumn("data", data).selectExpr("event_date", "at_text", record_expr)
    ) as records_df:
        numbered_df = Timeline.of(
            records_df, ["event_date"], ["at_text", "record"]
        ).annotate(place=row_number())
        objects = aggregate_by(
            with_columns(
                numbered_df, object_no=f"(place - 1) div {records_per_object}"
            ),
            ["event_date", "object_no"],
            body="concat('[', array_join(sort_array(collect_list(struct(place, record))).record, ','), ']')",
        )
        writer = objects.select("event_date", "body").write.partitionBy("event_date")
        writer.option("maxRecordsPerFile", 1).text(folder)
    _rename_part_files(raw_df.sparkSession, folder)


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    """Rename part files to ``<day>/data-N.json``, since Spark does not support custom output file names."""
    for partition_name in filesystem.list_names(spark, folder):
        day_dir = f"{folder}/{partition_name.removeprefix('event_date=')}"
        filesystem.rename(spark, f"{folder}/{partition_name}", day_dir)
        part_files = enumerate(filesystem.list_names(spark, day_dir), start=1)
        filesystem.rename_all(
            spark,
            (
                (f"{day_dir}/{name}", f"{day_dir}/data-{i}.json")
                for i, name in part_files
            ),
        )


def describe_array_objects(objects: DataFrame) -> DataFrame:
    """Count objects and array elements per day, using the date in the object key."""
    dated_df = with_columns(objects, event_date=file_date("object_key"))
    return aggregate_by(
        dated_df,
        ["event_date"],
        objects="count(*)",
        records="sum(json_array_length(body))",
    )


def _explode_array_objects(
    objects: DataFrame, lake: Lake, load_label: str
) -> DataFrame:
    """Explode objects into ``object_key``, ``position`` and ``record``. Malformed objects are quarantined in full."""
    parsed_df = materialize(
        with_column_once(
            repartition_if_small(objects), "records", parse_record_array("body")
        ).selectExpr("object_key", "records", "IF(records IS NULL, body, NULL) AS body")
    )
    lake.quarantine(
        "objects",
        load_label,
        parsed_df.filter("body IS NOT NULL").select("object_key", "body"),
    )
    return parsed_df.selectExpr(
        "object_key", "posexplode(records) AS (position, record)"
    )


def array_records(objects: DataFrame, lake: Lake, window: DateWindow) -> DataFrame:
    """Return raw-layer rows whose object key date and event date are both within ``window``."""
    window_df = objects.filter(
        f"{window.prefix_condition('object_key')} AND {window.condition(file_date('object_key'))}"
    )
    records_df = _explode_array_objects(window_df, lake, window.label).selectExpr(
        "record.event",
        "record.`on` AS on_entity",
        "record.at AS at_text",
        "record.data",
        "record.organization_id",
        "object_key AS source_file",
    )
    dated_df = with_columns(with_event_time(records_df), event_date="date(event_at)")
    return dated_df.filter(f"event_date IS NOT NULL AND {window.condition()}")


def import_array_objects(objects: DataFrame, lake: Lake) -> DataFrame:
    """Return one typed row per array element. An object that is not an array of records is quarantined in full."""
    return _explode_array_objects(objects, lake, "array_import").selectExpr(
        "object_key",
        "position + 1 AS element_no",
        "record.event",
        "record.`on` AS event_entity_type",
        f"{parse_time('record.at')} AS event_at",
        "record.organization_id",
        "record.data.id AS entity_id",
        "record.data.location.lat AS latitude",
        "record.data.location.lng AS longitude",
        f"{parse_time('record.data.start')} AS entity_start",
        f"{parse_time('record.data.finish')} AS entity_end",
    )
