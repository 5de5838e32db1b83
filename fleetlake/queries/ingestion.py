"""File ingestion into the raw layer and audits of the source feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models.events import flatten
from fleetlake.plans.loads import land_files
from fleetlake.plans.request import INCREMENTAL, RELOAD, RunRequest
from fleetlake.plans.sandbox import RAW, Sandbox
from fleetlake.quality import feed, layers, schema_drift
from fleetlake.scratch import new_folder
from fleetlake.sources.array_objects import (
    describe_array_objects,
    import_array_objects,
    read_array_objects,
    write_array_objects,
)
from fleetlake.sources.export import Export
from fleetlake.window import ALL_DAYS


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all event files into an empty raw layer and return its records."""
    sandbox = Sandbox(spark, data_dir)
    land_files(sandbox.export.feed_lines(), sandbox.lake, ALL_DAYS)
    return flatten(sandbox.lake.raw.read())


def ingest_reload(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-12",
    end: str = "2024-03-18",
) -> DataFrame:
    """Re-ingest a date range, overwriting only partitions with incoming records, and return the full raw layer."""
    run = RunRequest(RELOAD, date.today(), start, end).begin()
    sandbox = Sandbox(spark, data_dir, RAW)
    land_files(sandbox.export.feed_lines(), sandbox.lake, run.window)
    return flatten(sandbox.lake.raw.read())


def ingest_incremental(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-20"
) -> DataFrame:
    """Ingest days not yet in the fact table as of ``run_date`` into an empty raw layer and summarize each day."""
    request = RunRequest(INCREMENTAL, run_date)
    sandbox = Sandbox(spark, data_dir)
    land_files(
        sandbox.export.feed_lines(),
        sandbox.lake,
        request.begin(sandbox.export.last_loaded_day).window,
    )
    return layers.count_landed_records(
        sandbox.lake.raw.read(),
        ["event_date"],
        files="count(DISTINCT source_file)",
        entities="count(DISTINCT data.id)",
    )


def raw_array_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the legacy raw objects (JSON arrays) into one typed table."""
    sandbox = Sandbox(spark, data_dir)
    return import_array_objects(sandbox.export.raw_objects(), sandbox.lake)


def raw_array_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw layer as daily JSON arrays for legacy consumers and return daily counts of the output."""
    output_dir = f"{new_folder(spark)}/arrays"
    write_array_objects(Export(spark, data_dir).raw_layer(), output_dir)
    return describe_array_objects(read_array_objects(spark, output_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed lines that cannot be loaded into the warehouse and return them with the rejection reason."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.lake.quarantine(
        "rejects", ALL_DAYS.label, feed.find_rejected_lines(sandbox.export.feed_lines())
    )


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each delivered file."""
    return feed.build_file_inventory(Export(spark, data_dir).feed_lines())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in the feed and whether the declared schema covers them."""
    return schema_drift.profile_fields(Export(spark, data_dir).feed_lines())


def reload_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with delivered records missing from the raw layer and recommend a safe backfill for each."""
    export = Export(spark, data_dir)
    return feed.find_unlanded_records(export.feed_lines(), export.raw_layer())


def late_records_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records and delivery delays by day."""
    return feed.compute_delivery_delays(Export(spark, data_dir).feed_lines())
