"""Reader for an export: a folder of Parquet tables containing the feed, the raw layer and the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.models.events import with_event_time
from fleetlake.operators.frames import with_columns
from fleetlake.sources.warehouse import FACT, MART, PERIODS, VEHICLES
from fleetlake.window import ALL_DAYS, DateWindow

# Export name and schema of each warehouse table.
_STORED_TABLES = {
    PERIODS: ("stored_periods", schemas.OPERATING_PERIODS),
    FACT: ("stored_events", schemas.VEHICLES_EVENTS),
    VEHICLES: ("stored_vehicles", schemas.VEHICLES),
    MART: ("stored_op_stats", schemas.VEHICLES_OP_STATS),
}


class Export:
    """Read-only access to the tables ``<folder>/<name>.parquet``, with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def feed_lines(self) -> DataFrame:
        return self._read("feed_lines", schemas.FEED_LINES)

    def raw_objects(self) -> DataFrame:
        return self._read("raw_objects", schemas.RAW_OBJECTS)

    def run_requests(self) -> DataFrame:
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def raw_records(self) -> DataFrame:
        """Read all raw records, including those with invalid timestamps."""
        return self._read("raw_events", schemas.RAW_RECORDS)

    def raw_layer(self, window: DateWindow = ALL_DAYS) -> DataFrame:
        """Read the records within ``window`` and add ``event_date``, as in the lake's raw layer."""
        # UTC offsets are less than a day, so a filter on the date prefix, widened by one day, can be pushed down.
        candidates_df = self.raw_records().filter(
            window.widened(1).prefix_condition("at_text")
        )
        dated_df = with_columns(
            with_event_time(candidates_df), event_date="date(event_at)"
        )
        return dated_df.filter(f"event_date IS NOT NULL AND {window.condition()}")

    def table(self, name: str, condition: str = "true") -> DataFrame:
        """Read a warehouse table, filtered by a SQL condition."""
        return self._read(*_STORED_TABLES[name]).filter(condition)

    def periods(self) -> DataFrame:
        return self.table(PERIODS)

    def fact(self) -> DataFrame:
        return self.table(FACT)

    def vehicles(self) -> DataFrame:
        return self.table(VEHICLES)

    def mart(self) -> DataFrame:
        return self.table(MART)

    def last_loaded_day(self) -> date | None:
        """Return the latest ``event_date`` in the fact table, or None if it is empty."""
        return self.fact().selectExpr("max(event_date)").first()[0]

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )
