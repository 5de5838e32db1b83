"""Data lake storage: the raw layer, Parquet copies of the core tables by run date, and quarantined input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake import filesystem
from fleetlake.schemas import RAW_LAYER
from fleetlake.sources.tables import DailyTable

# The lake's data layers.
LAYERS = ("raw", "core")


class Lake:
    """A data lake with the following layout under ``root``.

    ``raw/event_date=<day>/``            source records as newline-delimited JSON
    ``core/<table>/run_date=<day>/``     rows loaded into a core table by that date's run
    ``quarantine/<kind>/load=<label>/``  input rejected by a load
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = DailyTable(
            spark, self.layer_path("raw"), RAW_LAYER, file_format="json"
        )

    def layer_path(self, layer: str, *parts: str) -> str:
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}: expected one of {', '.join(LAYERS)}"
            )
        return "/".join((self.root, layer, *parts))

    def write_copy(self, table: str, run_date: date, rows: DataFrame) -> DataFrame:
        """Overwrite only the table's ``run_date`` partition with ``rows`` and return the written rows."""
        return self._write(self.layer_path("core", table, f"run_date={run_date}"), rows)

    def read_copies(self, table: str) -> DataFrame:
        """Read all copies of a table, with ``run_date`` as the partition column."""
        return self.spark.read.parquet(self.layer_path("core", table))

    def copy_dates(self, table: str) -> list[date]:
        folders = filesystem.list_names(self.spark, self.layer_path("core", table))
        return [date.fromisoformat(name.partition("=")[2]) for name in folders]

    def quarantine(self, kind: str, load_label: str, rows: DataFrame) -> DataFrame:
        """Overwrite a load's quarantine partition with its rejected rows and return the written rows."""
        return self._write(
            f"{self.root}/quarantine/{kind}/load={load_label}", rows.hint("rebalance")
        )

    def read_quarantine(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine/{kind}")

    def _write(self, folder: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)
