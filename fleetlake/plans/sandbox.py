"""A temporary lake and warehouse, restored from an export, for running jobs in isolation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlake import filesystem
from fleetlake.operators.frames import with_columns
from fleetlake.schemas import AUDIT_COLUMN, RAW_LAYER
from fleetlake.scratch import new_folder
from fleetlake.session import run_concurrently, create_unsorted_write_session
from fleetlake.sources.export import Export
from fleetlake.sources.lake import Lake
from fleetlake.sources.warehouse import Warehouse

RAW = "raw"

# Gzip files are not splittable, so a large delivery is written as multiple files.
_FAST_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 50_000,
}


class Sandbox:
    """A lake and warehouse seeded with only the given tables from an export (``RAW`` selects the raw layer).

    It is stored in the shared checkpoint folder for the lifetime of the application. The export is never modified.
    """

    def __init__(self, spark: SparkSession, export_folder: str, *table_names: str):
        self.export = Export(spark, export_folder)
        self.root = new_folder(spark)
        self.lake = Lake(spark, f"{self.root}/lake")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        run_concurrently(spark, [partial(self._restore, name) for name in table_names])

    def content(self, table_name: str) -> DataFrame:
        """Read a warehouse table without the audit column, which varies between runs."""
        return self.warehouse.table(table_name).drop(AUDIT_COLUMN)

    def restore_raw_as_delivered(self) -> None:
        """Restore the raw layer with the file layout of daily appends: separate files for each day's delivery.

        The files are compressed, which is transparent to readers of the raw layer.
        """
        spark = self.export.spark
        staging_path = f"{self.root}/deliveries"
        records = (
            Export(create_unsorted_write_session(spark), self.export.folder)
            .raw_layer()
            .select(*RAW_LAYER)
        )
        keyed = with_columns(records, delivery="xxhash64(left(source_file, 10))")
        keyed.write.options(**_FAST_GZIP_OPTIONS).partitionBy(
            "delivery", "event_date"
        ).json(staging_path)
        for index, delivery in enumerate(filesystem.list_names(spark, staging_path)):
            for partition in filesystem.list_names(spark, f"{staging_path}/{delivery}"):
                source = f"{staging_path}/{delivery}/{partition}"
                target = f"{self.lake.raw.path}/{partition}"
                filesystem.move_files(spark, source, target, prefix=f"{index}-")

    def _restore(self, name: str) -> None:
        if name == RAW:
            self.lake.raw.replace(self.export.raw_layer())
        else:
            self.warehouse.tables[name].replace(self.export.table(name))
