"""The warehouse: two dimension tables, the event fact table and the mart, readable by name and through SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlake import filesystem, schemas
from fleetlake.functions.geo import register_distance_function
from fleetlake.sources.tables import DailyTable, BucketedTable, Table

# Warehouse table names.
PERIODS = "operating_periods"
FACT = "vehicles_events"
VEHICLES = "vehicles"
MART = "vehicles_op_stats"
CORE_TABLES = (PERIODS, FACT, VEHICLES)
TABLES = (*CORE_TABLES, MART)


class Warehouse:
    """The four warehouse tables, each stored in ``root/<table name>``, with their DDL in ``tables.sql``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._open_tables()

    def _open_tables(self) -> None:
        spark, root = self.spark, self.root
        period_key = "operating_period_id"
        vehicle_key = "vehicle_id"
        self.periods = BucketedTable(
            spark,
            f"{root}/{PERIODS}",
            schemas.OPERATING_PERIODS,
            [period_key],
            period_key,
            buckets=1,
        )
        self.fact = DailyTable(spark, f"{root}/{FACT}", schemas.VEHICLES_EVENTS)
        self.vehicles = BucketedTable(
            spark, f"{root}/{VEHICLES}", schemas.VEHICLES, [vehicle_key], vehicle_key
        )
        # Each period has its own partition, so a daily run rewrites only the few periods it affects.
        self.mart = BucketedTable(
            spark,
            f"{root}/{MART}",
            schemas.VEHICLES_OP_STATS,
            [vehicle_key, period_key],
            period_key,
            BucketedTable.BUCKET_PER_VALUE,
        )
        self.tables: dict[str, Table] = dict(
            zip(TABLES, (self.periods, self.fact, self.vehicles, self.mart))
        )

    def recover(self) -> None:
        """Complete any partition swaps left unfinished by a failed writer."""
        for table in self.tables.values():
            table.recover()

    def drop(self, database: str | None = None) -> None:
        """Drop all four tables: their data, layout, temp views and catalog entries in ``database``."""
        for name, table in self.tables.items():
            self.spark.catalog.dropTempView(name)
            if database:
                self._withdraw(f"{database}.{name}", table)
            table.truncate()
        filesystem.write_text(self.spark, f"{self.root}/tables.sql", "")
        self._open_tables()

    def set_up(self, drop_tables: bool = False) -> None:
        """Create any missing tables. If ``drop_tables`` is set, drop all four first."""
        if drop_tables:
            self.drop()
        for table in self.tables.values():
            table.create()
        ddl_path = f"{self.root}/tables.sql"
        ddl = "".join(
            f"{table.definition(name)};\n" for name, table in self.tables.items()
        )
        existing_ddl = filesystem.exists(self.spark, ddl_path) and filesystem.read_text(
            self.spark, ddl_path
        )
        if existing_ddl != ddl:
            filesystem.write_text(self.spark, ddl_path, ddl)

    def publish(self, database: str) -> None:
        """Register the tables, with their current layout and partitions, as external tables in a catalog database."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {f'{self.root}/_catalog'!r}"
        )
        for name, table in self.tables.items():
            table.create()
            self._withdraw(f"{database}.{name}", table)
            self.spark.sql(table.definition(f"{database}.{name}"))
            self.spark.sql(f"REPAIR TABLE {database}.{name} SYNC PARTITIONS")

    def _withdraw(self, name: str, table: Table) -> None:
        """Drop the catalog entry ``name`` only if it is an external table at this table's location."""
        if self.spark.catalog.tableExists(name):
            details = dict(
                self.spark.sql(f"DESCRIBE EXTENDED {name}")
                .select("col_name", "data_type")
                .collect()
            )
            if (
                details.get("Type") == "EXTERNAL"
                and filesystem.qualify_path(self.spark, details["Location"])
                == table.path
            ):
                self.spark.sql(f"DROP TABLE {name}")

    def table(self, name: str, condition: str = "true") -> DataFrame:
        """Read a table, filtered by a SQL condition."""
        return self.tables[name].read().filter(condition)

    def sql(self, query: str) -> DataFrame:
        return run_sql(
            self.spark,
            {name: table.read() for name, table in self.tables.items()},
            query,
        )


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Run a SQL query after registering the ``great_circle_distance`` function and temp views for ``tables``."""
    register_distance_function(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
