"""File-based partitioned tables and their write operations.

Writes use Spark's dynamic partition overwrite. New files are staged and swapped in only after the whole job succeeds,
so a lost executor or a failed job leaves the table unchanged. The swap is not atomic: it deletes a partition before
renaming its replacement. Rows derived from the table itself are therefore staged separately first and retained until
the swap completes. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from fleetlake import filesystem
from fleetlake.functions.times import has_four_digit_year
from fleetlake.operators.frames import (
    with_columns,
    create_empty_df,
    null_safe_join,
    aggregate_by,
)
from fleetlake.schemas import Schema, to_ddl
from fleetlake.session import (
    KEY_BUCKETS,
    run_concurrently,
    create_unsorted_write_session,
)
from fleetlake.window import ALL_DAYS, DateWindow

# Salt column for compaction: rows with the same partition and salt are written by one task.
_SHARE = "_share"


class Table:
    """A table stored as one subfolder per value of the ``partition`` column. Writes resolve columns by name.

    ``keys`` are the primary key columns used for upserts. They must determine the row's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self.keys = list(keys)
        self.file_format = file_format

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        filesystem.make_folder(self.spark, self.path)

    def definition(self, name: str) -> str:
        """Return the DDL statement that registers the table, with its schema and partitioning, in a SQL catalog."""
        return (
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.schema)}) USING {self.file_format} "
            f"PARTITIONED BY ({self.partition}) LOCATION {self.path!r}"
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._scan([self.path] if self.exists() else [])

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return existing rows whose keys appear in ``rows``, scanning only the matching partitions."""
        keys = rows.select(*self.keys)
        return null_safe_join(
            self._scan(self._folders(self._partitions_of(rows))),
            keys,
            self.keys,
            "left_semi",
        )

    def truncate(self) -> None:
        self._overwrite(create_empty_df(self.spark, self.schema), self.path, "static")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``. The old rows stay readable until the new ones are fully written."""
        self.recover()
        self.replace_partitions(rows, self._partition_values())

    def replace_partitions(self, rows: DataFrame, values: Collection = ()) -> None:
        """Overwrite each partition that appears in ``rows`` or ``values``, leaving all others untouched.

        Use this for rows that can be recomputed after a restart. For rows derived from this table, use :meth:`rewrite`.
        """
        self.recover()
        self._swap_in(self._filed(rows), values)

    def clear_partitions(self, values: Collection) -> None:
        """Truncate the given partitions."""
        self.recover()
        self._empty(
            [
                folder
                for folder in self._folders(values)
                if filesystem.find_any_file(self.spark, folder)
            ]
        )

    def rewrite(
        self,
        values: Collection,
        transform: Callable[[DataFrame], DataFrame],
        rows_per_file: int = 0,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, without data loss if the application crashes.

        The new rows are staged first, followed by a commit plan. Once it exists, :meth:`recover` can finish the swap.
        """
        self.recover()
        if not values:
            return
        plan = {"values": sorted(map(str, values)), "rows_per_file": rows_per_file}
        rows = transform(self._scan(self._folders(values)))
        with filesystem.work_folder(self.spark, f"{self.path}/_swaps") as swap_dir:
            rows.write.parquet(f"{swap_dir}/rows")
            filesystem.write_text_atomically(
                self.spark, swap_dir, "plan.json", json.dumps(plan)
            )
            self._finish(swap_dir, plan, rows.schema)

    def revise(
        self,
        rows: DataFrame,
        select_partitions: Callable[[DataFrame], Collection],
        retain: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`rewrite`, for when the affected partitions depend on ``rows`` that are expensive to compute.

        The rows are staged once, and ``select_partitions`` reads the staged copy to pick the partitions. Each is then
        overwritten with its subset of ``rows`` plus the existing rows returned by ``retain``.
        """
        self.recover()
        rows = self._filed(rows).select(*self.schema)
        with filesystem.work_folder(self.spark, f"{self.path}/_swaps") as swap_dir:
            rows.write.parquet(f"{swap_dir}/rows")
            if values := select_partitions(
                self.spark.read.schema(rows.schema).parquet(f"{swap_dir}/rows")
            ):
                retain(self._scan(self._folders(values))).select(
                    *self.schema
                ).write.parquet(f"{swap_dir}/rows", "append")
                plan = {
                    "values": sorted(map(str, values)),
                    "rows_per_file": 0,
                    "only_values": True,
                }
                filesystem.write_text_atomically(
                    self.spark, swap_dir, "plan.json", json.dumps(plan)
                )
                self._finish(swap_dir, plan, rows.schema)

    def recover(self) -> None:
        """Finish an interrupted :meth:`rewrite`. Every write calls this first; read-modify-write jobs must too."""
        for name in filesystem.list_names(self.spark, f"{self.path}/_swaps"):
            swap_dir = f"{self.path}/_swaps/{name}"
            if filesystem.exists(self.spark, f"{swap_dir}/plan.json"):
                self._finish(
                    swap_dir,
                    json.loads(
                        filesystem.read_text(self.spark, f"{swap_dir}/plan.json")
                    ),
                )

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same keys. Keys must be unique within ``rows``.

        If ``replacing`` is given, existing rows that match it on all its columns are deleted instead. Those columns
        must determine the partition, and ``replacing`` must cover ``rows``. Only affected partitions are rewritten.
        Both DataFrames are evaluated several times, so stage expensive input first.
        """
        self.recover()
        delete_keys = rows.select(*self.keys) if replacing is None else replacing
        affected_partitions = self._partitions_of(
            rows if replacing is None else replacing
        )
        if not self._folders(affected_partitions):
            return self.replace_partitions(rows)
        updates_df = self._filed(rows).select(*self.schema)
        self.rewrite(
            affected_partitions,
            lambda df: null_safe_join(
                df, delete_keys, delete_keys.columns, "left_anti"
            ).union(updates_df),
        )

    def delete(self, rows: DataFrame) -> None:
        """Delete existing rows that match ``rows`` on all its columns, which must determine the partition."""
        self.upsert(create_empty_df(self.spark, self.schema), replacing=rows)

    def compact(self, rows_per_file: int) -> list[str]:
        """Merge small files, split large ones, and return the compacted partitions. All others are left untouched.

        A partition is skipped if no file exceeds ``rows_per_file`` rows and its file count is within the limit: one
        if all its rows fit in a single file, otherwise twice the minimum required.
        """
        self.recover()
        rows = with_columns(
            self._scan(self._folders(self._partition_values())),
            _file="input_file_name()",
        )
        stats_df = aggregate_by(
            aggregate_by(rows, [self.partition, "_file"], size="count(*)"),
            [self.partition],
            files="count(*)",
            largest="max(size)",
            needed=f"ceil(sum(size) / {rows_per_file})",
        )
        to_compact_df = stats_df.filter(
            f"largest > {rows_per_file} OR files > IF(needed = 1, 1, 2 * needed)"
        )
        target_file_counts = dict(
            to_compact_df.selectExpr(f"string({self.partition})", "needed").collect()
        )
        file_count_map = create_map(
            *(lit(item) for entry in target_file_counts.items() for item in entry)
        )
        salt = (
            monotonically_increasing_id()
            % file_count_map[col(self.partition).cast("string")]
        )
        self.rewrite(
            target_file_counts, lambda df: df.withColumn(_SHARE, salt), rows_per_file
        )
        return sorted(target_file_counts)

    def append_once(self, rows: DataFrame, token: str) -> None:
        """Append ``rows`` idempotently. Retrying with the same token completes an interrupted call without duplicates.

        Files are written to a hidden staging folder, which is renamed to the token once the write completes. They are
        then moved into their partitions, and the empty folder remains as a marker that the token was used.
        """
        staging_dir = f"{self.path}/_appends/{token}"
        if not filesystem.exists(self.spark, staging_dir):
            self._overwrite(rows, f"{staging_dir}.draft", "static")
            filesystem.rename(self.spark, f"{staging_dir}.draft", staging_dir)
        for partition in filesystem.list_names(self.spark, staging_dir):
            filesystem.move_files(
                self.spark, f"{staging_dir}/{partition}", f"{self.path}/{partition}"
            )

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the partition column. Subclasses override this to derive it."""
        return rows

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return (
            self._filed(rows)
            .selectExpr(f"collect_set(string({self.partition}))")
            .first()[0]
        )

    def _is_in(self, values: Collection) -> Column:
        data_type = self.schema[self.partition]
        return col(self.partition).isin(
            [lit(str(value)).cast(data_type) for value in values]
        )

    def _finish(
        self, swap_dir: str, plan: dict, schema: StructType | None = None
    ) -> None:
        reader = (
            create_unsorted_write_session(self.spark)
            if plan["rows_per_file"]
            else self.spark
        ).read
        self._swap_in(
            (reader.schema(schema) if schema else reader).parquet(f"{swap_dir}/rows"),
            **plan,
        )
        filesystem.rename(self.spark, f"{swap_dir}/plan.json", f"{swap_dir}/done.json")

    def _swap_in(
        self,
        rows: DataFrame,
        values: Collection,
        rows_per_file: int = 0,
        only_values: bool = False,
    ) -> None:
        old_files = self._scan(self._folders(values)).inputFiles() if values else []
        self._overwrite(
            rows.filter(self._is_in(values)) if only_values else rows,
            self.path,
            "dynamic",
            rows_per_file,
        )
        if old_files:
            # Every write generates new file names, so a partition that still has an old file received no rows.
            stale_files = set(old_files).intersection(
                self._scan(self._folders(values)).inputFiles()
            )
            self._empty({f"{self.path}/{file.split('/')[-2]}" for file in stale_files})

    def _empty(self, folders: Collection[str]) -> None:
        empty_df = create_empty_df(self.spark, self.schema)
        run_concurrently(
            self.spark,
            [
                partial(self._overwrite, empty_df, folder, "static")
                for folder in folders
            ],
        )

    def _partition_values(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in filesystem.list_names(self.spark, self.path)
        ]

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _folders(self, values: Collection) -> list[str]:
        """Return the existing folders for the given partition values."""
        requested_values = {str(value) for value in values}
        return [
            self._folder(value)
            for value in self._partition_values()
            if value in requested_values
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read only the given folders. Listing years of partitions can take longer than a daily load."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(to_ddl(self.schema))
            .option("basePath", self.path)
        )
        return reader.load(folders).select(*self.schema)

    def _shared_out(self, rows: DataFrame) -> DataFrame:
        """Distribute staged compaction rows so that no partition spans more tasks than its target file count.

        Each task writes at most one partially filled file per partition, so only small partitions need a shuffle.
        """
        num_tasks = max(rows.rdd.getNumPartitions(), 1)
        large_partitions = aggregate_by(
            rows, [self.partition], needed=f"max({_SHARE}) + 1"
        ).filter(f"needed >= {num_tasks}")
        is_large = self._is_in(
            large_partitions.selectExpr(
                f"collect_set(string({self.partition}))"
            ).first()[0]
        )
        small_df = rows.filter(~is_large).repartition(self.partition, _SHARE)
        return rows.filter(is_large).coalesce(num_tasks).union(small_df).drop(_SHARE)

    def _overwrite(
        self, rows: DataFrame, folder: str, partition_mode: str, rows_per_file: int = 0
    ) -> None:
        if rows_per_file:
            writer = self._shared_out(rows).write.option(
                "maxRecordsPerFile", rows_per_file
            )
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            writer = rows.select(*self.schema).hint("rebalance", self.partition).write
        writer = writer.format(self.file_format).partitionBy(self.partition)
        writer.mode("overwrite").option("partitionOverwriteMode", partition_mode).save(
            folder
        )


class DailyTable(Table):
    """A table partitioned by ``event_date``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, "event_date", keys, file_format)

    def read(self, window: DateWindow = ALL_DAYS) -> DataFrame:
        """Read the rows within ``window`` without listing or scanning other partitions. Missing days yield no rows."""
        if window == ALL_DAYS:
            return super().read()
        return self._scan([self._folder(day) for day in self.days(window)])

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self._scan(self._folders(days))

    def last_day(self) -> date | None:
        """Return the latest non-empty partition date using only file listings, or None for a missing or empty table."""
        non_empty_days = (
            day
            for day in reversed(self.days())
            if filesystem.find_any_file(self.spark, self._folder(day))
        )
        return next(non_empty_days, None)

    def days(self, window: DateWindow = ALL_DAYS) -> list[date]:
        """Return the existing partition dates within ``window``, in order."""
        return [
            day
            for day in map(date.fromisoformat, self._partition_values())
            if day in window
        ]


class BucketedTable(Table):
    """A keyed table, hash-partitioned on ``bucket_by``, an expression over the key columns.

    A write rewrites only the affected buckets. The bucket count does not limit parallelism, since a large bucket is
    written as many files. The count is encoded in the folder names, so an existing table keeps its original count.
    """

    # Enough buckets to give each value its own, with a path-safe folder name whatever characters the value contains.
    BUCKET_PER_VALUE = 2**31 - 1
    _BUCKET_PREFIX = "bucket_of_"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        bucket_by: str,
        buckets: int | None = None,
    ):
        if folder := filesystem.find_any_file(spark, path):
            buckets = int(folder.rpartition(self._BUCKET_PREFIX)[2].partition("=")[0])
        buckets = buckets or KEY_BUCKETS.of(spark)
        partition = f"{self._BUCKET_PREFIX}{buckets}"
        super().__init__(spark, path, {**schema, partition: "int"}, partition, keys)
        self._bucket = f"int(pmod(xxhash64({bucket_by}), {buckets}))"

    def read(self) -> DataFrame:
        return super().read().drop(self.partition)

    def _filed(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, **{self.partition: self._bucket})


class ChangeLogTable:
    """A merge-on-read table with one row per key, for streams whose batches update a few keys spread across the table.

    Each batch writes only its changes, tagged with the batch ID, to the next slot of a ring buffer, and readers take
    the latest row per key. Once per cycle, all slots are compacted into the first. The whole table is therefore
    rewritten once every ``slots`` batches, and a read never merges more than that many change sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        slots: int = 64,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.slots = slots
        self._ring = Table(
            spark, path, {**schema, "batch": "bigint", "slot": "int"}, "slot"
        )

    def read(self) -> DataFrame:
        return self._latest(self._ring.read())

    def recover(self) -> None:
        self._ring.recover()

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. Batch IDs start at 0, and the latest batch can safely be replayed."""
        slot, changes_df = batch_id % self.slots, changes_df.select(*self.schema)

        def with_batch_metadata(rows: DataFrame) -> DataFrame:
            return with_columns(rows, batch=f"{batch_id}L", slot=str(slot))

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = null_safe_join(
                self._latest(existing_df),
                changes_df.select(*self.keys),
                self.keys,
                "left_anti",
            )
            return with_batch_metadata(unchanged_df.union(changes_df))

        self.recover()
        if slot or not filesystem.list_names(self._ring.spark, self._ring.path):
            self._ring.replace_partitions(with_batch_metadata(changes_df))
        else:
            self._ring.rewrite(range(self.slots), merge_changes)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = aggregate_by(
            versions_df,
            self.keys,
            _row=f"max_by(struct({', '.join(self.schema)}), batch)",
        )
        # Select the keys from the grouping columns so that a downstream join on them avoids another shuffle.
        return latest_df.select(
            *(name if name in self.keys else f"_row.{name}" for name in self.schema)
        )


def build_date_filter(days: Collection[date], date_expr: str = "event_date") -> str:
    """Build a SQL predicate that matches the given dates."""
    literals = ", ".join(f"DATE '{value}'" for value in sorted(days))
    return f"{date_expr} IN ({literals})" if days else "false"


def collect_distinct_dates(rows: DataFrame, date_expr: str = "event_date") -> set[date]:
    """Collect the distinct dates in ``rows``. The result size is bounded by the date range, not the row count."""
    return set(
        rows.filter(has_four_digit_year(date_expr))
        .selectExpr(f"collect_set({date_expr})")
        .first()[0]
    )
