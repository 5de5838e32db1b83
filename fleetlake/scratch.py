"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetlake import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create a folder in the checkpoint directory that is deleted when its :func:`scope` or the application exits."""
    path = f"{_shared_folder(spark)}/fleetlake-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(fs.cancelDeleteOnExit, hadoop_path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def _use_cleanup_scope(cleanup: ExitStack) -> Iterator[None]:
    token = _scope.set(cleanup)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so that long-running jobs do not accumulate them."""
    with ExitStack() as cleanup, _use_cleanup_scope(cleanup):
        yield


def _write_and_read(
    rows: DataFrame, folder: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Parquet is used rather than ``checkpoint()`` because downstream reads can then prune columns, and Spark knows the
    actual size when it decides whether to broadcast the result.
    """
    return _write_and_read(rows, new_folder(rows.sparkSession))


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that aggregations and joins on it avoid a shuffle.

    Each task writes one file per bucket in its input, so this works best when rows are already clustered by key.
    """
    spark = rows.sparkSession
    table = f"spark_catalog.default.fleetlake_{uuid.uuid4().hex}"
    folder = filesystem.qualify_path(spark, new_folder(spark))
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Spark reads bucketing metadata only from a catalog. The table is external, so dropping it keeps the files.
    try:
        rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table, "parquet", path=folder
        )
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged files when the block exits.

    ``reader`` is the session used to read them back. It defaults to the session of ``rows``.
    """
    with ExitStack() as cleanup:
        with _use_cleanup_scope(cleanup):
            folder = new_folder(rows.sparkSession)
        yield _write_and_read(rows, folder, reader)
