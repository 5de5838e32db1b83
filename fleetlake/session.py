"""Spark session helpers and library settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_PER_TASK = 200

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File-open overhead dominates a small write to many partitions, so it should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The mart has one partition per period. Listing a few hundred is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A refresh or micro-batch generates more classes than the default cache holds, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-vehicle state exceeds the executor heap for a large fleet.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Approximate minimum rows per slice when a hot key is split across tasks.
MIN_SLICE_ROWS = Setting("spark.fleetlake.minSliceRows", 50_000)
# A lookup table with more rows than this is shuffled instead of broadcast.
MAX_BROADCAST_ROWS = Setting("spark.fleetlake.maxBroadcastRows", 500_000)
# Bucket count for a new or empty keyed table. With more buckets, an upsert rewrites less of the table.
KEY_BUCKETS = Setting("spark.fleetlake.keyBuckets", 8)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("fleetlake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them when the block exits."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_unsorted_write_session(spark: SparkSession) -> SparkSession:
    """Create a session with the settings of ``spark`` plus concurrent output writers, to avoid sorting and spilling.

    A separate session is needed because this setting must not change while another thread is writing.
    """
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )
    return write_session


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
