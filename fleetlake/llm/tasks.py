"""Runs NumPy code inside Spark tasks on size-limited slices of Arrow record batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake import filesystem
from fleetlake.scratch import new_folder

type Columns = Mapping[str, object]

# Intermediate arrays use tens of bytes per byte of text, so this limits worker memory to a few tens of megabytes.
SLICE_BYTES = 1 << 19
# Spark defaults to 64 MB batches, buffered on both sides of each worker. Use this size unless the session sets one.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    # Executors that start later also fetch the archive, so it must outlive the caller's scratch scope.
    path = f"{Context().run(new_folder, spark)}/{_PACKAGE_DIR.name}.zip"
    filesystem.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    return sizes


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        byte_offsets = np.concatenate(([0], np.cumsum(_row_bytes(batch))))
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, "right"
                    )
                )
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's slices. It must yield mappings from ``schema`` column names to values."""
    spark = df.sparkSession
    with _ship_lock:
        _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slices(batches, slice_bytes)):
            yield pa.record_batch(
                [
                    to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )
        # Workers are reused across tasks and would otherwise hold on to their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to each slice independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)
