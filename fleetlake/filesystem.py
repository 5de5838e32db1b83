"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Renames are I/O-bound, so run this many concurrently.
_PARALLEL_RENAMES = 32


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as required by a catalog."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent``. It is deleted on success and kept on failure for a later run to use."""
    fs, hadoop_path = resolve_path(spark, path := f"{parent}/{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding Spark's hidden files; empty if the folder is missing."""
    return sorted(_iter_visible_names(spark, folder))


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary file in a folder, or None if there are no files."""
    return next(
        (f"{folder}/{name}" for name in _iter_visible_names(spark, folder)), None
    )


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return iter(())
    # Fetch the listing from the JVM as a single string to avoid three Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0"))
    return (name for name in names if name and not name.startswith((".", "_")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_path(spark, source)
    if not fs.rename(hadoop_path, resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def rename_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename each source to its target concurrently, in no particular order."""
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(lambda move: rename(spark, *move), moves))


def move_files(spark: SparkSession, source: str, target: str, prefix: str = "") -> None:
    """Move files from ``source`` to ``target``, creating it if needed and prepending ``prefix`` to each file name."""
    make_folder(spark, target)
    rename_all(
        spark,
        (
            (f"{source}/{name}", f"{target}/{prefix}{name}")
            for name in _iter_visible_names(spark, source)
        ),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small file under a hidden name, then rename it so readers never see a partial write."""
    write_text(spark, f"{folder}/_{name}", text)
    rename(spark, f"{folder}/_{name}", f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
        ).decode()
    finally:
        stream.close()
