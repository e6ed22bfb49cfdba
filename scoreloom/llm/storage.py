"""Read and write tables and files on storage shared by all executors."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_writers_lock = threading.Lock()
# Per-session stack of previous shuffle cleanup settings, with one entry per active writer.
_active_writers: dict[SparkSession, list[str]] = {}


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Inside a :func:`scratch_space`, it lasts as long as that does."""
    path = unique_path(get_checkpoint_dir(spark), prefix)
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread's operators created inside the ``with`` block.

    Operator results depend on those tables, so write them to an explicit path inside the block. Explicit paths are
    never deleted.
    """
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and host that Spark resolves it to, so tasks do not treat it as local."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def unique_path(folder: str, prefix: str, suffix: str = "") -> str:
    """Return a path unique across runs and task attempts, so a zombie attempt cannot corrupt a completed file."""
    return f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, truncating its lineage and freeing its shuffle files."""
    spark = df.sparkSession
    path = path or new_folder(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so the last concurrent writer restores the user's value."""
    with _writers_lock:
        _active_writers.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _active_writers[spark].pop())
            if not _active_writers[spark]:
                del _active_writers[spark]


def create_file(path: str) -> NativeFile:
    """Open a new file for writing from inside a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path)


def open_file(path: str) -> NativeFile:
    """Open a file for random access. Files on a mounted filesystem are memory-mapped instead of copied."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    normalised_path = re.sub("^file:/+", "/", path)
    if "://" not in normalised_path:
        return fs.LocalFileSystem(use_mmap=True), normalised_path
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", normalised_path))
