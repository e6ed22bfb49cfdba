"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import functools
import gc
import logging
import math
import operator
import os
import shutil
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

log = logging.getLogger("scoreloom")

# Performance-only settings that can be changed in a running session.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT skips methods over 8,000 bytes, so wide projections run much faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "34",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs about 20 JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Loopback TCP often adds 40 ms to a short Python task. On a cluster, Unix domain sockets also need a short
# spark.python.unix.domain.socket.dir, so enabling them is left to the admin. Iterative fits avoid the delay either way.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
}

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Gives a typical partition size for vectors of 100 to 200 doubles.
WIDE_ROWS_PER_TASK = 100_000

_setup_lock = threading.Lock()
_shipped_to: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's recommended settings. Jobs also work with any other session."""
    local_conf = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("scoreloom").config(
        map=STARTUP_DEFAULTS | local_conf | (settings or {})
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply ``defaults`` to the session without overriding values that are already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then uses its own scratch folder, which Spark removes at exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or str(Path(SparkFiles.getRootDirectory(), "shared"))
            )
        return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and truncate its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table, for state carried between iterations of a long loop.

    A regular :func:`checkpoint` inherits the optimizer's size estimate. Joins multiply these estimates, so after tens
    of iterations the number itself is too large to fit in memory. A Parquet table reports its actual size.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. An already persisted DataFrame is left unchanged."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    Spark creates one split per core even for a small file, but only splits assigned a Parquet row group contain rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_by_row_count(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition by ``key``, using the row count ``rows`` to bound partition size after feature vector assembly.

    Spark sizes partitions by compressed bytes, and vectors are tens of times larger. Small tables are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(rows / WIDE_ROWS_PER_TASK / parallelism)
    return (
        df.repartition(tasks_per_core * parallelism, key) if tasks_per_core > 1 else df
    )


def repartition_for_vectors(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan with :func:`spread`, or a large one with :func:`repartition_by_row_count`."""
    repartitioned_df = repartition_by_row_count(df, key, df.count())
    return spread(df) if repartitioned_df is df else repartitioned_df


def cache_if_small(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Repartition and cache a small scan for a ``with`` block. Large scans are cheaper to reread than to cache."""
    repartitioned_df = spread(df)
    return nullcontext(df) if repartitioned_df is df else cached(repartitioned_df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) == 1:
        return [actions[0]()]
    # Each action needs its own copy of this thread's job group and other local properties.
    thread_targets = [inheritable_thread_target(spark)(operator.call) for _ in actions]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(operator.call, thread_targets, actions))


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[Future[list[Any]]]:
    """Run ``actions`` concurrently in the background during a ``with`` block, and wait for them on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(side_by_side), spark, *actions
        )
        yield future
        future.result()


@contextmanager
def interruptible(what: str) -> Iterator[None]:
    """Log and suppress a keyboard interrupt or Spark job cancellation, resuming after the ``with`` block."""
    try:
        yield
    except (KeyboardInterrupt, Py4JJavaError, PySparkException) as error:
        if not isinstance(
            error, KeyboardInterrupt
        ) and "SPARK_JOB_CANCELLED" not in str(error):
            raise
        log.warning("%s was interrupted.", what)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` if it exceeds ``limit`` rows to avoid exhausting driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {what}.")
    return rows


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if the row count ``rows`` is within the limit. Assumes narrow, fixed-width rows."""
    return df.hint("broadcast") if rows <= MAX_BROADCAST_ROWS else df


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast. Rows and bytes are counted on the executors."""
    n_rows, n_bytes = (
        df.select(F.struct("*").alias("row"))
        .agg(F.count("*"), F.sum(_estimate_size_bytes(F.col("row"), df.schema)))
        .first()
    )
    return (
        n_rows <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)
        and (n_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    n_bytes = F.lit(0).cast("bigint")
    if isinstance(kind, StructType):
        n_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            n_bytes,
        )
    elif isinstance(kind, ArrayType):
        n_bytes = F.aggregate(
            value,
            n_bytes,
            lambda acc, element: acc + _estimate_size_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        keys = F.map_keys(value)
        values = F.map_values(value)
        n_bytes = _estimate_size_bytes(
            keys, ArrayType(kind.keyType)
        ) + _estimate_size_bytes(values, ArrayType(kind.valueType))
    elif isinstance(kind, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(n_bytes, F.lit(0))


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it is small enough.

    Otherwise, Spark learns its size only after shuffling the large side, often on a low-cardinality join key. Skew
    join optimization also applies to a checkpointed aggregate, but not to one computed in the same query.
    """
    lookup_df = checkpoint(df)
    return lookup_df.hint("broadcast") if is_small(lookup_df) else lookup_df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        archive_base = Path(SparkFiles.getRootDirectory(), "outgoing", package_dir.name)
        archive = shutil.make_archive(
            str(archive_base), "zip", package_dir.parent, package_dir.name
        )
        sc.addPyFile(archive)
        if sc.master.startswith("local"):
            # In a local session with artifact isolation, tasks cannot see files added through the SparkContext.
            search_path = filter(None, [sc.environment.get("PYTHONPATH"), archive])
            sc.environment["PYTHONPATH"] = os.pathsep.join(search_path)
        _shipped_to.add(sc)


@functools.cache
def settle_worker() -> None:
    """Exclude a worker's imported modules from post-task garbage collection, which takes longer than a short task."""
    gc.freeze()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, using Spark's Hadoop file system."""
    return any(glob_paths(spark, path))


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, using Spark's Hadoop file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    return (status.getPath().toString() for status in matches or ())
