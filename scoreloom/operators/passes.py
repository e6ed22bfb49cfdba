"""Single-pass map-reduce over a cached RDD: items are summarised within their partition, then the results merged."""

from __future__ import annotations

import base64
import functools
import math
import os
import pickle
import socket
import stat
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from ipaddress import ip_address

from pyspark import (
    RDD,
    Accumulator,
    AccumulatorParam,
    SparkContext,
    TaskContext,
    cloudpickle,
)

from scoreloom.operators.summaries import MERGE_FAN_IN, Summary
from scoreloom.runtime import settle_worker

Merge = Callable[[Summary, Summary], Summary]

_REQUEST_PROPERTY = "scoreloom.question"
_MAX_REQUEST_BYTES = 2**16
_ALLOCATOR_WARMUP_BYTES = 24 * 2**20
_FIRST_DESCRIPTORS = range(3, 32)


def one_pass(rdd: RDD, tasks: int, of_item: Callable, merge: Merge) -> Summary:
    """Summarise each item and merge the summaries, using ``treeReduce`` if ``tasks`` exceeds ``MERGE_FAN_IN``."""
    summaries = rdd.mapPartitions(partial(_summarise_task, of_item, merge))
    if tasks <= MERGE_FAN_IN:
        return reduce(merge, summaries.collect())
    return summaries.treeReduce(merge, depth=math.ceil(math.log(tasks, MERGE_FAN_IN)))


class RepeatedPass:
    """A :func:`one_pass` variant for running thousands of passes from one thread, with small requests and results.

    With few tasks, defining and collecting a new RDD takes longer than the pass itself, so a single RDD is reused.
    The request is sent as a local property of the job and the results are returned through an accumulator. Results
    are keyed by pass and task, so a task that Spark runs twice is only counted once.
    """

    def __init__(self, context: SparkContext):
        self._context = context
        self._answers = context.accumulator({}, _DictAccumulatorParam())
        self._passes = 0
        self._source = None
        self._job = None
        # Without pinned thread mode, a local property may be set on a different JVM thread from the one submitting the job.
        self._has_properties = (
            os.environ.get("PYSPARK_PIN_THREAD", "true").lower() == "true"
        )

    def __call__(
        self, rdd: RDD, tasks: int, of_item: Callable, merge: Merge
    ) -> Summary:
        self._passes += 1
        if tasks <= MERGE_FAN_IN and self._has_properties:
            request = zlib.compress(
                cloudpickle.dumps((self._passes, of_item, merge)), level=1
            )
            results_by_key = (
                self._ask(rdd, request) if len(request) <= _MAX_REQUEST_BYTES else {}
            )
            results = [
                results_by_key.get((self._passes, task)) for task in range(tasks)
            ]
            if None not in results:
                return reduce(
                    merge, (summary for result in results for summary in result)
                )
        return one_pass(rdd, tasks, of_item, merge)

    def _ask(self, rdd: RDD, request: bytes) -> dict[tuple[int, int], list]:
        if rdd is not self._source:
            self._source, self._job = (
                rdd,
                rdd.mapPartitionsWithIndex(
                    partial(_accumulate_task_result, self._answers)
                )._jrdd,
            )
        self._context.setLocalProperty(
            _REQUEST_PROPERTY, base64.b64encode(request).decode()
        )
        try:
            self._job.countAsync().get()
            return self._answers.value
        finally:
            self._context.setLocalProperty(_REQUEST_PROPERTY, None)
            self._answers.value = {}


class _DictAccumulatorParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        return value1 | value2


def _accumulate_task_result(answers: Accumulator, task: int, items: Iterator) -> list:
    pass_id, of_item, merge = pickle.loads(
        zlib.decompress(
            base64.b64decode(TaskContext.get().getLocalProperty(_REQUEST_PROPERTY))
        )
    )
    _warm_up_allocator()
    answers.add({(pass_id, task): _summarise_task(of_item, merge, items)})
    return []


@functools.cache
def _warm_up_allocator() -> None:
    """Allocate and free a buffer so the C allocator reuses memory of that size instead of calling mmap each pass."""
    bytes(_ALLOCATOR_WARMUP_BYTES)


def _summarise_task(of_item: Callable, merge: Merge, items: Iterator) -> list:
    summaries = map_promptly(of_item, items)
    return [reduce(merge, summaries, first) for first in summaries]


def map_promptly(function: Callable, items: Iterator) -> Iterator:
    """Apply ``map`` inside a short task, avoiding the latency that a Python worker would normally add.

    Nagle's algorithm buffers a small packet until the previous one is acknowledged, and delayed ACKs wait for 40 ms.
    The two interact in almost every task, so both are disabled on the worker's connection to its executor.
    """
    settle_worker()
    connection = _executor_connection()
    if connection:
        connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
        connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)
    return map(function, items)


@functools.cache
def _executor_connection() -> socket.socket | None:
    # If a default timeout is set, wrapping a file descriptor would make it non-blocking for its owner as well.
    if not hasattr(socket, "TCP_QUICKACK") or socket.getdefaulttimeout() is not None:
        return None
    for fd in _FIRST_DESCRIPTORS:
        with suppress(OSError):
            if stat.S_ISSOCK(os.fstat(fd).st_mode):
                with socket.socket(fileno=os.dup(fd)) as sock:
                    is_tcp = (
                        sock.family in (socket.AF_INET, socket.AF_INET6)
                        and sock.type == socket.SOCK_STREAM
                    )
                    return (
                        sock.dup()
                        if is_tcp and ip_address(sock.getpeername()[0]).is_loopback
                        else None
                    )
    return None
