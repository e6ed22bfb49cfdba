"""Runnable jobs, grouped by subject.

A job takes a session and its ``data`` (see :func:`scoreloom.sources.tables.load`) and returns its main result. Jobs
that also deliver reports, models or files take an ``output_dir`` for them. A ``.sql`` file beside a job states the
same result in DuckDB SQL, and the tests hold the two against each other.
"""

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom.sources.output import Output
from scoreloom.sources.tables import Audited

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name.

    If it takes an ``output_dir``, the text lines that are rejected while its ``data`` is read are kept there.
    """
    signature = inspect.signature(function)

    @functools.wraps(function)
    def audited(*args, **kwargs) -> DataFrame:
        call = signature.bind(*args, **kwargs)
        given = call.arguments
        output = Output(given["spark"], function.__name__, given.get("output_dir"))
        given.update(data=Audited.of(given["data"], output), output_dir=output.folder)
        return function(*call.args, **call.kwargs)

    JOBS[function.__name__] = (
        audited if "output_dir" in signature.parameters else function
    )
    return JOBS[function.__name__]
