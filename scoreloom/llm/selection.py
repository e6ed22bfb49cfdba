"""Filter and deduplicate documents by id, to apply an operator's results to its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreloom.llm.storage import stored
from scoreloom.runtime import MAX_BROADCAST_BYTES

_MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // 16


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, with their columns unchanged."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``ids``, with their columns unchanged."""
    return _join_on_ids(docs.filter("doc_id IS NOT NULL"), ids, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id``. Only the ids and the duplicated rows are shuffled."""
    duplicate_ids = stored(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    return exclude_ids(docs, duplicate_ids).union(
        filter_by_ids(docs, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting the ids if their count is small enough, to avoid shuffling the texts."""
    ids = stored(ids.select("doc_id"))
    ids = ids.hint("broadcast") if ids.count() <= _MAX_BROADCAST_IDS else ids
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
