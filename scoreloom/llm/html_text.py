"""Main text extraction from web pages, using DOM paths learned per host.

Each page scores its containers and votes for the path of the best one, such as ``body>div.post-#>article`` (tags and
classes, with numbers normalised). Spark aggregates the votes per host. A second pass extracts each page's text at its
host's top-ranked path, which works even when another part of the page is longer than the article. Boilerplate is
removed last, and only inside that container, so a wrapper with a boilerplate-like name cannot drop the article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.html_page import Page
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import select_id_and_text, map_texts, sanitise_text
from scoreloom.operators.joins import salted_join
from scoreloom.runtime import is_small

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def learn_host_paths(
    pages: DataFrame,
    paths_per_host: int = 3,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the top content ``paths`` per ``host``, ranked by votes, then text score, then path.

    Several paths are kept because a host may have several layouts. Pages without text or a host do not vote. Votes are
    aggregated map-side, so only one row per task, host and path is shuffled, regardless of host size.
    """

    def compute_votes(chunk: pa.RecordBatch) -> dict:
        regions = [
            Page(source).best_container() for source in chunk["text"].to_pylist()
        ]
        return {
            "host": chunk["host"],
            "path": [region.path for region in regions],
            "score": [round(region.score) for region in regions],
        }

    pages_with_host = (
        _with_host(pages, key, url, html).filter("host != ''").select("host", "text")
    )
    votes = map_texts(
        pages_with_host, compute_votes, "host string, path string, score bigint"
    ).filter("score > 0")
    vote_counts = votes.groupBy("host", "path").agg(
        F.count("*").alias("votes"), F.sum("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), F.desc("score"), "path")
    )
    top_paths = vote_counts.withColumn("place", rank).filter(
        F.col("place") <= paths_per_host
    )
    return top_paths.groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("place", "path")))["path"].alias("paths")
    )


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text``, ``n_chars`` and the matched ``path``.

    Uses the first of the host's ``paths`` that yields text, falling back to the page's own best container. If omitted,
    ``paths`` is computed from these pages with :func:`learn_host_paths`. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments are removed. Character references are decoded, whitespace within a block
    is collapsed to one space, and blocks are joined with newlines.

    Null or empty HTML yields empty text, malformed HTML is parsed best-effort, and a page without a URL uses its own
    best container. Rows are not deduplicated: each one votes and is returned. Ties go to the first container. Pages
    are shuffled only if the host paths are too large to broadcast, in which case skewed hosts are salted.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        results = list(
            map(
                _extract_page_text,
                chunk["text"].to_pylist(),
                chunk["paths"].to_pylist(),
            )
        )
        texts, matched_paths = zip(*results)
        lengths = [len(text) for text in texts]
        return {
            "page_id": chunk["doc_id"],
            "url": chunk["url"],
            "text": texts,
            "n_chars": lengths,
            "path": matched_paths,
        }

    host_paths = (
        learn_host_paths(pages, key=key, url=url, html=html) if paths is None else paths
    )
    pages_with_host = _with_host(pages, key, url, html)
    path_lookup = stored(host_paths.select("host", "paths"))
    if is_small(path_lookup):
        pages_with_host = pages_with_host.join(F.broadcast(path_lookup), "host", "left")
    else:
        pages_with_host = salted_join(pages_with_host, path_lookup, ["host"], "left")
    return map_texts(
        pages_with_host,
        extract_chunk,
        "page_id bigint, url string, text string, n_chars bigint, path string",
    )


def _with_host(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitise_text(url), _HOST_PATTERN, 1))
    return select_id_and_text(
        pages, key, html, url=F.col(url).cast("string"), host=host
    )


def _extract_page_text(html: str, winners: list[str] | None) -> tuple[str, str | None]:
    page = Page(html)
    for path in [*(winners or ()), page.best_container().path]:
        if text := page.text_at(path):
            return text, path
    return "", None
