"""Data skew tests: a hot key (one text, empty text or one host) has a third of the rows, exceeding the per-task limit."""

from collections import Counter

import pytest

from scoreloom import runtime
from scoreloom.llm.exact_duplicates import find_exact_duplicates
from scoreloom.llm.html_text import extract_main_text
from scoreloom.llm.near_duplicates import find_near_duplicates
from scoreloom.operators import joins
from tests.llm.corpus import with_ids, generate_text, table

TEXTS = [
    generate_text(0, 60) + " more",
    *[generate_text(0, 60), None] * 20,
    *(generate_text(n, 60) for n in range(1, 20)),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, many_tasks):
    monkeypatch.setattr(joins, "ROWS_PER_COPY", 6)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)


def is_salted(df) -> bool:
    return joins.SALT_COLUMN in df._jdf.queryExecution().optimizedPlan().toString()


def test_exact_deduplication_salts_skewed_keys(spark):
    result_df = find_exact_duplicates(table(spark, with_ids(TEXTS)).repartition(4))
    groups = Counter((row.keep_id, row.group_size) for row in result_df.collect())
    assert is_salted(result_df) and groups == {(39, 20): 20, (40, 20): 20} | {
        (n, 1): 1 for n in (0, *range(41, 60))
    }


def test_near_deduplication_salts_skewed_keys(spark):
    result_df = find_near_duplicates(table(spark, with_ids(TEXTS)).repartition(4))
    expected = [(n, 0 if text == TEXTS[1] else n) for n, text in enumerate(TEXTS)]
    assert (
        is_salted(result_df)
        and sorted(result_df.select("doc_id", "component_id").collect()) == expected
    )


def test_text_extraction_salts_join_when_hosts_exceed_broadcast_limit(spark):
    texts = [" ".join(generate_text(n, 40).split()) for n in range(30)]
    rows = [
        (n, f"https://host{n % 3 and n}.example/{n}", f"<div><p>{text}</p></div>")
        for n, text in enumerate(texts)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    )
    assert is_salted(result_df) and sorted(
        result_df.select("page_id", "text").collect()
    ) == list(enumerate(texts))
