"""Synthetic text generators and DataFrame builders, with edge cases that every operator must handle."""

import numpy as np
import pyarrow as pa

SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra".split(),
    "bb": "sch ung ei ver ück lich keit ach".split(),
    "cc": "ção ões lha nho que ado inh eu".split(),
    "dd": "пр ов ст ни ка ло ый же".split(),
}

# Null or blank texts, followed by non-blank edge cases.
BLANK_TEXTS = [None, "", " \t\n"]
EDGE_CASE_TEXTS = [
    "?!",
    "x",
    "ÉCOLE\N{NO-BREAK SPACE}école  a\x00b",
    "東京は 雨 😀😀",
    "y" * 70_000,
    "<|endoftext|> it's\r\n\r\n  #",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = "kept score label group digest weight shard block tile matches length partition offset host paths".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text made of words with one to three syllables."""
    rng = np.random.default_rng(seed)
    syllables = np.array(SYLLABLES[language])
    word_syllables = syllables[
        rng.integers(len(syllables), size=(num_words, 3))
    ].tolist()
    return " ".join(
        "".join(word[:size])
        for word, size in zip(word_syllables, rng.integers(1, 4, num_words))
    )


def replace_words(text: str, positions: list[int]) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"zz{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def with_ids(texts: list) -> list[tuple]:
    """Return ``(id, text)`` rows with sequential IDs starting at 0."""
    return list(enumerate(texts))


def with_edge_case_rows(texts: list) -> list[tuple]:
    """Return rows with IDs starting at 0, plus a duplicate of the first row and edge cases with negative IDs."""
    return [
        *with_ids(texts),
        (0, texts[0]),
        *((-1 - n, text) for n, text in enumerate(BLANK_TEXTS + EDGE_CASE_TEXTS)),
    ]


def table(spark, rows: list[tuple], **extra_columns: list):
    """The rows as ``doc_id, text``, with clashing extra columns and, unless there are none, a row without an id."""
    rows = [*rows, (None, "a row without an id")] if rows else []
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    for name, values in {
        "text": [row[1] for row in rows],
        **dict.fromkeys(COLLIDING_COLUMNS, ["extra"]),
        **extra_columns,
    }.items():
        columns[name] = pa.array(
            [*values, *[None] * len(rows)][: len(rows)], pa.string()
        )
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_by_id(df) -> dict:
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}
