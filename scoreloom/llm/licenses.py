"""Detect license texts and notices in documents.

Each template is fingerprinted by winnowing (Schleimer et al., 2003), and the fingerprints are stored in an inverted
index. Fingerprint hits at nearly the same shift in a document form a candidate. A banded local alignment around those
shifts then determines the template's coverage and location. Related licenses differ by only a word or two, so a match
must also have exactly the same versions and qualifiers as the template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from scoreloom.llm.license_templates import COMMON_LICENSES, QUALIFIERS, VERSION_WORDS
from scoreloom.llm.texts import select_id_and_text, map_texts
from scoreloom.llm.words import PhraseIndex, Words, hash_phrases
from scoreloom.runtime import MAX_BROADCAST_BYTES

FINGERPRINT_WORDS = 3
WINNOWING_WINDOW = 3
BAND_WORDS = 12

_MATCH_SCORE, _EDIT_COST = 2, 1
_MATCHES_SCHEMA = "doc_id bigint, matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """A local alignment: its score, matched word count, and first and last matched positions in the document."""

    score: int = 0
    matched: int = 0
    first: int = 0
    last: int = 0


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_LICENSES,
    min_coverage: float = 0.85,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``has_license``, sorted ``licenses``, maximum ``coverage`` and all ``matches`` for each row.

    ``templates`` holds (license, text) pairs. Each match has a ``license``, a ``coverage`` (the fraction of template
    words that align, at least ``min_coverage``), and ``start`` and ``end`` offsets (zero-based code points, end
    exclusive). Case and punctuation are ignored, and five consecutive matching words make a template a candidate. When
    matches overlap, the one with the highest alignment score is kept; ties are broken by higher coverage, then by
    template order. A text without matches gets empty lists and coverage 0. Duplicate input rows are preserved.

    Regardless of coverage, a passage does not match if it omits, adds or changes one of the ``QUALIFIERS``, such as
    NonCommercial or Lesser, or if its version differs from the template's. This prevents a license without a template
    from being reported as a similar one. Full license texts are detected by their title or grant.

    Runs in a single pass without a shuffle. The templates are broadcast and limited to 32 MB.
    """
    if sum(len(template) for _, template in templates) > MAX_BROADCAST_BYTES:
        raise ValueError(
            "The templates are too large to send to every task; scan for a part of them at a time."
        )
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, min_coverage)
    )

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        return {"doc_id": chunk["doc_id"], "matches": scanner.value.scan(chunk["text"])}

    return map_texts(
        select_id_and_text(docs, key, text), scan_chunk, _MATCHES_SCHEMA
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS has_license",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "matches",
    )


class LicenseScanner:
    """Matches texts against license templates using an inverted index of template fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._licenses = [name for name, _ in templates]
        self._min_coverage = min_coverage
        self._templates = Words.without_punctuation(
            pa.array([text for _, text in templates], pa.string())
        ).by_text()
        versions, qualifiers = Words.without_punctuation(
            pa.array([VERSION_WORDS, QUALIFIERS])
        ).by_text()
        # If a template has no version, digits are just clause numbers and do not have to match.
        unversioned = frozenset(qualifiers.tolist())
        versioned = frozenset([*qualifiers.tolist(), *versions.tolist()])
        self._decisive = [
            versioned if np.isin(words, versions).any() else unversioned
            for words in self._templates
        ]
        postings = [
            (i, offset)
            for i, words in enumerate(self._templates)
            for offset in winnow(words)
        ]
        self._index = PhraseIndex(
            [
                self._templates[i][offset : offset + FINGERPRINT_WORDS]
                for i, offset in postings
            ]
        )
        self._template_of, self._offset_of = (
            np.array(postings, np.int64).reshape(-1, 2).T
        )

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the non-overlapping matches for each text, sorted by start offset."""
        words = Words.without_punctuation(texts)
        candidates = []
        for row, template_id, shifts in self._candidates(words):
            template = self._templates[template_id]
            for hit in self._occurrences(
                template_id, words.hashes, *words.bounds[row : row + 2], shifts
            ):
                candidates.append(
                    (
                        -hit.score,
                        -hit.matched / len(template),
                        template_id,
                        *hit[2:],
                        row,
                    )
                )

        is_matched = np.zeros(len(words.hashes), bool)
        matches = [[] for _ in range(len(texts))]
        for _, negated_coverage, template_id, first, last, row in sorted(candidates):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                span = dict(zip(("start", "end"), words.span(first, last)))
                matches[row].append(
                    {
                        "license": self._licenses[template_id],
                        "coverage": -negated_coverage,
                    }
                    | span
                )
        return [
            sorted(row_matches, key=lambda match: match["start"])
            for row_matches in matches
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, range]]:
        """Yield (text index, template index, band of word positions where the template could start)."""
        positions, fingerprints = self._index.find(words)
        shifts = positions - self._offset_of[fingerprints]
        hits = np.stack(
            [words.text_of(positions), self._template_of[fingerprints], shifts]
        )
        covered_until = (-1, -1, 0)
        for row, template_id, shift in sorted(set(zip(*hits.tolist()))):
            if (row, template_id, shift) > covered_until:
                # A longer template can drift further from its first fingerprint, so it needs a wider band.
                max_drift = BAND_WORDS + int(
                    (1 - self._min_coverage) * len(self._templates[template_id])
                )
                covered_until = row, template_id, shift + max_drift
                yield row, template_id, range(
                    shift - max_drift, shift + 2 * max_drift + 1
                )

    def _occurrences(
        self, template_id: int, words: np.ndarray, start: int, end: int, shifts: range
    ) -> Iterator:
        """Yield alignments in the band that meet the minimum coverage and have the template's versions and qualifiers.

        Finds the best alignment first, then repeats the search on the words before and after it.
        """
        template = self._templates[template_id]
        is_keyword = self._decisive[template_id].__contains__
        min_matched = self._min_coverage * len(template)
        template_words = template.tolist()
        keywords = list(filter(is_keyword, template_words))
        pending_ranges = [
            (max(int(start), shifts.start), min(int(end), shifts.stop + len(template)))
        ]
        while pending_ranges:
            start, end = pending_ranges.pop()
            segment = words[start:end].tolist()
            vocabulary = set(segment)
            if (
                vocabulary.issuperset(keywords)
                and sum(map(vocabulary.__contains__, template_words)) >= min_matched
            ):
                best = align(
                    template_words,
                    segment,
                    range(shifts.start - start, shifts.stop - start),
                )
                if best.matched >= max(min_matched, 1):
                    if (
                        list(filter(is_keyword, segment[best.first : best.last + 1]))
                        == keywords
                    ):
                        yield best._replace(
                            first=start + best.first, last=start + best.last
                        )
                    pending_ranges += [
                        (start, start + best.first),
                        (start + best.last + 1, end),
                    ]


def winnow(words: np.ndarray) -> list[int]:
    """Return the offsets of the minimum-hash phrase in each window. A very short template counts as one phrase."""
    hashes = hash_phrases(words, FINGERPRINT_WORDS)
    if not len(hashes):
        return [0] if len(words) else []
    windows = sliding_window_view(hashes, min(WINNOWING_WINDOW, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1)).tolist()


def align(template: Sequence[int], words: Sequence[int], shifts: range) -> Alignment:
    """Return the best banded Smith-Waterman alignment, comparing template word ``i`` with each word ``i + shift``."""
    best = empty_cell = (0, 0, 0, 0)
    prev_cells: dict[int, tuple] = {}
    for row, template_word in enumerate(template):
        cells: dict[int, tuple] = {}
        for pos in range(
            max(row + shifts.start, 0), min(row + shifts.stop, len(words))
        ):
            diagonal = prev_cells.get(pos - 1, empty_cell)
            if words[pos] == template_word:
                score, matched, first, _ = diagonal
                cells[pos] = (
                    score + _MATCH_SCORE,
                    matched + 1,
                    first if matched else pos,
                    pos,
                )
                best = cells[pos] if cells[pos][:2] > best[:2] else best
            else:
                score, *rest = max(
                    diagonal,
                    prev_cells.get(pos, empty_cell),
                    cells.get(pos - 1, empty_cell),
                )
                if score > _EDIT_COST:
                    cells[pos] = score - _EDIT_COST, *rest
        prev_cells = cells
    return Alignment(*best)
