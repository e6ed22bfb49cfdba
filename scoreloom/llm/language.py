"""Nearest-centroid language identification, with several centroids per language.

Each text is encoded as a unit TF-IDF vector of hashed byte n-grams. Each language is clustered with spherical k-means,
so that its scripts and registers get separate centroids. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if that similarity is far below what is expected for texts of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import array_literal
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import (
    iter_chunks,
    select_id_and_text,
    map_texts,
    sample_per_label,
    limit_sample_bytes,
)
from scoreloom.llm.words import SPACE, normalize_texts
from scoreloom.operators.summaries import summarise

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 14
MAX_LANGUAGES = 256

_CHUNK_ROWS = 64
_KMEANS_STEPS = 10
_SIZE_CLASSES = FEATURE_BITS + 2
_NEAREST_CENTROID_SCHEMA = "doc_id bigint, label string, language int, size_class int, lang_pred string, score double"


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting a language identifier.

    Only the centroids are fitted on a sample: up to ``sample_per_language`` whole texts, capped at ``sample_bytes``,
    in one task per language. A text is rejected if its cosine similarity is below the expected value for its language
    and size by at least the fraction ``tolerance``.
    """

    centroids_per_language: int = 4
    sample_per_language: int = 1000
    tolerance: float = 2 / 3
    sample_bytes: int = 64 * 2**20


@dataclass(frozen=True)
class Centroids:
    """Unit centroid ``vectors`` for all languages, the ``language`` index of each, and the IDF feature weights."""

    languages: list[str]
    idf: np.ndarray
    vectors: np.ndarray
    language: np.ndarray

    def nearest(self, texts: DataFrame) -> DataFrame:
        """Return the nearest language, cosine similarity and size class for each ``doc_id, text, label`` row.

        The size class is the bit length of the text's distinct feature count. Similarity increases with that count.
        """
        broadcast_centroids = texts.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            texts,
            lambda chunk: broadcast_centroids.value._classify(chunk),
            _NEAREST_CENTROID_SCHEMA,
            _CHUNK_ROWS,
        )

    def _classify(self, chunk: pa.RecordBatch) -> dict:
        counts = _count_ngrams(chunk["text"])
        language = np.full(len(chunk), -1)
        score = np.zeros(len(chunk))
        if self.languages:
            has_letter = _has_letter(chunk["text"])
            similarities = (_tfidf_unit_vectors(counts, self.idf) @ self.vectors.T)[
                has_letter
            ]
            language[has_letter], score[has_letter] = self.language[
                similarities.argmax(axis=1)
            ], similarities.max(axis=1).clip(0, 1)
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "language": language,
            "size_class": np.frexp([np.count_nonzero(row) for row in counts > 0])[1],
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[language],
            "score": score,
        }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Centroids and thresholds (``limits``) by ``[language, size class]``. Scores at or below the threshold are rejected."""

    centroids: Centroids
    limits: np.ndarray

    @classmethod
    def calibrated(
        cls, centroids: Centroids, scored: DataFrame, tolerance: float
    ) -> LanguageIdentifier:
        """Calibrate rejection thresholds from the mean scores of all labelled rows of :meth:`Centroids.nearest`."""
        labelled = scored.where("language >= 0 AND label IS NOT NULL")
        means = (
            labelled.groupBy("language", "size_class")
            .agg(F.avg("score").alias("mean"))
            .toPandas()
        )
        expected_scores = np.zeros((max(len(centroids.languages), 1), _SIZE_CLASSES))
        for language, group in means.sort_values("size_class").groupby("language"):
            expected_scores[language] = np.interp(
                np.arange(_SIZE_CLASSES), [0, *group["size_class"]], [0, *group["mean"]]
            )
        # A few short texts may match a centroid by chance, so cap each threshold at those of larger size classes.
        return cls(
            centroids,
            (1 - tolerance)
            * np.minimum.accumulate(expected_scores[:, ::-1], axis=1)[:, ::-1],
        )

    def predict(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

        Rejected texts still report their nearest language; ties go to the first in sorted order. If a text has no
        letters, or the model has no languages, the result is ``und`` with score 0 and is rejected. Duplicate rows are
        preserved. Runs in a single pass without a shuffle.
        """
        return self.decide(
            self.centroids.nearest(
                select_id_and_text(docs, key, text, label=F.lit(None).cast("string"))
            )
        )

    def decide(self, scored: DataFrame) -> DataFrame:
        """Apply the rejection thresholds to the output of :meth:`Centroids.nearest` to produce predictions."""
        threshold_sql = f"get({array_literal(self.limits.ravel())}, language * {_SIZE_CLASSES} + size_class)"
        return scored.selectExpr(
            "doc_id",
            "lang_pred",
            "score",
            f"(score > {threshold_sql}) IS NOT TRUE AS rejected",
        )


def fit_language_identifier(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageIdentifier:
    """Fit a language identifier on rows with a non-null ``label``. Texts without letters are not clustered.

    Document frequencies and expected similarities are computed from all labelled rows. More than ``MAX_LANGUAGES``
    distinct labels raises an error, which bounds the size of the broadcast model.
    """
    labelled = select_id_and_text(
        docs, key, text, label=F.col(label).cast("string")
    ).where("label IS NOT NULL")
    centroids = _fit_centroids(labelled, settings)
    return LanguageIdentifier.calibrated(
        centroids, centroids.nearest(labelled), settings.tolerance
    )


def identify_languages(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Fit and predict on ``docs``, using one pass fewer than :func:`fit_language_identifier` followed by ``predict``."""
    texts = select_id_and_text(docs, key, text, label=F.col(label).cast("string"))
    centroids = _fit_centroids(texts.where("label IS NOT NULL"), settings)
    scored = stored(centroids.nearest(texts))
    return LanguageIdentifier.calibrated(centroids, scored, settings.tolerance).decide(
        scored
    )


def _fit_centroids(labelled: DataFrame, settings: LanguageSettings) -> Centroids:
    idf = _inverse_document_frequencies(labelled)

    def cluster_language(sample: pa.Table) -> pa.Table:
        valid_rows = sample.filter(_has_letter(sample["text"])).sort_by("draw")
        vectors = np.empty((len(valid_rows), len(idf)), np.float32)
        offset = 0
        for chunk in iter_chunks(valid_rows.to_batches(), max_rows=_CHUNK_ROWS):
            vectors[offset : offset + len(chunk)] = _tfidf_unit_vectors(
                _count_ngrams(chunk["text"]), idf
            )
            offset += len(chunk)
        centroids = [
            centroid.tobytes()
            for centroid in spherical_kmeans(vectors, settings.centroids_per_language)
        ]
        return pa.table(
            {
                "label": sample["label"][: len(centroids)],
                "centroid": pa.array(centroids, pa.binary()),
            }
        )

    sample = sample_per_label(
        labelled, labelled, settings.sample_per_language
    ).distinct()
    sample = limit_sample_bytes(sample, settings.sample_bytes)
    rows = sorted(
        sample.groupBy("label")
        .applyInArrow(cluster_language, "label string, centroid binary")
        .collect()
    )
    languages = sorted({row.label for row in rows})
    vectors = np.array([np.frombuffer(row.centroid, np.float32) for row in rows])
    return Centroids(
        languages, idf, vectors, np.array([languages.index(row.label) for row in rows])
    )


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Cluster randomly ordered unit vectors into at most ``k`` unit centroids, initialised from the first ``k``."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_STEPS if len(vectors) else 0):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    return centroids


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute IDF with languages weighted equally, so the most frequent one is not underweighted in mixed-language text."""

    def merge_counts(left: dict, right: dict) -> dict[str, np.ndarray]:
        if len(left.keys() | right.keys()) > MAX_LANGUAGES:
            raise ValueError(f"Found more than {MAX_LANGUAGES} languages.")
        return left | {
            label: left.get(label, 0) + counts for label, counts in right.items()
        }

    def count_chunk(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return each language's document frequency per feature, with its total document count appended."""
        has_feature = _count_ngrams(chunk["text"]) > 0
        labels = chunk["label"].to_numpy(zero_copy_only=False)
        rows_by_label = {label: has_feature[labels == label] for label in set(labels)}
        return {
            label: np.append(rows.sum(axis=0, dtype=np.int32), len(rows))
            for label, rows in rows_by_label.items()
        }

    def count_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return reduce(
            merge_counts,
            map(
                count_chunk,
                iter_chunks(
                    [batch.rename_columns(["text", "label"])], max_rows=_CHUNK_ROWS
                ),
            ),
        )

    totals = summarise(labelled.select("text", "label"), count_batch, merge_counts) or {
        "": np.zeros(2**FEATURE_BITS + 1)
    }
    relative_freqs = [
        (1 + counts[:-1]) / (1 + counts[-1]) for _, counts in sorted(totals.items())
    ]
    return (1 - np.log(np.mean(relative_freqs, axis=0))).astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed byte n-grams per text, after lowercasing and collapsing digits and separators to a single space."""
    data, text_starts, _ = normalize_texts(texts)
    data[(data >= ord("0")) & (data <= ord("9"))] = SPACE
    is_repeated_space = np.append(False, (data[1:] == SPACE) & (data[:-1] == SPACE))
    leading_spaces = (
        text_starts
        - 1
        - np.searchsorted(np.flatnonzero(is_repeated_space), text_starts)
    )
    data = np.pad(data[~is_repeated_space], (0, 4))
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    features = [(windows << 8 * (4 - n) | (4 - n)) for n in NGRAM_SIZES]
    features = [
        (values ^ values >> 15) * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
        for values in features
    ]

    counts = np.empty((len(texts), 2**FEATURE_BITS), np.float32)
    for row, start, end in zip(
        counts, leading_spaces.tolist(), leading_spaces[1:].tolist()
    ):
        text_features = [
            values[start : max(start, end + 2 - n)]
            for n, values in zip(NGRAM_SIZES, features)
        ]
        row[:] = np.bincount(np.concatenate(text_features), minlength=len(row))
    return counts


def _tfidf_unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors. Square-root term frequency stops a heavily repeated word from dominating."""
    weights = np.sqrt(counts) * idf
    weights /= np.sqrt(np.einsum("ij,ij->i", weights, weights)).clip(1e-12)[:, None]
    return weights
