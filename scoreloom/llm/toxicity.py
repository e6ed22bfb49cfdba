"""Toxicity scoring with a bidirectional recurrent network over sliding windows of each document.

Inputs combine word-level and character-level embeddings, so unseen variants of a known insult are still recognized.
Attention pools each window into one logit, and a document's score is the maximum over its windows. Labels exist only
at document level, so training uses multiple-instance learning: windows are pooled with a smooth maximum that sharpens
over the epochs. Gradients initially reach every window, and eventually only the highest-scoring one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import recurrent
from scoreloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from scoreloom.llm.texts import (
    select_id_and_text,
    map_texts,
    sample_per_label,
    limit_sample_bytes,
)
from scoreloom.llm.word_vectors import (
    EMBEDDING_SIZE,
    DualAveraging,
    Embeddings,
    SubwordFeatures,
)
from scoreloom.llm.words import Words

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
HIDDEN_UNITS = 12

_PADDING = -1
_WINDOWS_PER_BATCH = 1024
_BATCHES_PER_EPOCH = 40
_NETWORK_LEARNING_RATE = 0.02
_CLASS_WEIGHTS = (0.75, 0.25)
_FINAL_SHARPNESS = 32.0
# Skip backpropagation for windows whose gradient magnitude is below this fraction of the batch maximum.
_MIN_GRADIENT = 1e-3
# Assumed fraction of non-toxic texts mislabelled as toxic. Keeps the model from memorizing those examples.
_LABEL_NOISE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A network fitted by :func:`fit_toxicity_model`. Without weights, it falls back to the score ``constant``."""

    embeddings: Embeddings | None = None
    weights: recurrent.Weights | None = None
    constant: float = 0.0

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each row, returning ``doc_id``, ``score``, ``predicted`` and ``n_windows``.

        ``score`` is the maximum window score (0 to 1), and ``predicted`` is 1 when it is at least 0.5. A text without
        words has no windows and scores 0. Duplicate rows are preserved. Runs in one pass without a shuffle; the size
        of the broadcast model is bounded by its training sample.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id bigint, score double, n_windows bigint"
        scored = map_texts(
            select_id_and_text(docs, id_col, text_col),
            lambda chunk: model_bc.value._score(chunk),
            schema,
        )
        return scored.selectExpr(
            "doc_id", "score", "int(score >= 0.5) AS predicted", "n_windows"
        )

    def _score(self, chunk: pa.RecordBatch) -> dict:
        words = Words.without_punctuation(chunk["text"])
        features, codes = SubwordFeatures.of_distinct(words)
        windows, counts = build_sliding_windows(codes, words.bounds)
        scores = np.where(counts > 0, self.constant, 0.0)
        if self.weights and len(windows):
            logits = _compute_logits(
                self.weights,
                self.embeddings.vectors(self.embeddings.number(features)),
                windows,
            )
            max_logits = np.maximum.reduceat(
                logits, lengths_to_offsets(counts[counts > 0])[:-1]
            )
            scores[counts > 0] = recurrent.sigmoid(max_logits.astype(np.float64))
        return {"doc_id": chunk["doc_id"], "score": scores, "n_windows": counts}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_documents: int = 1000,
    sample_bytes: int = 3 * 2**20,
    epochs: int = 6,
    warm_start: bool = True,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on documents whose ``label_col`` in ``labels`` is 0 or 1; other labels and unlabelled rows are ignored.

    The network is fitted in one process on a sample of whole texts, capped per class at ``sample_documents`` documents
    and ``sample_bytes`` bytes. Duplicate texts count once. The sample and its order in each epoch depend only on the
    ids and ``seed``. If only one class contains words, every text with words gets that class as its score. If neither
    does, every text scores 0.

    With randomly initialized embeddings, the network needs a few hundred toxic examples. ``warm_start`` initializes
    them from per-class word counts, which reduces that to a few dozen.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    targets = labels.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(label_col).try_cast("double").alias("label"),
    )
    sampled = sample_per_label(
        texts,
        targets.filter("label IN (0, 1)").join(texts, "doc_id", "left_semi"),
        sample_documents,
    )
    table = limit_sample_bytes(
        sampled.groupBy("label", "text").agg(F.min("draw").alias("draw")), sample_bytes
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("label", "draw", "text")])
    rng = np.random.default_rng(seed)
    return train(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        epochs,
        warm_start,
        rng,
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int,
    warm_start: bool,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Fit the network and its embeddings to texts labelled 0 or 1 by mini-batch gradient descent on the log loss."""
    words = Words.without_punctuation(texts)
    features, codes = SubwordFeatures.of_distinct(words)
    windows, counts = build_sliding_windows(codes, words.bounds)
    class_indices = [
        np.flatnonzero((labels == label) & (counts > 0)) for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        return ToxicityModel(constant=float(len(class_indices[1]) > 0))

    doc_freqs = np.zeros((2, len(features.whole)))
    for label, start, end in zip(labels.astype(int), words.bounds, words.bounds[1:]):
        doc_freqs[label, codes[start:end]] += 1
    embeddings = Embeddings.initial(features, doc_freqs, warm_start, rng)
    features = embeddings.number(features)
    offsets = lengths_to_offsets(counts)
    weights = recurrent.init_weights(2 * EMBEDDING_SIZE, HIDDEN_UNITS, rng)
    network_optimizer = recurrent.Adam(weights)
    embedding_optimizer = DualAveraging(embeddings.table)

    for epochs_done, by_class in _stratified_batches(class_indices, epochs, rng):
        batch = np.concatenate(by_class)
        class_sizes = list(map(len, by_class))
        vocab, batch_windows = _compact_vocabulary(
            features, windows[concat_ranges(offsets[batch], counts[batch])]
        )
        vectors = embeddings.vectors(vocab)
        sharpness = _FINAL_SHARPNESS ** (epochs_done / epochs)
        pooled, softmax = _smooth_max_pool(
            _compute_logits(weights, vectors, batch_windows), counts[batch], sharpness
        )
        scores = recurrent.sigmoid(pooled)
        soft_labels = labels[batch] * scores / (scores + _LABEL_NOISE * (1 - scores))
        d_pooled = (scores - soft_labels) * np.divide(
            _CLASS_WEIGHTS, class_sizes
        ).repeat(class_sizes)
        grads, d_vectors = _compute_gradients(
            weights, vectors, batch_windows, d_pooled.repeat(counts[batch]) * softmax
        )
        network_optimizer.step(
            grads, _NETWORK_LEARNING_RATE * (1 - 0.9 * epochs_done / epochs)
        )
        embedding_optimizer.step(embeddings.gradient(vocab, d_vectors), epochs_done)
    return ToxicityModel(embeddings, weights)


def _stratified_batches(
    class_indices: list[np.ndarray], epochs: int, rng: np.random.Generator
) -> Iterator[tuple[float, tuple]]:
    """Yield the fractional epoch count at the end of each batch, with the batch's text indices by class.

    Very small classes are oversampled so that they appear in every batch.
    """
    for epoch in range(epochs):
        shuffled = (
            np.resize(rng.permutation(idx), max(len(idx), _BATCHES_PER_EPOCH))
            for idx in class_indices
        )
        for step, by_class in enumerate(
            zip(*(np.array_split(idx, _BATCHES_PER_EPOCH) for idx in shuffled)), 1
        ):
            yield epoch + step / _BATCHES_PER_EPOCH, by_class


def _compute_gradients(
    weights: recurrent.Weights,
    vectors: np.ndarray,
    windows: np.ndarray,
    d_logits: np.ndarray,
) -> tuple[recurrent.Weights, np.ndarray]:
    """Backpropagate the window logit gradients ``d_logits`` to the network weights and word vectors."""
    active = np.flatnonzero(np.abs(d_logits) >= _MIN_GRADIENT * np.abs(d_logits).max())
    grads, d_vectors = dict.fromkeys(weights, 0), np.zeros(vectors.shape)
    for batch in np.split(
        active, range(_WINDOWS_PER_BATCH, len(active), _WINDOWS_PER_BATCH)
    ):
        _, backward = recurrent.logits_and_backward(
            weights, *_build_inputs(vectors, windows[batch])
        )
        d_weights, d_inputs = backward(d_logits[batch].astype(np.float32))
        grads = {name: total + d_weights[name] for name, total in grads.items()}
        for total, d_input in zip(d_vectors, d_inputs.transpose(1, 0, 2)):
            total += np.bincount(
                windows[batch].T.ravel() + 1, d_input.ravel(), len(total) + 1
            )[1:]
    return grads, d_vectors


def _smooth_max_pool(
    logits: np.ndarray, counts: np.ndarray, sharpness: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-mean-exp of each text's window logits (between their mean and max) and its gradient per logit."""
    starts = lengths_to_offsets(counts)[:-1]
    max_logits = np.maximum.reduceat(logits, starts)
    terms = np.exp(
        np.maximum(
            sharpness * (logits - max_logits.repeat(counts)), recurrent.MIN_EXPONENT
        )
    )
    totals = np.add.reduceat(terms, starts)
    return max_logits + np.log(totals / counts) / sharpness, terms / totals.repeat(
        counts
    )


def build_sliding_windows(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows covering each text, the last one padded, and the window count per text."""
    lengths = np.diff(offsets)
    counts = (lengths > 0) + (
        np.maximum(lengths - WINDOW_WORDS, 0) + WINDOW_STRIDE - 1
    ) // WINDOW_STRIDE
    text_idx = segment_ids(counts)
    positions = (offsets[text_idx] + WINDOW_STRIDE * concat_ranges(0, counts))[
        :, None
    ] + np.arange(WINDOW_WORDS)
    return (
        np.where(
            positions < offsets[text_idx + 1, None],
            codes.take(positions, mode="clip"),
            _PADDING,
        ),
        counts,
    )


def _compact_vocabulary(
    features: SubwordFeatures, windows: np.ndarray
) -> tuple[SubwordFeatures, np.ndarray]:
    """Restrict the vocabulary to the words in ``windows`` and reindex the windows to match."""
    is_word = windows != _PADDING
    reindexed = windows.copy()
    used_codes, reindexed[is_word] = np.unique(windows[is_word], return_inverse=True)
    return features.take(used_codes), reindexed


def _build_inputs(
    vectors: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word = windows.T != _PADDING
    return (vectors.take(windows.T, axis=1) * is_word).transpose(1, 0, 2), is_word


def _compute_logits(
    weights: recurrent.Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    return np.concatenate(
        [
            recurrent.window_logits(weights, *_build_inputs(vectors, batch))
            for batch in batches
        ]
    )
