"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The vocabulary is open: counts cover every word in the training text and are stored in sharded tables. To score a
corpus, its trigrams and the counts are co-partitioned by context and joined per shard. The number of shards scales with
the training text and the number of replicas with the corpus, so neither side of a task's join grows with the data.

Trigrams are stored as ``(middle, first, word)``, so that sorting groups rows by context and keeps contexts that back
off to the same bigrams adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import packed
from scoreloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import Batches, select_id_and_text, map_batches
from scoreloom.llm.word_ids import MAX_SHORT_IDS, WordIds, fit_word_ids, is_short
from scoreloom.operators.columns import union_all
from scoreloom.operators.summaries import summarise
from scoreloom.runtime import get_shuffle_partitions

# Target size of a join task: training words on the model side, and bytes of text on the corpus side.
TRUSTED_WORDS_PER_SHARD = 4_000_000
TEXT_BYTES_PER_COPY = 32 * 2**20

# Log probabilities are summed as fixed-point integers so that totals do not depend on summation order.
_COST_UNITS_PER_NAT = 1024
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Unigrams:
    """The unigram distribution, based on continuation counts (each word's number of distinct predecessors).

    ``predecessors`` covers only words with short ids. Other words are counted in the shards that hold them.
    ``floor`` is each word's uniform share of the discounted probability mass, and the probability of an unseen word.
    """

    predecessors: np.ndarray
    discounts: np.ndarray
    total: int
    floor: float

    def counts(self, word: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Return the continuation count for words with a short id, and ``otherwise`` for the rest."""
        return np.where(
            is_short(word), self.predecessors.take(word, mode="clip"), otherwise
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability for each continuation count."""
        return (counts - self.discounts.take(counts, mode="clip")) / max(
            self.total, 1
        ) + self.floor


@dataclass(frozen=True)
class ContextPartitioner:
    """Assigns trigram contexts to shards.

    To limit skew, a frequent middle word is salted across ``ways`` shards by the first word, and its bigrams are sent
    to all of them. A shard that receives more than its share of text, or too much for one task, has several replicas
    (``copies``) that split the documents. The last entry of ``ways`` is 1 and applies to all words with long ids.
    """

    ways: np.ndarray
    copies: np.ndarray

    def of_context(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return the shard id of each context, before replication."""
        shard = _hash_high_bits([middle])
        shard += first.astype(np.uint32) % self.ways.take(middle, mode="clip")
        shard %= np.uint32(len(self.copies))
        return shard

    def in_wave(self, wave: int, waves: int) -> ContextPartitioner:
        """Return a partitioner with one in every ``waves`` shards active. The rest have no replicas and get no rows."""
        return ContextPartitioner(
            self.ways, self.copies * (np.arange(len(self.copies)) % waves == wave)
        )

    def due(self, shard: np.ndarray, columns: packed.Columns) -> list[np.ndarray]:
        """Filter ``shard`` and ``columns`` to the rows whose shard has at least one replica."""
        active_rows = np.flatnonzero((self.copies > 0).take(shard))
        return [column.take(active_rows) for column in (shard, *columns)]

    def one_copy(self, shard: np.ndarray, salt: int) -> np.ndarray:
        """Return the id of the replica that ``salt`` selects for each shard."""
        return (lengths_to_offsets(self.copies)[:-1] + salt % self.copies.clip(1))[
            shard
        ]

    def deal_trigrams(
        self, middle: np.ndarray, first: np.ndarray, word: np.ndarray, count: np.ndarray
    ) -> dict:
        """Partition trigram counts by context."""
        return self._deal(
            self.of_context(middle, first), [middle, first, word], [count]
        )

    def deal_bigrams(
        self, middle: np.ndarray, word: np.ndarray, *counts: np.ndarray
    ) -> dict:
        """Replicate bigram counts to every shard that has a context with their middle word."""
        fanout = self.ways.take(middle, mode="clip").astype(np.int64)
        middle, word, *counts = (
            column.repeat(fanout) for column in (middle, word, *counts)
        )
        return self._deal(
            self.of_context(middle, concat_ranges(0, fanout)), [middle, word], counts
        )

    def to_all_copies(self, blocks: DataFrame) -> DataFrame:
        """Explode each block of counts into one row per replica of its shard."""
        offsets_sql = (
            f"array({', '.join(map(str, lengths_to_offsets(self.copies).tolist()))})"
        )
        return blocks.withColumn(
            "shard",
            F.expr(
                f"explode(sequence({offsets_sql}[shard], {offsets_sql}[shard + 1] - 1))"
            ),
        )

    def _deal(
        self, shard: np.ndarray, keys: packed.Columns, counts: packed.Columns
    ) -> dict:
        shard, *columns = self.due(shard, [*keys, *counts])
        return packed.pack_by_shard(shard, columns[: len(keys)], columns[len(keys) :])


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model; see :func:`fit_trigram_model`.

    ``trigrams`` holds occurrence counts and ``bigrams`` holds continuation counts; both are materialised tables of
    packed blocks. ``discounts[order - 1]`` holds the discounts for counts of 0, 1, 2 and 3+.
    """

    word_ids: WordIds
    trigrams: DataFrame
    bigrams: DataFrame
    unigrams: Unigrams
    discounts: np.ndarray

    def perplexity(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text", waves: int = 3
    ) -> DataFrame:
        """Return ``n_tokens`` (words plus the end token) and per-token ``perplexity`` for each ``doc_id``.

        Rows that share an id are scored together. The join is sized from the model and the texts, and needs about six
        bytes of shuffle space per word. Shards are joined in ``waves`` passes: each pass rereads the texts and frees
        its shuffle space for the next.
        """
        texts = select_id_and_text(docs, key, text)
        return _compute_perplexities(
            [(self, texts)], _estimate_text_bytes(texts), waves
        )

    def context_shards(self, text_bytes: float) -> ContextPartitioner:
        """Build a partitioner with enough shards and replicas to score ``text_bytes`` of text."""
        min_shards = math.ceil(self.word_ids.all_uses / TRUSTED_WORDS_PER_SHARD)
        n_shards = max(get_shuffle_partitions(self.trigrams.sparkSession), min_shards)
        word_freqs = np.pad(self.word_ids.uses, 1) / max(self.word_ids.all_uses, 1)
        unreplicated = ContextPartitioner(
            np.ceil(4 * n_shards * word_freqs).clip(1, n_shards).astype(np.uint32),
            np.ones(n_shards, np.int64),
        )

        def compute_shard_loads(batch: pa.RecordBatch) -> np.ndarray:
            blocks = (packed.unpack(block.as_py()) for block in batch[0])
            return sum(
                np.bincount(unreplicated.of_context(*context), count, n_shards)
                for *context, _, count in blocks
            )

        shard_loads = summarise(self.trigrams.select("block"), compute_shard_loads)
        skew_factors = (
            np.ones(n_shards)
            if shard_loads is None
            else (shard_loads / shard_loads.mean()).clip(1)
        )
        min_replicas = np.ceil(
            skew_factors * text_bytes / n_shards / TEXT_BYTES_PER_COPY
        )
        return ContextPartitioner(
            unreplicated.ways, np.maximum(skew_factors, min_replicas).astype(np.int64)
        )

    def costs(
        self, texts: DataFrame, partitioner: ContextPartitioner, n_blocks: int
    ) -> DataFrame:
        """Sum cost (negative log-likelihood) and tokens per ``doc_id`` over active shards, into ``n_blocks`` blocks."""
        spark = texts.sparkSession
        unigrams = self.unigrams
        discounts = self.discounts

        def partition_bigrams(
            middle: np.ndarray, word: np.ndarray, count: np.ndarray
        ) -> dict:
            word_codes = pd.factorize(word)[0]
            return partitioner.deal_bigrams(
                middle,
                word,
                count,
                unigrams.counts(word, np.bincount(word_codes)[word_codes]),
            )

        trigrams = packed.reshard_blocks(
            self.trigrams, partitioner.deal_trigrams
        ).withColumn("order", F.lit(3))
        bigrams = packed.reshard_blocks(self.bigrams, partition_bigrams).withColumn(
            "order", F.lit(2)
        )
        lookups = _build_trigram_lookups(
            texts, spark.sparkContext.broadcast(self.word_ids), partitioner
        )

        def score_shard(counts: pa.Table, shard_lookups: pa.Table) -> pa.Table:
            model_shard = _ModelShard(counts, unigrams, discounts)
            partial_sums = [np.zeros((3, 0), np.int64)]
            for block, packed_ids in zip(
                shard_lookups["block"], shard_lookups["doc_ids"]
            ):
                middle, first, word, doc_index = packed.unpack(block.as_py())
                likelihood = model_shard.factors(middle, first, word)
                cost = np.bincount(
                    doc_index, np.rint(-_COST_UNITS_PER_NAT * np.log(likelihood))
                ).astype(np.int64)
                partial_sums.append(
                    np.stack(
                        [
                            *packed.unpack(packed_ids.as_py()),
                            cost,
                            np.bincount(doc_index),
                        ]
                    )
                )
            doc_ids, *totals = np.concatenate(partial_sums, axis=1)
            keys, totals = packed.sum_by_key([doc_ids], totals)
            return pa.table(
                packed.pack_by_shard(_hash_shard(keys, n_blocks), keys, totals),
                counts.select([0, 1]).schema,
            )

        cogrouped = (
            partitioner.to_all_copies(trigrams.union(bigrams))
            .groupBy("shard")
            .cogroup(lookups.groupBy("shard"))
        )
        return packed.sum_shards(
            cogrouped.applyInArrow(score_shard, packed.BLOCK_SCHEMA), n_keys=1
        )


def fit_trigram_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shard_words: int = 500_000,
    short_ids: int = MAX_SHORT_IDS,
) -> TrigramModel:
    """Fit a trigram model on all texts, using one shard per ``shard_words`` words.

    Text is split on whitespace, with ASCII letters lowercased. There is no minimum word frequency; ``short_ids``
    affects how the work is partitioned, but not the probabilities. All out-of-vocabulary words are scored as a single
    unknown token. With no training text, a word and the end token are equally likely.
    """
    texts = select_id_and_text(docs, key, text)
    word_ids = fit_word_ids(texts, short_ids)
    broadcast_word_ids = docs.sparkSession.sparkContext.broadcast(word_ids)
    n_shards = max(1, math.ceil(word_ids.all_uses / shard_words))

    def count_trigrams(batches: Batches) -> Iterator[dict]:
        for _, (*keys, doc_index) in broadcast_word_ids.value.trigrams(batches):
            keys, counts = packed.sum_by_key(keys, [np.ones_like(doc_index)])
            yield packed.pack_by_shard(_hash_shard(keys, n_shards), keys, counts)

    def count_continuations(
        middle: np.ndarray, _first: np.ndarray, word: np.ndarray, count: np.ndarray
    ) -> dict:
        (middle, word), counts = packed.sum_by_key(
            [middle, word], [np.ones_like(count)]
        )
        # Co-locate bigrams that end in the same rare word, so its continuation count can be computed from one block.
        return packed.pack_by_shard(
            _hash_shard([middle * is_short(word), word], n_shards),
            [middle, word],
            counts,
        )

    trigrams = stored(
        packed.sum_shards(
            map_batches(texts, count_trigrams, packed.BLOCK_SCHEMA), n_keys=3
        )
    )
    bigrams = stored(
        packed.sum_shards(
            packed.reshard_blocks(trigrams, count_continuations), n_keys=2
        )
    )

    *_, trigram_hist = _compute_ngram_stats(trigrams, len(word_ids.uses) + 1)
    predecessors, long_id_hist, bigram_hist = _compute_ngram_stats(
        bigrams, len(word_ids.uses) + 1
    )
    unigram_hist = _count_of_counts(predecessors) + long_id_hist
    total = int(bigram_hist.sum())
    discounts = np.array(
        [
            estimate_discounts(hist[:4])
            for hist in (unigram_hist, bigram_hist, trigram_hist)
        ]
    )
    discounted_mass = (
        unigram_hist @ discounts[0].take(np.arange(1, 6), mode="clip") / total
        if total
        else 1
    )
    unigrams = Unigrams(
        predecessors,
        discounts[0],
        total,
        discounted_mass / (max(unigram_hist.sum(), 1) + 1),
    )
    return TrigramModel(word_ids, trigrams, bigrams, unigrams, discounts)


@dataclass(frozen=True)
class CrossFittedModel:
    """One model per fold, trained on the trusted text in all other folds; see :func:`cross_fit_trigram_model`."""

    models: Sequence[TrigramModel]

    def perplexity(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text", waves: int = 2
    ) -> DataFrame:
        """Compute out-of-fold perplexity as in :meth:`TrigramModel.perplexity`, with ``waves`` passes per fold."""
        texts = select_id_and_text(docs, key, text)
        fold = text_fold(len(self.models))
        splits = [
            (model, texts.where(fold == fold_id))
            for fold_id, model in enumerate(self.models)
        ]
        return _compute_perplexities(splits, _estimate_text_bytes(texts), waves)


def cross_fit_trigram_model(
    docs: DataFrame,
    folds: int = 2,
    key: str = "doc_id",
    text: str = "text",
    **fit_kwargs,
) -> CrossFittedModel:
    """Fit one model per fold, to score a corpus that contains the training documents without data leakage.

    A model's perplexity on its training text is hundreds of times lower than on equally good unseen text. To keep
    perplexities comparable, all texts, trusted or not, are split into ``folds`` and scored with counts from the other
    folds. More folds give each model more training data, but every trusted text is counted ``folds - 1`` times.
    ``fit_kwargs`` are passed to :func:`fit_trigram_model`.
    """
    if folds < 2:
        raise ValueError("Cross-fitting needs at least two folds.")
    texts = select_id_and_text(docs, key, text)
    training_sets = (
        texts.where(text_fold(folds) != fold_id) for fold_id in range(folds)
    )
    return CrossFittedModel(
        [
            fit_trigram_model(training_set, **fit_kwargs)
            for training_set in training_sets
        ]
    )


def text_fold(folds: int) -> Column:
    """Assign each row to a fold by hashing only its ``text``, so exact duplicates cannot leak across folds."""
    return F.pmod(F.xxhash64("text"), F.lit(folds))


def estimate_discounts(hist: np.ndarray) -> tuple[float, ...]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4.

    Falls back to discounts of 0, 0.5, 1 and 1.5 when there is too little data for a valid estimate.
    """
    if hist.all():
        scale = hist[0] / (hist[0] + 2 * hist[1])
        discounts = [
            count - (count + 1) * scale * hist[count] / hist[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return 0.0, *discounts
    return _FALLBACK_DISCOUNTS


class _KeyIndex:
    """Maps each distinct key to an integer code; ``of_row`` holds the code of each input row."""

    def __init__(self, keys: packed.Columns, expect_distinct: bool = False):
        hashes = pd.Index(_hash_keys(keys))
        if expect_distinct and hashes.is_unique:
            self.of_row = np.arange(len(hashes))
            self._distinct = hashes
        else:
            self.of_row, self._distinct = hashes.factorize()

    def find(self, keys: packed.Columns) -> np.ndarray:
        """Return the code of each key, or -1 if it is not in the index."""
        return self._distinct.get_indexer(_hash_keys(keys))

    def column(self, row_values: np.ndarray, absent: float) -> np.ndarray:
        """Reindex row values by key code, with ``absent`` at index -1. Rows with equal keys must have equal values."""
        values = np.full(len(self._distinct) + 1, absent, row_values.dtype)
        values[self.of_row] = row_values
        return values


class _NgramCounts:
    """Counts for one n-gram order in a shard. The shard holds every n-gram for each of its contexts."""

    def __init__(self, keys: packed.Columns, count: np.ndarray, discounts: np.ndarray):
        self.grams = _KeyIndex(keys, expect_distinct=True)
        self.contexts = _KeyIndex(keys[:-1])
        context_codes = self.contexts.of_row
        discount = discounts.take(count, mode="clip")
        total = np.bincount(context_codes, count)[context_codes]
        self._kept = self.grams.column((count - discount) / total, 0)
        self._left_over = self.contexts.column(
            np.bincount(context_codes, discount)[context_codes] / total, 1
        )

    def smooth(
        self,
        ngram_codes: np.ndarray,
        contexts: packed.Columns,
        lower_order_prob: np.ndarray,
    ) -> np.ndarray:
        """Return each n-gram's discounted probability plus its context's backoff weight times ``lower_order_prob``."""
        return (
            self._kept.take(ngram_codes)
            + self._left_over.take(self.contexts.find(contexts)) * lower_order_prob
        )


class _ModelShard:
    """The part of the model needed to score the contexts in one shard."""

    def __init__(self, counts: pa.Table, unigrams: Unigrams, discounts: np.ndarray):
        def unpack_ngrams(order: int) -> packed.Columns:
            blocks = counts["block"].filter(
                pa.array(counts["order"].to_numpy() == order)
            )
            return packed.unpack_all(blocks) or np.zeros((4, 0), np.int64)

        *keys, count, word_count = unpack_ngrams(2)
        self._unigrams = unigrams
        self._bigrams = _NgramCounts(keys, count, discounts[1])
        self._word_counts = self._bigrams.grams.column(word_count, 0)
        *keys, count = unpack_ngrams(3)
        self._trigrams = _NgramCounts(keys, count, discounts[2])
        # All contexts of a rare middle word are in one shard, so counting them gives its continuation count.
        self._middles = _KeyIndex([self._trigrams.contexts.column(keys[0], 0)[:-1]])
        self._middle_counts = np.append(np.bincount(self._middles.of_row), 0)

    def factors(
        self, middle: np.ndarray, first: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return one factor per trigram, such that the product over a text is that text's probability.

        A word's unigram probability is available in this shard only if its bigram was seen. Otherwise it just scales
        the result. It is therefore always divided out, then multiplied back in by the next trigram, where it is the
        middle word. The end token is compensated for by the start token, which has the same id.
        """
        bigram_codes = self._bigrams.grams.find([middle, word])
        trigram_codes = self._trigrams.grams.find([middle, first, word])
        unigram_prob = self._unigrams.probability(self._word_counts.take(bigram_codes))
        trigram_prob = self._trigrams.smooth(
            trigram_codes,
            [middle, first],
            self._bigrams.smooth(bigram_codes, [middle], unigram_prob),
        )
        middle_count = self._unigrams.counts(
            middle, self._middle_counts[self._middles.find([middle])]
        )
        return trigram_prob / unigram_prob * self._unigrams.probability(middle_count)


def _hash_keys(keys: packed.Columns) -> np.ndarray:
    hashes = keys[0].view(np.uint64) * GOLDEN_GAMMA
    for column in keys[1:]:
        hashes += column.view(np.uint64)
        hashes *= GOLDEN_GAMMA
    return hashes


def _hash_high_bits(keys: packed.Columns) -> np.ndarray:
    """Return the highest 31 bits of each hash, which depend on all bits of the keys."""
    return _hash_keys(keys).view("<u4")[1::2] >> 1


def _hash_shard(keys: packed.Columns, n_shards: int) -> np.ndarray:
    return _hash_high_bits(keys) % np.uint32(n_shards)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts, with bins for 1, 2, 3, 4 and 5+."""
    return np.bincount(counts.clip(0, 5), minlength=6)[1:]


def _compute_ngram_stats(table: DataFrame, short_ids: int) -> list[np.ndarray]:
    """Return the number of n-grams ending in each short id, that number's histogram for long ids, and the count-of-counts."""

    def compute_block_stats(word: np.ndarray, count: np.ndarray) -> np.ndarray:
        short_id_words = word[is_short(word)]
        long_id_counts = np.unique_counts(word[~is_short(word)]).counts
        return np.concatenate(
            [
                np.bincount(short_id_words, minlength=short_ids),
                _count_of_counts(long_id_counts),
                _count_of_counts(count),
            ]
        )

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            compute_block_stats(*packed.unpack(block.as_py())[-2:])
            for block in batch[0]
        )

    totals = summarise(table.select("block"), compute_batch_stats)
    return np.split(
        np.zeros(short_ids + 10, np.int64) if totals is None else totals,
        [short_ids, short_ids + 5],
    )


def _build_trigram_lookups(
    texts: DataFrame, word_ids: Broadcast, partitioner: ContextPartitioner
) -> DataFrame:
    """Partition the trigrams of all texts by shard, tagging each with an index into its block's ``doc_ids``."""

    def build_lookup_blocks(batches: Batches) -> Iterator[dict]:
        for doc_ids, columns in word_ids.value.trigrams(batches):
            salt = int(_hash_shard([doc_ids[:1]], 2**31)[0])
            base_shard, *columns = partitioner.due(
                partitioner.of_context(*columns[:2]), columns
            )
            sort_order = np.argsort(packed.sort_key(columns[:3]), kind="stable")
            rows = []
            for shard, (*trigram, doc_index) in packed.split_by_shard(
                partitioner.one_copy(base_shard, salt), columns, sort_order
            ):
                is_present = np.bincount(doc_index, minlength=len(doc_ids)) > 0
                block_doc_index = (is_present.cumsum() - 1).astype(np.uint16)[doc_index]
                rows.append(
                    (
                        shard,
                        packed.pack([*trigram, block_doc_index]),
                        packed.pack([doc_ids[is_present]]),
                    )
                )
            if rows:
                yield dict(zip(("shard", "block", "doc_ids"), zip(*rows)))

    return map_batches(
        texts, build_lookup_blocks, f"{packed.BLOCK_SCHEMA}, doc_ids binary"
    )


def _estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate corpus size, adding overhead for each id and end token so that many empty documents still get distributed."""
    return (
        texts.agg(F.sum(F.octet_length("text") + F.lit(16).cast("bigint"))).first()[0]
        or 0
    )


def _compute_perplexities(
    splits: Sequence[tuple[TrigramModel, DataFrame]], text_bytes: int, waves: int
) -> DataFrame:
    """Score roughly equal splits of a corpus totalling ``text_bytes``, each with its own model."""

    def totals_to_perplexities(batches: Batches) -> Iterator[dict]:
        for doc_ids, cost, n_tokens in (
            packed.unpack(block.as_py())
            for batch in batches
            for block in batch["block"]
        ):
            yield {
                "doc_id": doc_ids,
                "n_tokens": n_tokens,
                "perplexity": np.exp(cost / n_tokens / _COST_UNITS_PER_NAT),
            }

    n_blocks = max(
        get_shuffle_partitions(splits[0][1].sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_COPY),
    )
    costs = []
    for model, texts in splits:
        partitioner = model.context_shards(text_bytes / len(splits))
        costs += [
            stored(model.costs(texts, partitioner.in_wave(wave, waves), n_blocks))
            for wave in range(waves)
        ]
    totals = packed.sum_shards(union_all(costs), n_keys=1)
    return stored(
        map_batches(
            totals,
            totals_to_perplexities,
            "doc_id bigint, n_tokens bigint, perplexity double",
        )
    )
