import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from scoreloom.llm import kneser_ney
from scoreloom.llm.kneser_ney import (
    cross_fit_trigram_model,
    estimate_discounts,
    fit_trigram_model,
    text_fold,
)
from scoreloom.llm.quality import classify_quality
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    with_ids,
    generate_text,
    table,
    with_edge_case_rows,
)

# The reference corpus is skewed: one n-gram context accounts for a third of it.
REFERENCE_CORPUS = [
    *(generate_text(seed, 150, ("aa", "bb")[seed % 2]) for seed in range(30)),
    "la " * 2200,
    "",
    "One",
]


def reference_perplexity(corpus: list[str]):
    """Build a perplexity function using the textbook Kneser-Ney recursion over in-memory counts."""
    vocabulary = {word for text in corpus for word in text.encode().lower().split()}

    def extract_trigrams(text):
        tokens = [
            "|",
            "|",
            *(
                word if word in vocabulary else "?"
                for word in text.encode().lower().split()
            ),
            "|",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    counts, counts_by_context, discounts = (
        Counter(ngram for text in corpus for ngram in extract_trigrams(text)),
        defaultdict(dict),
        {},
    )
    for order in (3, 2, 1):
        discounts[order] = estimate_discounts(
            np.array([list(counts.values()).count(n) for n in (1, 2, 3, 4)])
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        word_counts = counts_by_context.get(ngram[:-1])
        discount = discounts[len(ngram)]
        if not word_counts:
            return probability(ngram[1:])
        count = word_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in word_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(word_counts.values())

    assert sum(
        probability((b"la", b"la", word)) for word in (*vocabulary, "|", "?")
    ) == pytest.approx(1)

    def perplexity(text):
        return math.exp(
            -np.log([probability(ngram) for ngram in extract_trigrams(text)]).mean()
        )

    return perplexity


@pytest.fixture(scope="module")
def model(spark):
    return fit_trigram_model(table(spark, with_ids(REFERENCE_CORPUS)), shard_words=1500)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        (0, 0.5, 1.4, 2)
    )
    assert estimate_discounts(np.array([3, 0, 0, 0])) == (0, 0.5, 1, 1.5)


@pytest.mark.usefixtures("many_tasks")
def test_perplexities_match_reference_and_thresholds_are_per_language(spark, model):
    texts = [
        *(generate_text(100 + n, 80, ("aa", "bb")[n % 2]) for n in range(20)),
        REFERENCE_CORPUS[0],
        "la " * 300,
        generate_text(7, 6000),
    ]
    rows = with_edge_case_rows(texts)
    languages = [None if doc_id < 0 else ("aa", "bb")[doc_id % 2] for doc_id, _ in rows]
    actual = classify_quality(
        table(spark, rows, lang=languages), model, quantile=0.75
    ).toPandas()
    assert sorted(actual.doc_id) == sorted(doc_id for doc_id, _ in rows)

    perplexity = reference_perplexity(REFERENCE_CORPUS)
    expected = [
        np.nan if text in BLANK_TEXTS else perplexity(text)
        for text in map(dict(rows).get, actual.doc_id)
    ]
    np.testing.assert_allclose(actual.perplexity, expected, rtol=1e-3)
    by_language = actual.perplexity.groupby(actual.lang.fillna(""))
    np.testing.assert_allclose(
        actual.threshold, by_language.transform("quantile", 0.75)
    )
    assert actual.kept.tolist() == (actual.perplexity <= actual.threshold).tolist()


@pytest.mark.usefixtures("many_tasks")
def test_words_outside_short_id_range_keep_distinct_counts(spark):
    texts = [
        generate_text(100, 400),
        REFERENCE_CORPUS[1],
        "one",
        "never seen",
        "la la one",
    ]
    limited_id_model = fit_trigram_model(
        table(spark, with_ids(REFERENCE_CORPUS)), shard_words=1500, short_ids=5
    )
    actual = collect_by_id(limited_id_model.perplexity(table(spark, with_ids(texts))))
    perplexity = reference_perplexity(REFERENCE_CORPUS)
    assert [actual[n].perplexity for n in range(len(texts))] == pytest.approx(
        list(map(perplexity, texts)), rel=1e-3
    )


def test_cross_fitted_model_scores_with_out_of_fold_counts(spark):
    texts = [
        *REFERENCE_CORPUS,
        REFERENCE_CORPUS[0],
        generate_text(100, 80),
        generate_text(101, 250_000),
    ]
    docs_df = table(spark, with_ids(texts))
    fold_by_text = dict(docs_df.select("text", text_fold(2)).collect())
    perplexity_by_fold = [
        reference_perplexity(
            [text for text in REFERENCE_CORPUS if fold_by_text[text] != fold]
        )
        for fold in range(2)
    ]
    actual = collect_by_id(
        cross_fit_trigram_model(
            table(spark, with_ids(REFERENCE_CORPUS)), shard_words=1500
        ).perplexity(docs_df)
    )
    expected = [perplexity_by_fold[fold_by_text[text]](text) for text in texts]
    assert [actual[n].perplexity for n in range(len(texts))] == pytest.approx(
        expected, rel=1e-3
    )
    with pytest.raises(ValueError, match="two folds"):
        cross_fit_trigram_model(docs_df, folds=1)


def test_shards_scale_with_reference_corpus_and_replicas_with_input_size(
    model, monkeypatch
):
    small = model.context_shards(1)
    large = model.context_shards(2**40)
    assert len(small.copies) == len(large.copies) and small.copies.sum() <= 2 * len(
        small.copies
    )
    assert 1 <= large.copies.sum() * kneser_ney.TEXT_BYTES_PER_COPY / 2**40 <= 2
    monkeypatch.setattr(kneser_ney, "TRUSTED_WORDS_PER_SHARD", 100)
    assert len(model.context_shards(1).copies) == math.ceil(
        model.word_ids.all_uses / 100
    )


def test_perplexity_is_independent_of_sharding_and_replication(
    spark, model, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "TRUSTED_WORDS_PER_SHARD", 600)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_COPY", 300)
    texts = [*(generate_text(200 + n, 80) for n in range(20)), "la " * 300, ""]
    assert model.context_shards(sum(map(len, texts))).copies.min() > 1
    actual = collect_by_id(
        model.perplexity(table(spark, with_ids(texts)).repartition(6), waves=2)
    )
    expected = list(map(reference_perplexity(REFERENCE_CORPUS), texts))
    assert [actual[n].perplexity for n in range(len(texts))] == pytest.approx(
        expected, rel=1e-3
    )


def test_empty_input_returns_no_rows(spark, model):
    assert classify_quality(table(spark, [], lang=[]), model).isEmpty()


def test_empty_reference_corpus_gives_equal_perplexities(spark):
    untrained_model = fit_trigram_model(table(spark, []))
    actual = collect_by_id(
        untrained_model.perplexity(table(spark, with_ids(["a b c", "d"])))
    )
    assert [
        (row.n_tokens, round(row.perplexity, 2)) for row in (actual[0], actual[1])
    ] == [(4, 2), (2, 2)]
