from collections import Counter

import numpy as np
import pytest

from scoreloom.llm.language import (
    LanguageSettings,
    fit_language_identifier,
    identify_languages,
    spherical_kmeans,
)
from tests.llm.corpus import (
    collect_by_id,
    with_ids,
    generate_text,
    table,
    with_edge_case_rows,
)

# The language "mixed" is written in two scripts.
LABELS = {"aa": "mixed", "dd": "mixed", "bb": "plain"}
SCRIPTS = list(LABELS)


@pytest.fixture(scope="module")
def identifier(spark):
    texts = [generate_text(n, 5 + 3 * n, SCRIPTS[n % 3]) for n in range(90)] + [
        generate_text(1, 50, "cc"),
        "123",
        None,
    ]
    languages = [LABELS[SCRIPTS[n % 3]] for n in range(90)] + [None, "digits", "plain"]
    docs_df = table(spark, with_ids(texts), lang=languages)
    return fit_language_identifier(docs_df, LanguageSettings(sample_per_language=40))


def test_spherical_kmeans_clusters_unit_vectors():
    vectors = np.float32([[1, 0, 0], [0, 0.6, 0.8], [1, 0, 0], [0, 0.8, 0.6]])
    np.testing.assert_allclose(
        spherical_kmeans(vectors, 3), [[1, 0, 0], [0, 0.5**0.5, 0.5**0.5]], atol=1e-6
    )


def test_scores_match_tf_idf_cosine_similarity_and_sample_respects_byte_limit(spark):
    def count_hashed_ngrams(text):
        data = f" {text} ".encode()
        vector = np.zeros(2**14)
        for ngram, count in Counter(
            data[i : i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1)
        ).items():
            code = int.from_bytes(ngram.rjust(4, b"\0"), "little") | 4 - len(ngram)
            vector[(code ^ code >> 15) * 0x9E3779B1 % 2**32 >> 18] += count
        return vector

    def l2_normalise(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    # The first two texts contribute to document frequencies but exceed the sample's byte limit.
    texts = [
        generate_text(n, 3000 if n < 2 else 10 + n, SCRIPTS[n % 2]) for n in range(20)
    ]
    counts = np.array(list(map(count_hashed_ngrams, texts)))
    vectors = l2_normalise(
        np.sqrt(counts) * (1 - np.log((2 + (counts > 0).sum(axis=0)) / 22))
    )
    similarities = (
        vectors
        @ l2_normalise(
            np.array([vectors[2::2].sum(axis=0), vectors[3::2].sum(axis=0)])
        ).T
    )
    settings = LanguageSettings(centroids_per_language=1, sample_bytes=5000)
    predictions = sorted(
        identify_languages(
            table(spark, with_ids(texts), lang=["a", "b"] * 10), settings
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "ab"[nearest] for nearest in similarities.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        similarities.max(axis=1), abs=1e-5
    )


def test_identifies_held_out_texts_of_any_length_and_script(spark, identifier):
    texts = [
        generate_text(200 + n, 200_000 if n == 4 else 4 + 5 * n, SCRIPTS[n % 3])
        for n in range(30)
    ]
    predictions = collect_by_id(
        identifier.predict(
            table(spark, with_ids([*texts, texts[9].upper().replace(" ", " ### 7 ")]))
        )
    )
    assert identifier.centroids.languages == ["mixed", "plain"]
    assert [predictions[n].lang_pred for n in range(30)] == [
        LABELS[SCRIPTS[n % 3]] for n in range(30)
    ]
    assert (
        not any(row.rejected for row in predictions.values())
        and predictions[4].score > 0.95
    )
    assert predictions[30].score == pytest.approx(predictions[9].score)


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    rows = with_edge_case_rows([generate_text(2, 80, "cc"), "12 + 3 = 15"])
    predictions = identifier.predict(table(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        row.rejected for row in predictions if row.doc_id >= -4
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys([1, -1, -2, -3, -4], 0)
    assert identifier.predict(table(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = fit_language_identifier(table(spark, [], lang=[]))
    assert untrained_model.predict(table(spark, [(1, "words")])).collect() == [
        (1, "und", 0, True)
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = table(spark, with_ids(["same text"] * 2), lang=["y", "x"])
    assert {row[1::2] for row in identify_languages(docs_df).collect()} == {
        ("x", False)
    }
