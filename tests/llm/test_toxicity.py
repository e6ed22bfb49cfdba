import math
import zlib

import numpy as np
import pytest

from scoreloom.llm import recurrent
from scoreloom.llm.toxicity import (
    WINDOW_WORDS,
    build_sliding_windows,
    fit_toxicity_model,
)
from tests import brute
from tests.llm.corpus import (
    collect_by_id,
    with_ids,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.tables import read

# Synthetic insults that share a stem and differ by suffix.
INSULTS = [f"grobz{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrs"]


def generate_toxic_text(seed: int, num_words: int, insults: list[str]) -> str:
    rng = np.random.default_rng(seed)
    words = generate_text(seed, num_words).split()
    for position in rng.integers(num_words, size=2):
        words[position] = rng.choice(insults)
    return " ".join(words)


def labels(spark, values: list):
    return spark.createDataFrame(with_ids(values), "doc_id bigint, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    word_mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    gradients, d_inputs = recurrent.logits_and_backward(weights, inputs, word_mask)[1](
        d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        step = 1e-7 * rng.normal(size=values.shape)
        baseline = d_logits @ recurrent.window_logits(weights, inputs, word_mask)
        values += step
        delta = (
            d_logits @ recurrent.window_logits(weights, inputs, word_mask) - baseline
        )
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_forward_pass_matches_scalar_reference():
    def run_gru(direction, embeddings):
        state, states = [0.0, 0.0], []
        for embedding in embeddings:
            input_proj = [
                math.sumprod(row, embedding) + bias[0]
                for row, bias in zip(weights["input"][direction], biases[direction])
            ]
            hidden_proj = [
                math.sumprod(row, state) for row in weights["recurrent"][direction]
            ]
            gates = [
                1 / (1 + math.exp(-input_proj[unit] - hidden_proj[unit]))
                for unit in range(4)
            ]
            candidate = [
                math.tanh(
                    input_proj[4 + unit] + gates[2 + unit] * hidden_proj[4 + unit]
                )
                for unit in range(2)
            ]
            states.append(
                state := [
                    (1 - gates[unit]) * state[unit] + gates[unit] * candidate[unit]
                    for unit in range(2)
                ]
            )
        return states

    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=param.shape)
        for name, param in recurrent.init_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(6, 3))
    biases = weights["bias"]
    states = [
        forward + backward
        for forward, backward in zip(
            run_gru(0, embeddings), run_gru(1, embeddings[::-1])[::-1]
        )
    ][:4]
    attention = [
        math.exp(math.sumprod(weights["attention"], state)) for state in states
    ]
    pooled = np.average(
        [math.sumprod(weights["output"], state) for state in states], weights=attention
    )
    actual = recurrent.window_logits(
        weights, embeddings[:, :, None], np.arange(6)[:, None] < 4
    )
    assert actual == pytest.approx(pooled + weights["output_bias"])


def test_separates_classes_that_differ_only_in_word_order(spark):
    texts = [
        f"{generate_text(n // 2, 4)} {['you grobz', 'grobz you'][n % 2]} {generate_text(5000 + n // 2, 4)}"
        for n in range(1000)
    ]
    docs_df = table(spark, with_ids(texts))
    predictions = collect_by_id(
        fit_toxicity_model(docs_df, labels(spark, [0, 1] * 400)).score(docs_df)
    )
    assert np.mean([predictions[n].predicted == n % 2 for n in range(800, 1000)]) > 0.97


def test_network_learns_from_random_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_labels = read(data_dir, "labels")[["doc_id", "toxic"]]
    is_held_out = doc_labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(doc_labels[~is_held_out]), warm_start=False
    )
    predictions = (
        model.score(
            docs_df.join(spark.createDataFrame(doc_labels[is_held_out]), "doc_id")
        )
        .toPandas()
        .merge(doc_labels)
    )
    assert brute.roc_auc(predictions.toxic, predictions.score) > 0.9


def test_sliding_windows_overlap_and_cover_each_document():
    windows, counts = build_sliding_windows(
        np.arange(330), np.array([0, 0, 1, 65, 130, 330])
    )
    assert counts.tolist() == [0, 1, 1, 2, 4] and windows.shape == (8, WINDOW_WORDS)
    assert (
        set(windows[4:].ravel()) == {-1, *range(130, 330)}
        and len(set(windows[4]) & set(windows[5])) == 16
    )


def test_detects_unseen_word_forms_and_toxicity_at_end_of_long_text(spark):
    texts = [
        generate_text(n, 90) if n % 5 else generate_toxic_text(n, 90, INSULTS[:15])
        for n in range(200)
    ]
    train_labels = [int(n % 5 == 0) for n in range(198)] + [None, 7]
    model = fit_toxicity_model(
        table(spark, with_edge_case_rows(texts)), labels(spark, train_labels)
    )

    held_out_texts = [
        (
            generate_text(500 + n, 90)
            if n % 2
            else generate_toxic_text(500 + n, 90, INSULTS[15:])
        )
        for n in range(40)
    ]
    rows = with_edge_case_rows(
        [
            *held_out_texts,
            f"{generate_text(1, 200_000)} {INSULTS[0].upper()}!",
            generate_text(1, 200_000),
        ]
    )
    predictions = (
        model.score(table(spark, rows)).toPandas().set_index("doc_id").sort_index()
    )
    assert len(predictions) == len(rows) and predictions.score.between(0, 1).all()
    assert predictions.predicted.tolist() == [
        int(doc_id >= 0 and doc_id % 2 == 0) for doc_id in predictions.index
    ]
    assert predictions.loc[-4:-1, ["score", "n_windows"]].eq(0).all(axis=None)
    assert model.score(table(spark, [])).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 0), ([1, 0], 1)])
def test_score_is_constant_when_a_class_has_no_training_words(spark, marks, score):
    docs_df = table(spark, with_ids(["some words", None]))
    predictions = collect_by_id(
        fit_toxicity_model(docs_df, labels(spark, marks)).score(docs_df)
    )
    assert (predictions[0].score, predictions[1].score) == (score, 0)
