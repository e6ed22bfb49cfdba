import numpy as np
import pytest

from scoreloom.llm import embedding_queries
from scoreloom.llm.eigen import (
    compute_correction,
    compute_eigenpairs,
    compute_float32_eigenvectors,
)
from scoreloom.llm.whitening import fit_whitening
from tests.llm.vectors import INVALID_ROWS, labelled, create_vector_df

SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "nested clusters": np.concatenate(
        [1 + 1e-9 * np.arange(5), 1 + 1e-13 * np.arange(1, 4), 2 + 1e-6 * np.arange(9)]
    ),
    "one cluster": 1 + 1e-10 * np.arange(30),
    "repeated": np.repeat([0.0, 1.0, 3.0], 10),
    "graded": 10.0 ** -np.arange(16),
    "beyond single range": 1e100 * np.linspace(1, 2, 5),
    "wide": np.random.default_rng(0).random(400) ** 6,
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    max_eigenvalue = SPECTRA[name].max()
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max()
        < 2e-14 * max_eigenvalue
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 2e-14 * max_eigenvalue
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 2e-14
    )


def test_refinement_step_converges_quadratically_and_detects_clusters():
    matrix = make_matrix_with_spectrum(SPECTRA["apart"])
    approx = compute_float32_eigenvectors(matrix)
    exact = np.linalg.eigh(matrix).eigenvectors
    exact *= np.sign((exact * approx).sum(axis=0))
    correction, clusters = compute_correction(matrix, approx.astype(float))
    assert approx.dtype == np.float32 and not clusters
    assert (
        np.abs(approx - exact).max() > 1e-8
        and np.abs(approx + approx @ correction - exact).max() < 1e-11
    )

    matrix = make_matrix_with_spectrum(SPECTRA["nested clusters"])
    assert list(
        map(
            len,
            compute_correction(
                matrix, compute_float32_eigenvectors(matrix).astype(float)
            )[1],
        )
    ) == [8, 9]


@pytest.mark.usefixtures("many_tasks")
def test_whitening_matches_numpy_with_large_offset(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e7
    df = create_vector_df(
        spark,
        labelled(x)
        + labelled(x)[:50]
        + INVALID_ROWS
        + [(-1, [], 0), (-2, [1.0] * 7, None)],
    )
    x = np.repeat(x, [2] * 50 + [1] * 350, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    )

    model = fit_whitening(df, components=4)
    actual = model.transform(df).orderBy("vec_id").toPandas()
    whitened = np.stack(actual.whitened)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-6
    )
    np.testing.assert_allclose(model.explained, variances[:-5:-1] / variances.sum())
    assert list(actual.columns) == df.columns and model.count == 450
    assert (
        model.identity_error(df)
        < 1e-12
        < 0.01
        < model.identity_error(df.where("vec_id < 100"))
    )


def test_whitening_handles_equal_variances_and_drops_zero_variance_components(spark):
    corners = np.array([[1, 1, 5], [1, -1, 5], [-1, 1, 5], [-1, -1, 5]]) + 10**15
    df = create_vector_df(spark, labelled(corners.astype(float)))
    report_df = embedding_queries.whitening_report(
        df.withColumn("embedding", df.embedding.cast("array<long>")), 8
    )
    actual = report_df.toPandas()
    assert sorted(actual.component) == [1] * 4 + [
        2
    ] * 4 and actual.whitened.abs().tolist() == pytest.approx([1] * 8)
    assert set(
        zip(actual.n, actual.deviation, actual.explained, actual.identity_error)
    ) == {(4, 32, 0.5, 0)}


@pytest.mark.parametrize("rows", [[], INVALID_ROWS[1:], labelled(np.full((3, 2), 0.1))])
def test_zero_variance_yields_no_components(spark, rows):
    df = create_vector_df(spark, rows)
    model = fit_whitening(df)
    assert [row.whitened for row in model.transform(df).collect()] == [[]] * model.count
    integer_df = df.selectExpr(
        "vec_id", "transform(embedding, x -> try_cast(x AS long)) AS embedding"
    )
    assert embedding_queries.whitening_report(integer_df, 8).collect() == []


def test_whitened_embeddings_have_identity_covariance(spark, small_data):
    whitened = np.stack(
        embedding_queries.whitened_embeddings(spark, small_data).toPandas().whitened
    )
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(64), atol=1e-12)


def test_deviations_are_exact_within_int64_and_null_on_overflow(spark):
    max_offset = 379_625_062
    offsets = [
        0,
        0,
        max_offset,
        -max_offset,
        max_offset + 1,
        -max_offset - 1,
        2**29,
        -(2**29),
    ]
    rows = [(vec_id, [2**62 + offset, -7]) for vec_id, offset in enumerate(offsets)]
    df = spark.createDataFrame(
        [*rows, (8, [1, None]), (9, None), (10, [])],
        "vec_id long, embedding array<long>",
    )
    actual = (
        embedding_queries.whitening_report(df.coalesce(2), 1)
        .orderBy("vec_id")
        .collect()
    )
    assert (8 * max_offset) ** 2 < 2**63 < (8 * max_offset + 8) ** 2
    assert [row.deviation for row in actual] == [
        0,
        0,
        (8 * max_offset) ** 2,
        (8 * max_offset) ** 2,
        None,
        None,
        None,
        None,
    ]
