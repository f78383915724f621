from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm.eigen import compute_eigenpairs
from tasteloom.llm.whitening import WhiteningModel, compute_moments, whiten
from tests.llm.corpus import with_conflicting_columns

SPECTRA = {
    "distinct": np.linspace(1, 2, 64),
    "graded": np.logspace(-10, 0, 64),
    "closer than single precision": np.concatenate(
        [1 + 1e-9 * np.arange(20), 2 + 1e-11 * np.arange(20), [3, 4]]
    ),
    "clusters within a cluster": np.concatenate(
        [1 + 1e-6 * np.arange(5) + 1e-13 * k for k in range(5)] + [[9]]
    ),
    "repeated and zero": np.repeat([0.0, 1.0, 5.0], 10),
    "all equal": np.full(16, 1e30),
    "large": np.linspace(0, 1, 300) ** 4,
    "single": np.array([1e-30]),
}


def embeddings(spark, vectors, element_type=pa.float64()):
    ids = pa.array(range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(element_type))}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3)
    ).selectExpr("*", "1 AS vec", "2 AS whitened")


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    for seed in range(5):
        basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum),) * 2)
        ).Q
        matrix = basis * spectrum @ basis.T
        eigenvalues, eigenvectors = compute_eigenpairs((matrix + matrix.T) / 2)
        np.testing.assert_allclose(
            eigenvalues, np.sort(spectrum), rtol=0, atol=1e-13 * spectrum.max()
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-14
        )
        np.testing.assert_allclose(
            matrix @ eigenvectors,
            eigenvectors * eigenvalues,
            rtol=0,
            atol=1e-13 * spectrum.max(),
        )


def test_resolves_eigenvectors_indistinguishable_in_single_precision():
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(8, 8))).Q
    matrix = basis * [1, 1 + 1e-9, 1 + 2e-9, 2, 3, 4, 5, 6] @ basis.T

    def alignment_error(eigenvectors):
        return np.abs(np.abs(basis.T @ eigenvectors) - np.eye(8)).max()

    assert (
        alignment_error(np.linalg.eigh(matrix.astype(np.float32))[1]) > 0.1
        and alignment_error(compute_eigenpairs(matrix)[1]) < 1e-5
    )


def test_whitening_with_large_mean_matches_numpy_after_save_and_load(spark, output):
    rng = np.random.default_rng(0)
    samples = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int)
    df = embeddings(spark, samples + 10**15, pa.int64())
    moments = compute_moments(df)
    assert (moments.count, moments.sums) == (
        400,
        [int(total) + 400 * 10**15 for total in samples.sum(axis=0)],
    )

    WhiteningModel.of(moments, 4).save(output)
    model = WhiteningModel.load(output)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = ((samples - samples.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :1:-1
    ]
    actual = np.array(
        [
            vector
            for _, vector in sorted(df.select("vec_id", model.whitened()).collect())
        ]
    )
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-11
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:1:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        model.identity_error(df) < 1e-12
        and model.identity_error(df.filter("vec_id < 50")) > 0.01
    )


def test_whiten_returns_null_for_invalid_vectors_and_drops_zero_variance_components(
    spark,
):
    valid_vectors = [[1.0, 0, 7], [-1.0, 0, 7], [0, 1.0, 7], [0, -1.0, 7]] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2],
        [np.nan, 0, 0],
        [0, -np.inf, 0],
        [1.0, 2],
        [1.0, 2, 3, 4],
    ]
    df = embeddings(spark, valid_vectors + invalid_vectors)
    result_df = whiten(df)
    actual = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert (
        result_df.columns == df.columns
        and actual[8:] == [None] * len(invalid_vectors)
        and actual[:4] == actual[4:8]
    )
    np.testing.assert_allclose(
        np.cov(np.array(actual[:8]).T, bias=True), np.eye(2), atol=1e-14
    )


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 3, [[]] * 3)]
)
def test_whiten_handles_input_without_variance(spark, vectors, expected):
    assert [
        row.whitened for row in whiten(embeddings(spark, vectors)).collect()
    ] == expected
