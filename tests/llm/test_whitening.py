"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from touchline.llm.whitening import leading_components, usable_vectors, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(vectors, k=8):
    """Whitened rows by way of the full covariance matrix, with the shares of the variance."""
    x = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, q = np.linalg.eigh(centred.T @ centred / len(x))
    values, q = values[::-1], q[:, ::-1]
    return centred @ q[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum(), x.astype(np.int64)


def test_equals_the_eigenvectors_of_the_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 40)) * np.linspace(2, 1, 40)).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5), 8).toPandas()
    white, shares, x = plain(vectors)
    assert len(found) == 700 * 8
    for component, of in found.sort_values("vec_id").groupby("component"):
        expected, got = white[:, component - 1], of["whitened"].to_numpy()
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert np.allclose(of["explained"], shares[component - 1], rtol=1e-12)
        assert of["deviation"].tolist() == [int(d) for d in ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)]
    assert found["identity_error"].max() < 1e-12


def test_odd_rows(spark):
    """Null, empty, short and non-finite vectors go; repeated rows and null ids stay and count."""
    good = [[1.0, 0.0, 0.5], [0.0, 1.0, -0.5], [0.25, 0.0, 1.0], [-1.0, -1.0, 0.0]]
    rows = [(k, v, 1) for k, v in enumerate(good)] + [(0, good[0], 1), (None, good[1], None)]
    bad = [(10, None, 1), (11, [], 1), (12, [1.0, None, 2.0], 1), (13, [1.0, float("nan"), 2.0], 1), (14, [1.0, float("inf"), 2.0], 1),
           (15, [1.0, 2.0], 1)]
    found = whitened_components(spark.createDataFrame(rows + bad, SCHEMA)).toPandas()
    white, _, _ = plain([v for _, v, _ in rows], 3)
    assert len(found) == 6 * 3 and set(found["n"]) == {6}
    assert found["vec_id"].isna().sum() == 3
    for component, of in found.groupby("component"):
        assert np.allclose(sorted(np.abs(of["whitened"])), sorted(np.abs(white[:, component - 1])))


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5], 0)], [(1, [0.5, 0.5], 0)] * 4, [(1, None, 0)]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_fewer_directions_than_components(spark):
    rows = [(k, [k / 10, k / 5, 0.0, 1.0], 0) for k in range(20)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert found["identity_error"].max() < 1e-9
    assert set(found["component"]) <= {1, 2}


def test_steps_are_rounded_down(spark):
    rows = usable_vectors(spark.createDataFrame([(1, [-0.0001, 0.0, 0.001], 0)], SCHEMA)).collect()
    assert rows[0]["x"] == [99_999, 100_000, 100_001]


@pytest.mark.parametrize("values", [np.full(90, 3.0), np.r_[np.full(5, 9.0), np.linspace(8.9, 8.8, 85)], 0.5 ** np.arange(90)])
def test_close_and_steep_spectra(values):
    """Equal eigenvalues, hardly different ones, and ones that vanish."""
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(90, 90)))[0]
    matrix = q * values @ q.T
    found, vectors = leading_components(lambda x: matrix @ x, 90, 8)
    assert np.allclose(found, values[:8], atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(8))
