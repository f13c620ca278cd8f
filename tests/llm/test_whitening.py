"""Whitened vectors against the eigenvectors of a plain covariance matrix."""

import numpy as np
import pytest

from tidewater.llm.whitening import leading_components, whitened_embeddings, whitened_rows


def plain(x, count):
    n = len(x)
    far = n * x - x.sum(axis=0)
    e, v = np.linalg.eigh((far / n).T @ (far / n) / n)
    e, v = e[::-1][:count], v[:, ::-1][:, :count]
    return far, far / n @ v / np.sqrt(e), e / np.trace((far / n).T @ (far / n) / n)


def test_whitened_rows_equal_plain_eigenvectors(spark):
    x = np.random.default_rng(3).normal(0, [400, 300, 200, 100, 50, 3], (500, 6)).astype(np.int64) + 100_000
    x[7] = x[8]  # repeated rows count twice
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2])]
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)] + odd, "id bigint, x array<bigint>")
    found = whitened_rows(rows.selectExpr("*", "1 as n", "2 as deviation"), 4).toPandas()
    assert len(found) == 4 * len(x) and (found["n"] == len(x)).all() and found["identity_error"].max() < 1e-9
    far, white, explained = plain(x, 4)
    table = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.abs(table * np.sign((table * white).sum(axis=0)) - white).max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), explained, rtol=1e-9)
    deviations = found.groupby("id")["deviation"].first()
    assert [int(d) for d in deviations] == [sum(v * v for v in r) for r in far.tolist()]


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = spark.createDataFrame([(i, [i * 2 ** 40, -i]) for i in range(10)], "id bigint, x array<bigint>")
    found = {r["id"]: int(r["deviation"]) for r in whitened_rows(rows, 1).collect()}
    assert found == {i: (10 * i - 45) ** 2 * (2 ** 80 + 1) for i in range(10)}


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0], [3.0, 2.0, 0.0, 0.0], [0.0] * 4])
def test_equal_and_missing_variances(values):
    c = np.linalg.qr(np.random.default_rng(1).normal(size=(9, 4)))[0] * values
    found, vectors = leading_components(lambda q: (c.T @ (c @ q), float((c @ q) @ (c @ q))), 4, 3)
    assert np.allclose(found, values[:3]) and np.allclose(vectors.T @ vectors, np.eye(3))
    assert np.allclose(c.T @ c @ vectors, vectors * found ** 2)


def test_wide_vectors_stop_early():
    c = np.linalg.qr(np.random.default_rng(1).normal(size=(400, 300)))[0] * (100 * 0.8 ** np.arange(300))
    calls = []
    found, _ = leading_components(lambda q: (calls.append(1), c.T @ (c @ q), float((c @ q) @ (c @ q)))[1:], 300, 8)
    assert np.allclose(found, 100 * 0.8 ** np.arange(8), rtol=1e-12) and len(calls) < 100


def test_tables_without_variance_have_no_result(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1e300, 0.0])],
                                 "vec_id bigint, embedding array<double>")
    for i, rows in enumerate((same, same.limit(0))):
        rows.write.parquet(f"{tmp_path}/{i}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{i}").isEmpty()
