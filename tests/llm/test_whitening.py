"""Whitened vectors against a dense eigen-decomposition in numpy."""

import math

import numpy as np
import pytest

from quoteflow.llm.whitening import leading_eigenvectors, whiten, whitening_report

NAN, INF = float("nan"), float("inf")


def plain(vectors, components, scale=64):
    x = np.floor(np.array(vectors, float) * scale)
    c = x - x.mean(0)
    e, u = np.linalg.eigh(c.T @ c / len(x))
    e, u = e[::-1], u[:, ::-1]
    return e / e.sum(), c @ (u[:, :components] / np.sqrt(e[:components])), [int(v) for v in ((len(x) * x - x.sum(0)) ** 2).sum(1)]


def test_report_equals_dense_decomposition(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = [r for r in rows if r["embedding"] is not None and all(v is not None and math.isfinite(v) for v in r["embedding"])]
    explained, y, deviations = plain([r["embedding"] for r in rows], 32)
    got = whitening_report(spark, odd).toPandas().sort_values(["vec_id", "component"])
    order = np.argsort([r["vec_id"] for r in rows])
    assert got["vec_id"].tolist() == [rows[i]["vec_id"] for i in order for _ in range(32)]
    assert got["component"].tolist() == list(range(1, 33)) * len(rows)
    assert (got["n"] == len(rows)).all() and got["deviation"].tolist() == [deviations[i] for i in order for _ in range(32)]
    z = got["whitened"].to_numpy().reshape(-1, 32)
    y = y[order]
    assert abs(z * np.sign((z * y).sum(0)) - y).max() < 1e-9
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 32), explained[:32], rtol=1e-12)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-12


@pytest.mark.parametrize("spectrum", ["falling", "flat", "steep", "few"])
def test_eigenvectors_of_large_matrices(spectrum):
    values = {
        "falling": np.linspace(9, 1, 300),
        "flat": 1 + 0.3 * np.linspace(1, 0, 300),
        "steep": 0.8 ** np.arange(300),
        "few": np.append(np.arange(9, 1, -1), np.zeros(292)),
    }[spectrum]
    u, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(300, 300)))
    found, q = leading_eigenvectors(lambda x: u @ (values[:, None] * (u.T @ x)), 300, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.allclose(abs((q * u[:, :8]).sum(0)), 1, atol=1e-12)


def test_odd_vectors(spark):
    r = np.random.default_rng(7)
    good = [[float(v) for v in row] for row in r.normal(size=(40, 3))]
    bad = [None, [], [None, 1.0, 2.0], [NAN, 1.0, 2.0], [1.0, INF, 2.0], [1.0, 2.0], [1.0] * 4]
    rows = [(i, v) for i, v in enumerate(good)] + [(100 + i, v) for i, v in enumerate(bad)] + [(None, good[0]), (3, good[3])]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "id long, v array<double>, x int, n int")
    got = whiten(vectors, "id", "v", 8).collect()
    kept = [(i, v) for i, v in rows if v in good]
    assert sorted(str(r["id"]) for r in got) == sorted(str(i) for i, _ in kept)
    _, y, deviations = plain([v for _, v in kept], 3)
    expected = {(i, d): abs(row) for (i, _), d, row in zip(kept, deviations, y)}
    for row in got:
        assert row["n"] == 42 and len(row["explained"]) == 3
        assert np.allclose(np.abs(row["whitened"]), expected[row["id"], int(row["deviation"])])


def test_no_variation(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "id long, v array<float>")
    assert [(list(r["whitened"]), r["deviation"]) for r in whiten(vectors, "id", "v").collect()] == [([], 0)] * 4
    assert whiten(vectors.where("false"), "id", "v").count() == 0
