"""Whitening against NumPy's eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pricelens.llm import jobs, whitening

ODD = [(900, None), (901, [None, 1.0]), (902, [float("nan"), 1.0]), (903, [float("inf"), 1.0])]


def result(spark, rows, folder):
    spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, whitened string, n int").write.parquet(f"{folder}/embeddings.parquet")
    return jobs.whitened_vectors(spark, folder).toPandas()


def test_components_match_a_direct_computation(spark, scratch):
    draw = np.random.default_rng(5)
    made = draw.normal(size=(300, 30)) * np.linspace(1, 3, 30)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(1000 + i, made[7].tolist()) for i in range(200)] + [(2000, made[3, :20].tolist())] + ODD
    found = result(spark, rows, scratch)
    x = np.floor(256 * np.vstack([made, np.append(made[3, :20], np.zeros(10))]))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * (len(made) + 200 + 1) and set(found.n) == {301}
    assert found.identity_error.max() < 1e-10
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    for c in range(4):
        got = table.loc[[*range(300), 2000], c + 1].to_numpy()
        assert np.abs(got * np.sign(got @ want[:, c]) - want[:, c]).max() < 1e-9
        assert found[found.component == c + 1].explained.iloc[0] == pytest.approx(values[::-1][c] / values.sum(), rel=1e-12)
    exact = {i: sum((301 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for i, v in enumerate(x[:300])}
    assert found[found.vec_id < 300].set_index("vec_id").deviation.to_dict() == exact
    assert (table.loc[1000] == table.loc[7]).all()


@pytest.mark.parametrize("rows", [[], ODD, [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, []), (2, [])]])
def test_vectors_without_variance_have_no_components(spark, scratch, rows):
    assert result(spark, rows, scratch).empty


def test_fewer_directions_than_components(spark, scratch):
    found = result(spark, [(i, [i / 2, i / 4, 1.0]) for i in range(10)] + [(None, [0.0, 0.0, 1.0])], scratch)
    assert set(found.component) == {1} and len(found) == 11


def test_large_sums_stay_exact(spark):
    model = whitening.Whitening(10 ** 10, [3 * 10 ** 12 + 1], np.ones(1), np.ones((1, 1)), 1.0, 0.0)
    rows = spark.createDataFrame([(1, [10 ** 6])], "vec_id long, v array<long>")
    assert int(whitening.whitened(rows, model).first().deviation) == (10 ** 16 - 3 * 10 ** 12 - 1) ** 2


@pytest.mark.parametrize("size", [1, 3, 200, 400])
def test_eigenpairs_of_larger_matrices(size):
    draw = np.random.default_rng(2)
    matrix = np.cov(draw.normal(size=(size, 3 * size + 2)) * np.linspace(1, 4, size)[:, None]).reshape(size, size)
    passes = []
    values, vectors = whitening.leading_eigenpairs(lambda v: passes.append(1) or matrix @ v, size, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
    assert len(passes) < size + 10
