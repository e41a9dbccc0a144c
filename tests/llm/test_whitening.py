"""Leading components against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
@pytest.mark.parametrize("kind", ["spread", "equal", "two equal", "few", "close"])
def test_leading_eigenpairs(size, kind):
    rng = np.random.default_rng(size)
    values = np.sort(rng.random(size) + 0.1)[::-1]
    if kind == "equal":
        values[:] = 2.0
    elif kind == "two equal":
        values[:2] = values[0]
    elif kind == "few":
        values[2:] = 0
    elif kind == "close":
        values[:3] = values[0] * np.array([1, 1 - 1e-9, 1 - 2e-9])[:size]
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading(matrix, 4)
    assert len(found) == min(4, size, 2 if kind == "few" else size)
    assert found == pytest.approx(values[:len(found)], abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-9)
    assert vectors @ matrix == pytest.approx(found[:, None] * vectors, abs=1e-11)
    for shift in rng.random(5):
        assert whitening.above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_components_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((60, 5)) * [5, 4, 3, 2, 1] + 7).tolist()
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:20] * 3)]
    rows += [(None, vectors[0]), (900, None), (901, [1.0, None, 2.0, 3.0, 4.0]), (902, [float("nan")] * 5),
             (903, [float("inf")] * 5), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, x int")
    named = table.select("vec_id", whitening.whole("embedding").alias("x"))
    model = whitening.fit(named)
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    assert model.n == 60 and model.sums.tolist() == x.sum(0).tolist()
    found = {r.vec_id: r.found for r in named.select("vec_id", model.apply(F.col("x")).alias("found")).collect()}
    assert all(found[i] is None for i in range(900, 906))
    white = np.array([found[i].whitened for i in range(60)])
    assert white.T @ white / 60 == pytest.approx(np.eye(4), abs=1e-9) and model.identity_error < 1e-9
    assert found[61] == found[1] and found[None] == found[0]
    assert [found[i].deviation for i in range(60)] == ((60 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert model.values == pytest.approx(np.linalg.eigvalsh(np.cov(x.T, bias=True))[:0:-1])


@pytest.mark.parametrize("rows", [[], [([3, 4],)], [([3, 4],), ([3, 4],)], [(None,)]])
def test_tables_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "x array<long>")
    model = whitening.fit(table)
    assert len(model.values) == 0
    assert all(not r.found or r.found.whitened == []
               for r in table.select(model.apply(F.col("x")).alias("found")).collect())


def test_a_distance_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([([2 ** 40, i],) for i in range(3)] + [([-2 ** 40, 0],)], "x array<long>")
    model = whitening.fit(table)
    assert [r.found.deviation for r in table.select(model.apply(F.col("x")).alias("found")).collect()] == [None] * 4
