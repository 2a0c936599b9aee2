"""Whitened vectors against exact integer sums and a plain eigendecomposition."""

import numpy as np
import pytest

from newsprism.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("top", [1, 2, 200, 1 << 20, 1 << 40])
def test_cross_products_are_exact(top):
    rows = np.random.default_rng(3).integers(-top, top, (150, 5)) + 10**6
    whole = rows.astype(object)
    assert (cross_products(rows) == whole.T @ whole).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).round(3)
    vectors[50:90] = vectors[7]
    odd = [(900, None), (901, []), (902, [float("nan")] + [0.0] * 5), (903, [None] + [0.0] * 5), (904, [float("-inf")] + [0.0] * 5)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>").selectExpr("*", "'x' AS x", "1 AS n", "2 AS component")
    got = whiten(table.repartition(5), components=4, offset=1_000_000).collect()

    x = np.floor(vectors * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert len(got) == 4 * 302 and {r.component for r in got} == {1, 2, 3, 4}
    assert {r.vec_id for r in got} == {*range(300), None}
    signs = {}
    for r in got:
        own = x[1 if r.vec_id is None else r.vec_id]
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))
        want = (own - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(signs[r.component] * want, abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    """Three points lie in a plane; one point has no variance at all."""
    table = spark.createDataFrame([(1, [0.0, 0.0, 0.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 0.0, 1.0])], "vec_id INT, embedding ARRAY<FLOAT>")
    assert {r.component for r in whiten(table).collect()} == {1, 2}
    assert whiten(table.where("vec_id = 1")).count() == 0
    empty = whiten(table.where("false"))
    assert empty.count() == 0 and empty.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_far_values_keep_exact_deviations(spark):
    table = spark.createDataFrame([(1, [-2.0**40, 1.0]), (2, [2.0**40, 2.0]), (3, [5.0, 2.5])], "vec_id INT, embedding ARRAY<DOUBLE>")
    x = [[-(2**46), 64], [2**46, 128], [320, 160]]
    want = [sum((3 * v[d] - sum(w[d] for w in x)) ** 2 for d in (0, 1)) for v in x]
    assert [int(r.deviation) for r in whiten(table).where("component = 1").orderBy("vec_id").collect()] == want
