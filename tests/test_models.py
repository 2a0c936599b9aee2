"""Features, clustering and metrics against hand-computed and NumPy results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsprism.operators import cluster, features
from newsprism.operators.features import fit_pca, fit_scaler, l2_normalize, tfidf
from newsprism.sources.vectors import parse_vectors


def test_parse_vectors_strict(spark):
    pv = spark.createDataFrame(
        [(1, 1, "ev-3", "[0.1, -2e-05, 3]"), (2, 1, "ev-3", "[0.1, oops"), (3, 1, "ev-3", "[]"), (4, 1, "ev-3", None)],
        "vector_id BIGINT, post_id BIGINT, model STRING, embedding STRING",
    ).withColumn("modified", F.current_timestamp()).withColumn("embedded_at", F.current_timestamp()).withColumn("error", F.lit(None).cast("string"))
    out = {r.vector_id: (r.vector, r.dims) for r in parse_vectors(pv).collect()}
    assert out[1] == ([0.1, -0.00002, 3.0], 3)
    assert out[2] == (None, None)
    assert out[3] == ([], 0)
    assert out[4] == (None, None)


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc"), (3, "aa"), (4, "")], "id INT, text STRING")
    weights, vocab = tfidf(docs)
    got = {(r.id, r.term): round(r.weight, 6) for r in weights.collect()}
    n = 4
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in {"aa": 3, "bb": 1, "cc": 1}.items()}
    def unit(d):
        norm = math.sqrt(sum(v * v for v in d.values()))
        return {k: round(v / norm, 6) for k, v in d.items()}
    expect = {}
    for i, tf in {1: {"aa": 2, "bb": 1}, 2: {"aa": 1, "cc": 1}, 3: {"aa": 1}}.items():
        for t, w in unit({t: c * idf[t] for t, c in tf.items()}).items():
            expect[(i, t)] = w
    assert got == expect


def test_tfidf_three_document_example(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc"), (3, "aa")], "id INT, text STRING")
    got = {(r.id, r.term): round(r.weight, 6) for r in tfidf(docs)[0].collect()}
    assert got == {(1, "aa"): 0.763228, (1, "bb"): 0.646129, (2, "aa"): 0.508542, (2, "cc"): 0.861037, (3, "aa"): 1.0}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "id INT, vector ARRAY<DOUBLE>")
    scaler = fit_scaler(df)
    z = {r.id: [round(v, 6) for v in r.z] for r in scaler.transform(df).collect()}
    assert z == {1: [-1.224745, 0.0], 2: [0.0, 0.0], 3: [1.224745, 0.0]}


def test_l2_normalize_zero_stays_zero(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0])], "id INT, vector ARRAY<DOUBLE>")
    out = {r.id: r.vector for r in l2_normalize(df).collect()}
    assert out == {1: [0.6, 0.8], 2: [0.0, 0.0]}


def test_pca_line(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [3.0, 3.0])], "id INT, z ARRAY<DOUBLE>")
    proj = fit_pca(df, 1)
    out = {r.id: round(r.pc1, 6) for r in proj.transform(df).collect()}
    assert out == {1: -1.414214, 2: 0.0, 3: 1.414214}
    assert proj.ratios[0] == pytest.approx(1.0)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id INT, z ARRAY<DOUBLE>")
    proj = fit_pca(df, 2)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for j in range(2):
        u = vecs[:, order[j]]
        u = u if u[np.argmax(np.abs(u))] > 0 else -u
        assert np.allclose(proj.components[j], u, atol=1e-6)
        assert proj.ratios[j] == pytest.approx(vals[order[j]] / vals.sum(), rel=1e-6)


def test_axes_of_wide_vectors_match_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 40)) * np.linspace(3, 1, 40) @ rng.normal(size=(40, 3072)) / 55 + rng.normal(size=(400, 3072)) / 10 + 5
    proj = fit_pca(spark.createDataFrame([(row.tolist(),) for row in x], "z ARRAY<DOUBLE>").repartition(3), 2)
    _, sizes, axes = np.linalg.svd(x - x.mean(0), full_matrices=False)
    for mine, axis in zip(proj.components, axes):
        assert np.allclose(mine, axis * np.sign(axis[np.argmax(np.abs(axis))]), atol=1e-5)
    assert proj.ratios == pytest.approx((sizes**2 / (sizes**2).sum())[:2].tolist(), rel=1e-6)


def test_axes_of_few_or_equal_wide_vectors(spark, monkeypatch):
    monkeypatch.setattr(features, "WIDE", 2)
    fit = lambda rows: fit_pca(spark.createDataFrame([(row,) for row in rows], "z ARRAY<DOUBLE>"), 2)
    line = fit([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [3.0, 6.0, 9.0]])
    assert np.allclose(line.components[0], np.array([1, 2, 3]) / 14**0.5) and line.ratios == pytest.approx([1, 0])
    assert fit([[1.0, 2.0, 3.0]] * 4).ratios == [None, None]


def test_assign_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([(1, [1.0])], "id INT, z ARRAY<DOUBLE>")
    r = cluster.assign(df, [[0.0], [2.0]]).first()
    assert (r.cluster, r.distance) == (0, 1.0)


def _blobs(spark, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    rows, truth = [], {}
    for i in range(200):
        c = i % 4
        rows.append((i, (centres[c] + rng.normal(scale=0.5, size=2)).tolist()))
        truth[i] = c
    return spark.createDataFrame(rows, "id BIGINT, z ARRAY<DOUBLE>"), truth


def test_multi_start_kmeans_recovers_blobs(spark):
    df, truth = _blobs(spark)
    assigned, fit = cluster.kmeans_multi_start(df, 4, 5, 3, max_rounds=100)
    got = {r.id: r.cluster for r in assigned.collect()}
    mapping = {}
    for i, c in got.items():
        mapping.setdefault(c, set()).add(truth[i])
    assert all(len(v) == 1 for v in mapping.values()) and len(mapping) == 4
    first = {}
    for i in sorted(got):
        first.setdefault(got[i], i)
    assert sorted(first, key=first.get) == [0, 1, 2, 3]


def test_lloyd_kmeans_matches_numpy(spark):
    df, _ = _blobs(spark, seed=2)
    assigned, centres = cluster.lloyd_kmeans(df, k=4, seed=42)
    rows = df.collect()
    x = np.array([r.z for r in rows])
    got = {r.id: r.cluster for r in assigned.collect()}
    labels = np.array([got[r.id] for r in rows])
    for j in range(4):
        assert np.allclose(x[labels == j].mean(axis=0), centres[j], atol=1e-6)


def test_silhouette_two_pairs(spark):
    df = spark.createDataFrame([(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [4.0]), (4, 1, [5.0])],
                               "id BIGINT, cluster INT, z ARRAY<DOUBLE>")
    assert cluster.silhouette(df).first().silhouette == pytest.approx(0.746032, abs=1e-6)
    blocked = cluster.silhouette(df, block_rows=1).first().silhouette
    assert blocked == pytest.approx(0.746032, abs=1e-6)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        own[i] = False
        if not own.any():
            scores.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(scores))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(61, 5))
    x[10] = x[11]  # a repeated point
    labels = rng.integers(0, 3, size=61)
    labels[60] = 3  # a singleton cluster
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(61)]
    df = spark.createDataFrame(rows, "id BIGINT, cluster INT, z ARRAY<DOUBLE>")
    want = _brute_silhouette(x, labels)
    for block_rows in (4096, 16, 7):
        got = cluster.silhouette(df, block_rows=block_rows).first()
        assert got.rows == 61
        assert got.silhouette == pytest.approx(want, abs=1e-9)


def test_cluster_sample_small_cluster_returns_all(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id BIGINT, cluster INT")
    out = cluster.cluster_sample(df, n=5).collect()
    assert sorted(r.id for r in out if r.cluster == 0) == [1, 2, 3]


def test_silhouette_task_reads_large_blocks_once(spark):
    """A distance counts for both of its rows, far from the origin as well, and copies are at distance 0."""
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(700, 6)) + 1000, rng.normal(size=(600, 6)) + 1001
    y[:50] = x[:50]
    of_x, of_y = (np.eye(3)[rng.integers(0, 3, len(part))] for part in (x, y))
    plain = np.sqrt(((x[:, None] - y[None]) ** 2).sum(-1))
    sums_x, sums_y = cluster._distance_sums(x, y, of_x, of_y)
    assert np.allclose(sums_x, plain @ of_y) and np.allclose(sums_y, plain.T @ of_x)
