"""Detection: standardization, quantile labels, PCA, isolation forest and LOF
against short NumPy versions of their definitions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainsift.operators import detect, forest, lof


def _frame(spark, x: np.ndarray, chains=None, keys=None):
    n, d = x.shape
    cols = [f"f{i}" for i in range(d)]
    pdf = pd.DataFrame(x, columns=cols)
    pdf.insert(0, "user_address", keys if keys is not None else [f"a{i:05d}" for i in range(n)])
    pdf.insert(0, "chain", chains if chains is not None else ["c"] * n)
    return spark.createDataFrame(pdf), cols


def test_standardize_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 5, 0] + [0, 3, 7]
    df, cols = _frame(spark, x)
    got = detect.standardize(df, cols).toPandas().sort_values("user_address")
    exp = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    exp[:, 2] = 0.0
    assert np.allclose(got[cols].to_numpy(), exp, atol=1e-12)


@pytest.mark.parametrize("n", [1, 2, 7, 101, 5000])
def test_interpolated_quantile_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    # Heavy ties: values drawn from a few levels.
    v = rng.integers(0, 12, size=n).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"chain": "c", "v": v}))
    got = detect.interpolated_quantile(df, "v", 0.99, ["chain"], accuracy=100).collect()[0]
    assert got["n"] == n
    assert got["quantile"] == pytest.approx(np.percentile(v, 99))


def test_quantile_of_continuous_values_with_tight_sketch(spark):
    rng = np.random.default_rng(3)
    v = rng.exponential(size=20000)
    df = spark.createDataFrame(pd.DataFrame({"chain": "c", "v": v}))
    got = detect.interpolated_quantile(df, "v", 0.99, ["chain"], accuracy=50).collect()[0]
    assert got["quantile"] == pytest.approx(np.percentile(v, 99), rel=1e-12)


def test_label_ties_at_threshold_are_inliers(spark):
    pdf = pd.DataFrame({"chain": "c", "user_address": [f"a{i}" for i in range(50)], "score": 1.0})
    labelled = detect.label_by_threshold(spark.createDataFrame(pdf)).toPandas()
    assert (labelled.label == 1).all()


def test_label_flags_strictly_above(spark):
    scores = np.arange(201, dtype=float)
    pdf = pd.DataFrame({"chain": "c", "user_address": [f"a{i}" for i in range(201)], "score": scores})
    labelled = detect.label_by_threshold(spark.createDataFrame(pdf)).toPandas()
    threshold = np.percentile(scores, 99)
    assert labelled.threshold.iloc[0] == pytest.approx(threshold)
    assert set(labelled[labelled.label == -1].score) == set(scores[scores > threshold])
    assert (labelled.label == -1).sum() <= detect.max_outliers(201)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5))
    df, cols = _frame(spark, x)
    got = detect.pca_project(df, cols, 2, ["chain"]).toPandas().sort_values("user_address")
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc)
    for j, pc in zip(np.argsort(vals)[::-1][:2], ["pc1", "pc2"]):
        w = vecs[:, j]
        w = -w if w[np.argmax(np.abs(w))] < 0 else w
        assert np.allclose(got[pc].to_numpy(), xc @ w, atol=1e-8)
    assert abs(got.pc1.mean()) < 1e-9
    assert abs(np.corrcoef(got.pc1, got.pc2)[0, 1]) < 1e-8


def _forest_scores(spark, df, cols, **kw):
    model = forest.fit_isolation_forest(df, cols, **kw)
    return forest.isolation_scores(df, model, cols).toPandas().sort_values(["chain", "user_address"])


def test_forest_flags_planted_outliers_and_is_repeatable(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 4))
    x[:3] += 12.0  # three rows far outside the rest
    chains = ["c1"] * 1000 + ["c2"] * 500
    df, cols = _frame(spark, x, chains=chains)
    a = _forest_scores(spark, df, cols, trees=50)
    b = _forest_scores(spark, df.repartition(7).sortWithinPartitions(F.rand(9)), cols, trees=50)
    assert np.allclose(a.score.to_numpy(), b.score.to_numpy())
    assert ((a.score > 0) & (a.score < 1)).all()
    planted = a[a.user_address.isin(["a00000", "a00001", "a00002"])]
    assert (planted.score > a.score.quantile(0.99)).all()


def test_forest_equal_vectors_equal_scores_and_tiny_groups(spark):
    x = np.vstack([np.zeros((20, 2)), np.ones((20, 2)), [[5.0, 5.0]]])
    chains = ["c"] * 41
    df, cols = _frame(spark, x, chains=chains)
    one, _ = _frame(spark, np.array([[1.0, 2.0]]), chains=["solo"])
    scores = _forest_scores(spark, df.unionByName(one), cols, trees=20)
    c = scores[scores.chain == "c"]
    assert c.iloc[:20].score.nunique() == 1
    assert c.iloc[20:40].score.nunique() == 1
    assert scores[scores.chain == "solo"].score.iloc[0] == 0.5


def _brute_lof(x: np.ndarray, ids: list[str], k: int) -> np.ndarray:
    n = len(x)
    k = min(k, n - 1)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    order = np.argsort(ids)
    rank_of = np.empty(n, dtype=int)
    rank_of[order] = np.arange(n)
    nbrs = []
    for i in range(n):
        cand = [j for j in range(n) if j != i]
        cand.sort(key=lambda j: (d[i, j], rank_of[j]))
        nbrs.append(cand[:k])
    kdist = np.array([d[i, nbrs[i][-1]] for i in range(n)])
    lrd = np.array([1.0 / (np.mean([max(kdist[o], d[i, o]) for o in nbrs[i]]) + 1e-10) for i in range(n)])
    return np.array([np.mean(lrd[nbrs[i]]) / lrd[i] for i in range(n)])


@pytest.mark.parametrize("block_size", [2048, 16])
def test_exact_lof_matches_brute_force(spark, block_size):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(60, 3)), 1)
    x[5] = x[6]  # a duplicate vector
    x[0] = [6.0, 6.0, 6.0]
    keys = [f"a{i:03d}" for i in range(60)]
    df, cols = _frame(spark, x, keys=keys)
    got = lof.local_outlier_factor(df, cols, k=5, block_size=block_size).toPandas().sort_values("user_address")
    assert np.allclose(got.lof.to_numpy(), _brute_lof(x, keys, 5), rtol=1e-9)
    assert got.lof.idxmax() == got.index[got.user_address == "a000"][0]


def test_lof_single_row_and_approximate_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(80, 3))
    df, cols = _frame(spark, x)
    one, _ = _frame(spark, np.array([[0.0, 0.0, 0.0]]), chains=["solo"])
    got = lof.local_outlier_factor(df.unionByName(one), cols, k=10, approximate=True).toPandas()
    assert len(got) == 81
    assert got[got.chain == "solo"].lof.iloc[0] == 1.0
    assert got.lof.notna().all()


def test_approximate_lof_tracks_exact(spark, sf001):
    from chainsift import schemas
    from chainsift.operators import features
    from chainsift.session import materialize
    from chainsift.sources.tables import read_source

    z = detect.standardize(features.address_features(read_source(spark, sf001, "transactions")))
    rows = materialize(z.select("chain", "user_address", *schemas.FEATURES))
    ex = lof.exact_neighbours(rows, schemas.FEATURES, "user_address", ["chain"], 100)
    ap = lof.approx_neighbours(rows, schemas.FEATURES, "user_address", ["chain"], 100)
    found = ex.join(ap.select("chain", "q", "o"), ["chain", "q", "o"], "left_semi").count()
    assert found / ex.count() >= 0.9
    exact = lof.lof_from_neighbours(ex, rows, "user_address", ["chain"]).toPandas()
    approx = lof.lof_from_neighbours(ap, rows, "user_address", ["chain"]).toPandas()
    both = exact.merge(approx, on=["chain", "user_address"])
    assert both[["lof_x", "lof_y"]].rank().corr().iloc[0, 1] >= 0.95


def _bytes_kept(spark) -> int:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def _lof_bytes_per_neighbour(spark, **options) -> float:
    x = np.random.default_rng(8).normal(size=(600, 3))
    df, cols = _frame(spark, x, keys=[f"{i:0200d}" for i in range(600)])
    before = _bytes_kept(spark)
    assert lof.local_outlier_factor(df, cols, k=50, **options).count() == 600
    return (_bytes_kept(spark) - before) / (600 * 50)


def test_exact_lof_keeps_a_few_bytes_per_neighbour(spark):
    assert _lof_bytes_per_neighbour(spark, block_size=100) < 40


def test_approximate_lof_keeps_a_few_bytes_per_neighbour(spark):
    assert _lof_bytes_per_neighbour(spark, approximate=True) < 40


def test_approximate_neighbours_with_many_pivots(spark):
    x = np.random.default_rng(9).normal(size=(2000, 3))
    df, cols = _frame(spark, x, keys=[f"a{i:04d}" for i in range(2000)])
    exact = lof.exact_neighbours(df, cols, "user_address", ["chain"], 10)
    approx = lof.approx_neighbours(df, cols, "user_address", ["chain"], 10, cell_size=50)
    assert approx.where("q = o").count() == 0
    assert exact.join(approx, ["q", "o"], "left_semi").count() >= 0.9 * exact.count()


def test_exact_lof_with_more_copies_than_neighbours(spark):
    x = np.round(np.random.default_rng(10).normal(size=(90, 3)), 1)
    x[20:60] = x[20]
    keys = [f"a{i:03d}" for i in range(90)]
    df, cols = _frame(spark, x, keys=keys)
    got = lof.local_outlier_factor(df, cols, k=5, block_size=32).toPandas().sort_values("user_address")
    assert np.allclose(got.lof.to_numpy(), _brute_lof(x, keys, 5), rtol=1e-9)


def test_lof_keeps_no_lists_of_neighbours(spark):
    x = np.random.default_rng(11).normal(size=(600, 3))
    df, cols = _frame(spark, x, keys=[f"{i:03d}" for i in range(600)])
    kept = []
    for k in (10, 210):
        before = _bytes_kept(spark)
        assert lof.local_outlier_factor(df, cols, k=k).count() == 600
        kept.append(_bytes_kept(spark) - before)
    assert kept[1] - kept[0] < 600 * 200


def test_a_chain_is_searched_in_few_blocks(spark):
    rows = spark.range(600).selectExpr("0L AS block", "id", "array(cast(id AS double)) AS x")
    found = lof._search(rows, rows, 3, 50)
    assert found.rdd.getNumPartitions() == 4
    assert {r["q"]: r["o"] for r in found.collect()} == {
        i: [i - 1, i + 1, i - 2] if 1 < i < 599 else [0, 2, 3] if i == 1 else [1, 2, 3] if i == 0 else [598, 597, 596] for i in range(600)
    }
