"""Fitted models checked against independent solutions and their laws."""

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarml.layout import MEASUREMENTS
from cellarml.operators import scoring
from cellarml.plans import preparation, training
from cellarml.sources import model_store
from cellarml.sources.model_store import LinearModel


def newton_pivot(X, y, K, lam, iters=60):
    """Independent damped Newton solve of the pivot objective (class 0 pinned at zero)."""
    n, d = X.shape
    s = X.std(axis=0, ddof=1)
    W = np.zeros((K - 1, d))

    def obj(W):
        M = np.hstack([np.zeros((n, 1)), X @ W.T])
        mx = M.max(axis=1, keepdims=True)
        return ((mx[:, 0] + np.log(np.exp(M - mx).sum(axis=1))) - M[np.arange(n), y]).mean() + lam / 2 * ((W * s) ** 2).sum()

    for _ in range(iters):
        M = np.hstack([np.zeros((n, 1)), X @ W.T])
        M -= M.max(axis=1, keepdims=True)
        P = np.exp(M)
        P /= P.sum(axis=1, keepdims=True)
        Y = np.zeros((n, K))
        Y[np.arange(n), y] = 1
        g = ((P - Y)[:, 1:].T @ X) / n + lam * W * s**2
        Pk = P[:, 1:]
        H = np.zeros(((K - 1) * d, (K - 1) * d))
        for a in range(K - 1):
            for b in range(K - 1):
                w = Pk[:, a] * ((a == b) - Pk[:, b])
                H[a * d:(a + 1) * d, b * d:(b + 1) * d] = (X * w[:, None]).T @ X / n
        H += lam * np.diag(np.tile(s**2, K - 1))
        step = np.linalg.solve(H, g.ravel()).reshape(K - 1, d)
        t, f0 = 1.0, obj(W)
        while obj(W - t * step) > f0 - 1e-4 * t * (g.ravel() @ step.ravel()) and t > 1e-12:
            t /= 2
        W = W - t * step
        if np.abs(g).max() < 1e-13:
            break
    return W, obj(W), s


def test_pivot_matches_newton(spark, small):
    parts, dictionary = training.split_rows(spark, small)
    try:
        rows = parts.where("split = 'train'").select("label", "features").collect()
    finally:
        parts.unpersist()
    X = np.array([r["features"] for r in rows])
    y = np.array([int(r["label"]) for r in rows])
    K = training.pivot_classes(dictionary)
    W, best, s = newton_pivot(X, y, K, 0.3)
    got = training.logreg_pivot(spark, small).collect()
    Ws = np.zeros_like(W)
    for r in got:
        Ws[r["class"] - 1, MEASUREMENTS.index(r["feature"])] = r["weight"]
    n = len(y)
    M = np.hstack([np.zeros((n, 1)), X @ Ws.T])
    mx = M.max(axis=1, keepdims=True)
    f = ((mx[:, 0] + np.log(np.exp(M - mx).sum(axis=1))) - M[np.arange(n), y]).mean() + 0.15 * ((Ws * s) ** 2).sum()
    assert (f - best) / best < 1e-5
    scale = np.abs(W * s).max(axis=1)
    assert (np.abs((Ws - W) * s).max(axis=1) <= 1e-3 * scale + 1e-12).all()


def test_elastic_net_sets_zeros(spark, small):
    got = training.logreg_elastic_net(spark, small).collect()
    coefs = [r["value"] for r in got if r["term"] != "intercept"]
    intercepts = [r["value"] for r in got if r["term"] == "intercept"]
    assert any(c == 0.0 for c in coefs)
    assert abs(sum(intercepts)) < 1e-9


def majority_share(spark, small, weights):
    parts, _ = training.split_rows(spark, small, weights)
    try:
        test = parts.where("split = 'test'")
        counts = [r["count"] for r in test.groupBy("label").count().collect()]
    finally:
        parts.unpersist()
    return max(counts) / sum(counts)


def test_tree_and_forest_beat_majority(spark, small):
    share = majority_share(spark, small, (0.7, 0.3))
    for fn in (training.decision_tree, training.random_forest):
        r = fn(spark, small).first()
        assert r["accuracy"] >= share - 0.01
        assert r["train_rows"] > 0 and r["test_rows"] > 0


def test_gbt_rmse_below_spread(spark, small):
    r = training.gbt_regressor(spark, small).first()
    parts, _ = training.split_rows(spark, small, (0.7, 0.3))
    try:
        sd = parts.where("split = 'test'").agg(F.stddev_samp("quality")).first()[0]
    finally:
        parts.unpersist()
    assert r["rmse"] < sd
    assert 0.0 <= r["rounded_accuracy"] <= 1.0


def test_leaf_profile_laws(spark, small):
    prof = training.tree_leaf_profile(spark, small).collect()
    parts, _ = training.split_rows(spark, small, (0.7, 0.3))
    try:
        test = parts.where("split = 'test'").select(*MEASUREMENTS).cache()
        n = test.count()
        per_tree = {}
        for r in prof:
            per_tree[r["tree"]] = per_tree.get(r["tree"], 0) + r["rows"]
        assert len(per_tree) == 20 and all(v == n for v in per_tree.values())
        # Each rule selects exactly the rows routed to its leaf.
        for r in [p for p in prof if p["tree"] == 0]:
            assert test.where(F.expr(r["rule"])).count() == r["rows"]
    finally:
        parts.unpersist()


def test_tune_grid_ranks(spark, small):
    rows = training.tune_grid(spark, small).collect()
    assert len(rows) == 24 and sorted(r["rank"] for r in rows) == list(range(1, 25))
    assert len({r["candidate_id"] for r in rows}) == 24
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["validation_f1"] == max(r["validation_f1"] for r in rows)


def test_model_bundle_round_trip(spark, small, tmp_path):
    models = model_store.load_stored_models(
        spark.read.parquet(os.path.join(small, "saved_models.parquet")),
        spark.read.parquet(os.path.join(small, "label_maps.parquet")),
    )
    m = models[0]
    path = str(tmp_path / "bundle")
    model_store.save_model(spark, m, path)
    with pytest.raises(Exception):
        model_store.save_model(spark, m, path)
    model_store.save_model(spark, m, path, overwrite=True)
    back = model_store.load_model(spark, path)
    assert back.weights == m.weights and back.dictionary.values == m.dictionary.values
    assert back.feature_names == m.feature_names


def test_wrong_shape_is_refused(spark):
    # A made-up stored model with one weight missing.
    bad = spark.createDataFrame(
        [(9, "logistic_pivot", "1.0", 2, 3, [0.1, 0.2, 0.3], 0.0, None, ["x", "y"])],
        "model_id long, model_class string, version string, num_features int, num_classes int, "
        "weights array<double>, intercept double, threshold double, feature_names array<string>",
    )
    with pytest.raises(model_store.ModelShapeError):
        model_store.load_stored_model(bad, 9)
    assert model_store.pivot_weight_rows(bad).count() == 0


def test_approximate_sketches(spark, small):
    from reference_tables import duck

    con = duck(small)
    est = {r["feature"]: r["distinct_estimate"] for r in preparation.feature_distinct_approx(spark, small).collect()}
    for c in MEASUREMENTS + ["quality"]:
        exact = con.execute(
            f"SELECT count(DISTINCT CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END) FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples)"
        ).fetchone()[0]
        if exact <= 100:
            assert est[c] == exact
        else:
            assert abs(est[c] - exact) <= 0.05 * exact
    qs = {r["feature"]: r for r in preparation.feature_quantiles_approx(spark, small).collect()}
    vectors = np.array([r["features"] for r in preparation.assemble_features(spark, small).collect()])
    n = len(vectors)
    for j, c in enumerate(MEASUREMENTS):
        col = vectors[:, j]
        for p, name in [(0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = qs[c][name]
            assert (col < v).sum() <= (p + 0.001) * n and (col <= v).sum() >= (p - 0.001) * n


def _enet_objective(X, y, K, B, b, lam, alpha, s):
    M = X @ B.T + b
    mx = M.max(axis=1, keepdims=True)
    ce = ((mx[:, 0] + np.log(np.exp(M - mx).sum(axis=1))) - M[np.arange(len(y)), y]).mean()
    G = B * s
    return ce + lam * (alpha * np.abs(G).sum() + (1 - alpha) / 2 * (G**2).sum())


def test_elastic_net_reaches_minimum(spark, small):
    parts, dictionary = training.split_rows(spark, small)
    try:
        rows = parts.where("split = 'train'").select("label", "features").collect()
    finally:
        parts.unpersist()
    X = np.array([r["features"] for r in rows])
    y = np.array([int(r["label"]) for r in rows])
    K, lam, alpha = len(dictionary), 0.01, 0.8
    s = X.std(axis=0, ddof=1)
    Z = X / s
    # Independent accelerated proximal gradient on standardised weights; intercepts unpenalised.
    G = np.zeros((K, X.shape[1]))
    b = np.zeros(K)
    Gy, by, t = G.copy(), b.copy(), 1.0
    Y = np.zeros((len(y), K))
    Y[np.arange(len(y)), y] = 1
    step = 1.0 / (0.5 * np.linalg.norm(Z, 2) ** 2 / len(y) + 1.0 + lam)
    for _ in range(20000):
        M = Z @ Gy.T + by
        M -= M.max(axis=1, keepdims=True)
        P = np.exp(M)
        P /= P.sum(axis=1, keepdims=True)
        gG = (P - Y).T @ Z / len(y) + lam * (1 - alpha) * Gy
        gb = (P - Y).mean(axis=0)
        Gn = Gy - step * gG
        Gn = np.sign(Gn) * np.maximum(np.abs(Gn) - step * lam * alpha, 0.0)
        bn = by - step * gb
        tn = (1 + np.sqrt(1 + 4 * t * t)) / 2
        Gy, by = Gn + (t - 1) / tn * (Gn - G), bn + (t - 1) / tn * (bn - b)
        G, b, t = Gn, bn, tn
    best = _enet_objective(X, y, K, G / s, b, lam, alpha, s)
    got = training.logreg_elastic_net(spark, small).collect()
    B = np.zeros((K, X.shape[1]))
    bs = np.zeros(K)
    for r in got:
        if r["term"] == "intercept":
            bs[r["class"]] = r["value"]
        else:
            B[r["class"], MEASUREMENTS.index(r["term"])] = r["value"]
    ours = _enet_objective(X, y, K, B, bs, lam, alpha, s)
    assert ours <= best * (1 + 1e-4)
    assert best <= ours * (1 + 1e-3)


def test_networks_not_below_majority(spark, small):
    share = majority_share(spark, small, (0.7, 0.3))
    for fn in (training.mlp_classifier, training.mlp_classifier_scaled):
        r = fn(spark, small).first()
        assert r["accuracy"] >= share - 0.01
        assert 0.0 <= r["weighted_f1"] <= 1.0


def test_model_comparison_law(spark, small):
    share = majority_share(spark, small, (0.7, 0.3))
    rows = training.model_comparison(spark, small).collect()
    assert {r["model"] for r in rows} == set(training.COMPARED_FAMILIES)
    assert len({r["rows"] for r in rows}) == 1
    for r in rows:
        assert r["accuracy"] >= share - 0.01, r["model"]


def test_compared_families_are_fitted_at_once(spark, small, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def scores(parts, dictionary, family):
        if family in training.COMPARED_FAMILIES[-2:]:
            together.wait()
        return parts.selectExpr("label", "label prediction")

    monkeypatch.setattr(training, "_family_scores", scores)
    rows = training.model_comparison(spark, small).collect()
    assert [r["model"] for r in rows] == list(training.COMPARED_FAMILIES)
    assert {r["accuracy"] for r in rows} == {1.0}


def test_rank_follows_metric_direction():
    results = [
        ({"candidate_id": 1}, 0.5, 1.2, None),
        ({"candidate_id": 2}, 0.7, 1.5, None),
        ({"candidate_id": 3}, 0.7, 0.9, None),
        ({"candidate_id": 4}, None, None, None),
    ]
    assert [r[0]["candidate_id"] for r in training._rank(results, "f1")] == [2, 3, 1, 4]
    assert [r[0]["candidate_id"] for r in training._rank(results, "rmse")] == [3, 1, 2, 4]


def _spread_rows(spark):
    many = 4 * spark.sparkContext.defaultParallelism
    rows = spark.range(100).selectExpr("double(id % 3) label", "double(id % 3) quality", *[f"double(id) {c}" for c in MEASUREMENTS])
    return rows.withColumn("features", F.array(*MEASUREMENTS)).repartition(many)


def test_candidates_are_scored_as_single_models_are(spark):
    rows = _spread_rows(spark)
    zero = (0.0,) * len(MEASUREMENTS)
    flat = LinearModel(1, 3, len(MEASUREMENTS), tuple(MEASUREMENTS), zero * 3)
    sloped = LinearModel(2, 3, len(MEASUREMENTS), tuple(MEASUREMENTS), zero + (0.1,) * 11 + (0.2,) * 11, (40.0, 20.0, 0.0))
    both = scoring.predictions_by_model(rows, [flat, sloped], MEASUREMENTS, ["fixed_acidity"])
    got = {(r.model, r.fixed_acidity): r.prediction for r in both.collect()}
    want = {(i, r.fixed_acidity): r.prediction for i, m in enumerate([flat, sloped]) for r in scoring.score(rows, m).collect()}
    assert got == want and {p for (i, _), p in got.items() if i == 1} == {0.0, 2.0}
    assert "mapinpandas" in both._jdf.queryExecution().toString().lower()
