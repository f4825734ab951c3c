"""Jobs that judge models and requests, each compared with a plain computation in NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.plans import monitoring, standing, trust
from cellarml.plans.scoring import DEFAULT_MODEL
from cellarml.sources.model_store import LinearModel

M = list(MEASUREMENTS)


@pytest.fixture(scope="module")
def tables(small):
    """The stored tables: samples and log rows once each, requests as first received."""
    read = lambda name: pd.read_parquet(f"{small}/{name}.parquet")
    requests = read("score_requests").sort_values("received_at", kind="stable").drop_duplicates("request_id")
    return {
        "samples": read("wine_samples").drop_duplicates("sample_id").dropna(subset=M), "requests": requests, "models": read("saved_models"),
        "maps": read("label_maps").drop_duplicates(["model_id", "label"]), "log": read("prediction_log").drop_duplicates("log_id"),
    }


def probabilities(tables, rows):
    model = tables["models"].set_index("model_id").loc[DEFAULT_MODEL]
    margins = rows[M].to_numpy() @ np.vstack([np.zeros(len(M)), np.reshape(model.weights, (-1, len(M)))]).T
    terms = np.exp(margins - margins.max(axis=1, keepdims=True))
    return terms / terms.sum(axis=1, keepdims=True)


def grades(tables):
    maps = tables["maps"][tables["maps"].model_id == DEFAULT_MODEL]
    return {int(label): value for label, value in zip(maps.label, maps.value)}


def test_prediction_sets(spark, small, tables):
    names = grades(tables)
    samples = tables["samples"].dropna(subset=[TARGET])
    validation = samples[samples.dataset == "validation"]
    classes = {value: k for k, value in names.items()}
    scores = sorted(p[classes[str(q)]] if str(q) in classes else 0.0 for p, q in zip(probabilities(tables, validation), validation[TARGET]))
    rank = (len(scores) + 1) // 10
    limit = scores[rank - 1] if rank else 0.0
    requests = tables["requests"].dropna(subset=M)
    expected = {r: [names[k] for k in np.argsort(-p, kind="stable") if p[k] >= limit * (1 - 1e-12) and k in names] for r, p in zip(requests.request_id, probabilities(tables, requests))}
    assert {r.request_id: r.grades for r in trust.prediction_sets(spark, small).collect()} == expected
    assert trust.prediction_set_coverage(spark, small).first().covered > 0.8
    with pytest.raises(ValueError, match="missing"):
        trust.prediction_sets(spark, small, skip_missing=False)


def test_calibration_is_the_best_rising_function(spark):
    generator = np.random.default_rng(2)
    confidence = np.round(generator.random(300), 2)
    right = (generator.random(300) < confidence**2).astype(float)
    blocks = []
    for c in np.unique(confidence):
        blocks.append([c, right[confidence == c].sum(), (confidence == c).sum()])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            _, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], blocks[-1][1] + total, blocks[-1][2] + n]
    value = lambda x: ([b[1] / b[2] for b in blocks if b[0] <= x] or [blocks[0][1] / blocks[0][2]])[-1]
    fitted = trust.Calibration(spark.createDataFrame(list(zip(confidence.tolist(), right.tolist())), "confidence double, right double"))
    asked = [-1.0, 0.0, 0.005, *np.unique(confidence).tolist(), 0.5555, 2.0]
    got = fitted.apply(spark.createDataFrame([(x,) for x in asked], "confidence double")).collect()
    assert [r.probability for r in got] == pytest.approx([value(r.confidence) for r in got])
    nothing = trust.Calibration(spark.createDataFrame([], "confidence double, right double"))
    assert nothing.apply(spark.createDataFrame([(0.5,)], "confidence double")).first().probability is None


def test_recalibrated_requests_keep_their_order(spark, small, tables):
    got = trust.recalibrated_probabilities(spark, small).toPandas().sort_values("confidence")
    assert len(got) == len(tables["requests"].dropna(subset=M)) and (got.probability.diff().dropna() >= 0).all()
    assert {r.stage for r in trust.calibration_error(spark, small).collect()} == {"before", "after"}


def test_unusual_requests(spark, small, tables):
    train = tables["samples"][tables["samples"].dataset == "training"][M].to_numpy()
    inverse = np.linalg.inv(np.cov(train, rowvar=False))
    distance = lambda x: np.sqrt(np.einsum("ij,jk,ik->i", x - train.mean(axis=0), inverse, x - train.mean(axis=0)))
    requests, known = tables["requests"].dropna(subset=M), distance(train)
    expected = dict(zip(requests.request_id, distance(requests[M].to_numpy())))
    got = trust.unusual_requests(spark, small).collect()
    assert {r.request_id: r.distance for r in got} == pytest.approx(expected, rel=1e-6)
    assert all(abs(r.rarity - (known >= r.distance).mean()) < 2 / len(known) and r.unusual == (r.rarity < 0.001) for r in got)


def test_training_samples_without_inverse_covariance_fail(spark):
    same = spark.createDataFrame([(float(i),) * len(M) for i in range(9)], ", ".join(f"{c} double" for c in M))
    with pytest.raises(ValueError, match="covariance"):
        trust._distance(same)


def test_model_in_force(spark, small, tables):
    models = sorted((m.saved_at, m.model_id) for m in tables["models"].itertuples())
    saved_at = {model: at for at, model in models}
    expected = {}
    for r in tables["requests"].itertuples():
        asked = None if pd.isna(r.model_id) else int(r.model_id)
        at, newest = max(((at, m) for at, m in models if at <= r.received_at), default=(None, None))
        finding = "not_asked" if asked is None else "unknown" if asked not in saved_at else "not_yet_saved" if saved_at[asked] > r.received_at else "current" if asked == newest else "older"
        expected[r.request_id] = (asked, newest, None if at is None else (r.received_at - at) // pd.Timedelta(seconds=1), finding)
    got = standing.model_in_force(spark, small).collect()
    assert {r.request_id: (r.requested, r.in_force, r.age_seconds, r.finding) for r in got} == expected and len(got) == len(expected)


def test_accuracy_change_points(spark, small, tables):
    expected = {}
    for model, rows in tables["log"].dropna(subset=["label"]).groupby("model_id"):
        rows = rows.sort_values(["scored_at", "log_id"])
        right, n = (rows.label == rows.prediction).to_numpy().astype(int), len(rows)
        if n < 2:
            continue
        excess = [int(c) * n - t * int(right.sum()) for t, c in enumerate(right.cumsum()[:-1], 1)]
        t, a = excess.index(max(excess)) + 1, right.mean()
        strength = max(excess) / n / np.sqrt(n * a * (1 - a)) if 0 < a < 1 else 0.0
        expected[model] = (n, right[:t].mean(), right[t:].mean(), strength, rows.scored_at.iloc[t])
    got = {r["model_id"]: r for r in standing.accuracy_change_points(spark, small).collect()}
    assert got.keys() == expected.keys()
    for model, (n, before, after, strength, at) in expected.items():
        r = got[model]
        assert (r["rows"], r["before"], r["after"], r["strength"]) == pytest.approx((n, before, after, strength))
        assert pd.Timestamp(r["changed_at"]).timestamp() == pytest.approx(at.timestamp())


def test_interval_matches_drawing_samples():
    generator = np.random.default_rng(3)
    truth = generator.integers(0, 3, 400)
    said = [np.where(generator.random(400) < share, truth, generator.integers(0, 4, 400)) for share in (0.7, 0.5)]
    cells = pd.DataFrame({"grade": truth, "grade_a": said[0], "grade_b": said[1]}).value_counts().reset_index(name="n").assign(a=0, b=1).astype({"grade": str, "grade_a": str, "grade_b": str})

    def f1(at, predicted):
        t, p = truth[at], predicted[at]
        return sum(2 * ((t == c) & (p == c)).sum() * (t == c).sum() / ((t == c).sum() + (p == c).sum()) for c in np.unique(t)) / len(t)

    draws = [f1(at, said[0]) - f1(at, said[1]) for at in (generator.integers(0, 400, 400) for _ in range(3000))]
    got, (low, high) = standing._interval(cells).iloc[0], np.quantile(draws, [0.025, 0.975])
    assert got.difference == pytest.approx(f1(np.arange(400), said[0]) - f1(np.arange(400), said[1]))
    assert abs(got.low - low) < (high - low) / 10 and abs(got.high - high) < (high - low) / 10


def test_model_differences(spark, small, tables):
    got = standing.model_difference_interval(spark, small).collect()
    assert len(got) == 10 and all(r.model_a < r.model_b and r.low <= r.high for r in got)
    assert got == standing.model_difference_interval(spark, small).collect()


def test_shuffled_measurements_are_counted_in_batches(spark):
    names = tuple(MEASUREMENTS)
    model = LinearModel(1, 2, len(names), names, (0.0,) * len(names) + (1.0,) + (0.0,) * (len(names) - 1))
    values = lambda first: F.struct(*[F.lit(first if c == names[0] else 5.0).alias(c) for c in names])
    pairs = spark.range(0, 1000, 1, 2).select(F.lit(1).alias("label"), values(1.0).alias("own"), values(-1.0).alias("next"))
    counted = monitoring.correct_if_shuffled(pairs, model).collect()
    assert len(counted) == 2 * (len(names) + 1) and {r.feature for r in counted} == {None, *names}
    assert all(r.rows == 500 and r.right == (0 if r.feature == names[0] else 500) for r in counted)
