"""Metrics on a hand-checked case, label dictionaries and keyed splits."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from cellarml.operators import metrics, scoring
from cellarml.operators.labels import LabelDictionary, label_frame
from cellarml.operators.splits import assign_split
from cellarml.sources.model_store import LinearModel

PAIRS = [(0, 0), (0, 0), (0, 0), (1, 0), (1, 1), (3, 1), (0, 2), (1, 2)]


def pairs_df(spark):
    return spark.createDataFrame([(float(p), float(l)) for p, l in PAIRS], "prediction double, label double")


def test_hand_checked_metrics(spark):
    cells = metrics.confusion_cells(pairs_df(spark))
    assert sum(r["n"] for r in cells.collect()) == 8
    report = {r["class"]: r for r in metrics.class_report(cells).collect()}
    assert (report[0.0]["precision"], report[0.0]["recall"], report[0.0]["f1"]) == (0.75, 0.75, 0.75)
    assert math.isclose(report[1.0]["precision"], 1 / 3) and report[1.0]["recall"] == 0.5
    assert math.isclose(report[1.0]["f1"], 0.4)
    assert report[2.0]["f1"] == 0.0 and report[3.0]["support"] == 0
    s = metrics.summary(cells).first()
    assert s["accuracy"] == 0.5 and math.isclose(s["weighted_f1"], 0.475)
    assert math.isclose(s["rmse"], 1.118034, rel_tol=1e-6)
    assert math.isclose(s["weighted_recall"], s["accuracy"])


def test_metrics_equal_spark_evaluators(spark):
    df = pairs_df(spark)
    s = metrics.evaluate(df).first()
    for name, ours in [("accuracy", "accuracy"), ("f1", "weighted_f1"), ("weightedPrecision", "weighted_precision")]:
        theirs = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        assert math.isclose(s[ours], theirs, rel_tol=1e-12)


def test_label_ties_and_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (3.0,), (10.0,), (9.0,), (None,)], "q double")
    assert LabelDictionary.fit(df, "q").values == ("5.0", "10.0", "3.0", "9.0")
    frame = {r["value"]: (r["label"], r["n"]) for r in label_frame(df, "q").collect()}
    assert frame["5.0"] == (0.0, 2) and frame["9.0"] == (3.0, 1)


def test_unseen_and_out_of_range(spark):
    d = LabelDictionary(("6.0", "5.0"))
    df = spark.createDataFrame([(6.0, 0.0), (4.0, 7.0), (None, None)], "q double, p double")
    got = df.select(d.label_of("q").alias("l"), d.decode("p").alias("g")).collect()
    assert [(r["l"], r["g"]) for r in got] == [(0.0, "6.0"), (None, None), (None, None)]


def test_saved_dictionary_survives_shifted_frequencies(spark):
    """Train on grades 5,5,5,6,6,7 and score 6,6,6,5,5,7: a perfect model must score 1.0."""
    train = spark.createDataFrame([(g,) for g in (5.0, 5.0, 5.0, 6.0, 6.0, 7.0)], "quality double")
    test = spark.createDataFrame([(g, g) for g in (6.0, 6.0, 6.0, 5.0, 5.0, 7.0)], "quality double, x double")
    d = LabelDictionary.fit(train, "quality")
    grades = [float(v) for v in d.values]
    # margin_k = g_k * x - g_k^2 / 2 picks the grade nearest to x.
    model = LinearModel(1, len(grades), 1, ("x",), tuple(grades), tuple(-g * g / 2 for g in grades), d)
    scored = scoring.score(test, model, ["x"], target="quality")
    assert metrics.evaluate(scored).first()["accuracy"] == 1.0
    refitted = LabelDictionary.fit(test, "quality")
    wrong = scoring.score(test, model, ["x"]).withColumn("label", refitted.label_of("quality"))
    assert metrics.evaluate(wrong).first()["accuracy"] < 0.5


@settings(max_examples=10, deadline=None)
@given(keys=st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=60, unique=True),
       parts=st.integers(min_value=1, max_value=7))
def test_split_is_keyed(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    a = {r["id"]: r["split"] for r in assign_split(df, "id", (0.7, 0.3), seed=42).collect()}
    b = {r["id"]: r["split"] for r in assign_split(df.repartition(parts), "id", (0.7, 0.3), seed=42).collect()}
    assert a == b and set(a) == set(keys) and set(a.values()) <= {"train", "test"}


def test_split_rejects_null_key(spark):
    df = spark.createDataFrame([(1,), (None,)], "id long")
    try:
        assign_split(df, "id").collect()
    except Exception as e:
        assert "null" in str(e)
    else:
        raise AssertionError("a null key must be rejected")
