"""Saved models: any number of them, any feature order, and dictionaries of any size."""

import json
import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import scoring
from cellarml.operators.labels import label_frame, with_labels
from cellarml.plans import scoring as plans
from cellarml.sources import model_store

from reference_tables import rows_of


def _tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("saved_models", "label_maps")]


def _reordered(models):
    """The same models saved with their features in reverse order."""
    n, k = F.col("num_features"), F.col("num_classes")
    weights = F.flatten(F.transform(F.sequence(F.lit(0), k - 2), lambda c: F.reverse(F.slice("weights", c * n + 1, n))))
    return models.withColumn("weights", weights).withColumn("feature_names", F.reverse("feature_names"))


def test_feature_order_of_a_model_counts(spark, small):
    saved, maps = _tables(spark, small)
    samples = spark.read.parquet(os.path.join(small, "wine_samples.parquet")).select("sample_id", *MEASUREMENTS).na.drop().limit(500).persist()
    wrong = saved.limit(1).withColumn("model_id", F.lit(1).cast("long")).withColumn("weights", F.slice("weights", 1, 3))
    ids = [r[0] for r in saved.select("model_id").collect()]
    named = samples.withColumn("model_id", F.element_at(F.array(*map(F.lit, [*ids, 1])), (F.col("sample_id") % (len(ids) + 1) + 1).cast("int")))
    results = []
    for models in (saved, _reordered(saved)):
        (one,) = model_store.load_stored_models(models, maps, [plans.DEFAULT_MODEL])
        results.append(rows_of(scoring.score(samples, one).select("sample_id", "prediction").collect()))
        table = model_store.scoring_table(models.union(wrong), maps, MEASUREMENTS)
        by_row = scoring.score_per_row_model(named, table, MEASUREMENTS)
        assert by_row.where("_known").count() == by_row.where("model_id != 1").count() < by_row.count()
        results.append(rows_of(by_row.select("sample_id", "_pred", "_grade").collect()))
        alone = {(r.sample_id, r._pred) for r in by_row.where(F.col("model_id") == plans.DEFAULT_MODEL).collect()}
        assert alone <= set(results[-2])
    assert results[0] == results[2] and results[1] == results[3]


def test_a_hundred_saved_models(spark, small, tmp_path):
    saved, maps = _tables(spark, small)
    copies = spark.range(20).select((F.col("id") * 10**10).alias("shift"))
    for name, table in (("saved_models", saved), ("label_maps", maps)):
        many = table.crossJoin(F.broadcast(copies)).withColumn("model_id", F.col("model_id") + F.col("shift")).drop("shift")
        many.write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(os.path.join(small, "wine_samples.parquet")).limit(300).write.parquet(str(tmp_path / "wine_samples.parquet"))
    got = plans.training_accuracy(spark, str(tmp_path)).collect()
    assert len(got) == 100
    by_original = {}
    for r in got:
        by_original.setdefault(r.model_id % 10**10, set()).add((r.rows, r.correct))
    assert len(by_original) == 5 and all(len(v) == 1 for v in by_original.values())


def test_dictionaries_of_many_grades(spark):
    rows = spark.range(20_000).select((F.col("id") / 4).alias(TARGET))
    labelled = with_labels(rows, label_frame(rows, TARGET), TARGET)
    assert labelled.select("label").distinct().count() == 20_000 and labelled.where("label is null").count() == 0


def test_models_from_directories(spark, small, tmp_path):
    saved, maps = _tables(spark, small)
    for row in saved.collect():
        path = str(tmp_path / str(row.model_id))
        about = {"class": row.model_class, "version": row.version, "numFeatures": row.num_features, "numClasses": row.num_classes}
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
        data = saved.where(F.col("model_id") == row.model_id).select(array_to_vector("weights").alias("weights"), "intercept", "threshold")
        data.coalesce(1).write.parquet(f"{path}/data")
    loaded = model_store.read_model_directories(spark, str(tmp_path))
    models = [{m.model_id: m for m in model_store.load_stored_models(table, maps)} for table in (saved, loaded)]
    assert len(models[0]) == 5 and models[0] == models[1]


def test_model_directories_may_have_any_name(spark, small, tmp_path):
    saved, maps = _tables(spark, small)
    row = saved.orderBy("model_id").first()
    for name in ("pivotLogisticModel", "second model"):
        about = {"class": row.model_class, "version": row.version, "numFeatures": row.num_features, "numClasses": row.num_classes}
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(str(tmp_path / name / "metadata"))
        saved.where(F.col("model_id") == row.model_id).select("weights", "intercept", "threshold").coalesce(1).write.parquet(str(tmp_path / name / "data"))
    loaded = model_store.read_model_directories(spark, str(tmp_path), {"pivotLogisticModel": row.model_id})
    models = {m.name: m for m in model_store.load_stored_models(loaded, maps)}
    assert models["pivotLogisticModel"] == model_store.load_stored_model(saved, row.model_id, maps)
    assert models["second model"].model_id is None and models["second model"].dictionary is None
