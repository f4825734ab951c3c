"""Deciding which model to use: the saved ones, or one fitted on newer samples."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import feature_array
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import metrics, models, scoring
from cellarml.operators.labels import LabelDictionary
from cellarml.operators.samples import usable_samples
from cellarml.plans.training import PIVOT_TOL, pivot_classes
from cellarml.sources import model_store
from cellarml.sources.model_store import LinearModel

#: Stands for the grade of a class that the model's dictionary doesn't have; it equals no grade.
NO_GRADE = -1.0


def compare_with_saved_models(
    spark: SparkSession, samples: DataFrame, models_path: str, label_maps: DataFrame, since: str, new_model_path: str,
    model_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fit a model on the samples measured before ``since`` (UTC) and judge it and all saved models on the later ones.

    The saved models are the directories below ``models_path``, whatever their names; ``model_ids`` says which
    model's dictionary in ``label_maps`` a named one uses.  Those of a wrong shape have no row and are listed
    by :func:`rejected_directories`.  The new model is saved at ``new_model_path``.  Every model's
    predictions are compared as grades, by its own dictionary.  ``chosen`` is the model with the highest
    weighted F1, on ties the one with the lowest number, then the first name, the new one last.
    """
    rows = usable_samples(samples)
    early = F.unix_seconds("measured_at") < F.unix_seconds(F.lit(f"{since}T00:00:00Z").cast("timestamp"))
    train = rows.where(early)
    dictionary = LabelDictionary.fit(train, TARGET)
    labelled = train.select(dictionary.label_of(TARGET).alias("label"), feature_array(MEASUREMENTS).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    later = rows.where(~early).select(F.col(TARGET).cast("double").alias("label"), *MEASUREMENTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = models.fit_pivot_logistic(labelled, pivot_classes(dictionary), tol=PIVOT_TOL).with_dictionary(dictionary)
        model_store.save_model(spark, new, new_model_path)
        out = [figures for block in _blocks(spark, models_path, label_maps, new, model_ids) for figures in _judged(later, block)]
    finally:
        labelled.unpersist()
        later.unpersist()
    best = min(out, key=lambda r: (-r[3], r[0] is None, not (r[0] or "").isdecimal(), int(r[0]) if (r[0] or "").isdecimal() else 0, r[0] or ""))
    return spark.createDataFrame(
        [(r[0] or "new", *r[1:], r is best) for r in out], "model string, rows bigint, accuracy double, weighted_f1 double, chosen boolean"
    )


def _well_shaped() -> Column:
    return F.size("weights") == (F.col("num_classes") - 1) * F.col("num_features")


def rejected_directories(spark: SparkSession, models_path: str) -> DataFrame:
    """``name`` and sizes of saved models whose weights don't fit their classes and features."""
    saved = model_store.read_model_directories(spark, models_path)
    return saved.where(~_well_shaped()).select("name", "num_classes", "num_features", F.size("weights").alias("weights"))


def _blocks(
    spark: SparkSession, path: str, label_maps: DataFrame, new: LinearModel, model_ids: Mapping[str, int] | None
) -> Iterator[list[tuple[str | None, LinearModel]]]:
    yield [(None, new)]
    saved = model_store.read_model_directories(spark, path, model_ids)
    for block in model_store.stored_model_blocks(saved.where(_well_shaped()), label_maps):
        yield [(m.name, m) for m in block]


def _judged(later: DataFrame, block: list[tuple[str | None, LinearModel]]) -> list[tuple[str | None, int, float, float]]:
    scored = scoring.with_predictions(later, {f"p{i}": m for i, (_, m) in enumerate(block)})
    grades = [
        F.struct(F.lit(i).alias("at"), F.coalesce(m.dictionary.decode(f"p{i}").cast("double") if m.dictionary else F.lit(None), F.lit(NO_GRADE)).alias("prediction"))
        for i, (_, m) in enumerate(block)
    ]
    each = scored.select("label", F.inline(F.array(*grades)))
    return [(block[r["at"]][0], r["rows"], r["accuracy"], r["weighted_f1"]) for r in metrics.evaluate(each, ["at"]).orderBy("at").collect()]
