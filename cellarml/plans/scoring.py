"""Scoring samples with saved linear models, and reports on the scored rows.

The model is read from the stored older layout together with its dictionary (the layout has
none of its own), compiled into literal expressions, and applied in one narrow projection
over the distinct usable samples.  Metrics reduce the scored rows to confusion cells once.
"""

from __future__ import annotations

import os
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import feature_array, grade_text
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import metrics
from cellarml.operators import samples as smp
from cellarml.operators import scoring
from cellarml.operators.splits import assign_split
from cellarml.sources import model_store
from cellarml.sources.tables import new_job_folder, read_table

# The model the single-model reports use.
DEFAULT_MODEL = 3100000101


def stored_model(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> model_store.LinearModel:
    return model_store.load_stored_model(
        read_table(spark, folder, "saved_models"), model_id, read_table(spark, folder, "label_maps")
    )


def scored_samples(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Distinct usable samples (grade optional) with ``prediction`` and ``label`` under the model."""
    model = stored_model(spark, folder, model_id)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"), target=None)
    return scoring.score(rows, model, target=TARGET)


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every usable sample beside its true class index."""
    return scored_samples(spark, folder).select("sample_id", "prediction", "label")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Scored samples projected to feature vector, true class and predicted class."""
    return scored_samples(spark, folder).select(
        "sample_id", feature_array(MEASUREMENTS).alias("features"), "label", "prediction"
    )


def class_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Raw margin of every class for every usable sample."""
    model = stored_model(spark, folder)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"), target=None)
    with_m = rows.select("sample_id", scoring.margins(model).alias("m"))
    return scoring.class_rows(with_m, "sample_id", F.col("m"), "margin")


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities (softmax of margins) for every usable sample."""
    model = stored_model(spark, folder)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"), target=None)
    return scoring.class_probability_rows(rows, "sample_id", model)


def score_with_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted grade beside the measured grade for every usable sample."""
    model = stored_model(spark, folder)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"), target=None)
    scored = scoring.score(rows.select("sample_id", TARGET, *MEASUREMENTS), model)
    out = scored.select(
        "sample_id", model.dictionary.decode("prediction").alias("predicted_grade"),
        grade_text(TARGET).alias("actual_grade"),
    )
    match = F.when(
        F.col("predicted_grade").isNotNull() & F.col("actual_grade").isNotNull(),
        F.col("predicted_grade") == F.col("actual_grade"),
    )
    return out.withColumn("match", match)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, test error and weighted F1 of the model on the keyed 10% holdout."""
    rows = assign_split(scored_samples(spark, folder), "sample_id", (0.9, 0.1), seed=42)
    s = metrics.evaluate(rows.where(F.col("split") == "test"))
    return s.select("rows", "accuracy", "test_error", "weighted_f1")


def metrics_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the model for the training, validation and test files."""
    s = metrics.evaluate(scored_samples(spark, folder), ["dataset"])
    return s.select("dataset", "rows", "accuracy", "weighted_f1")


def metrics_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the model per producer.

    One producer holds a large share of the rows; the grouping is a partial aggregate, so the
    hot producer is pre-counted within every input partition and only one row per producer
    per partition crosses the shuffle.
    """
    counts = scored_samples(spark, folder).where(F.col("label").isNotNull()).groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("rows"))


def training_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of every saved model on the samples filed as training data.

    A block of models is compiled into the same projection and counted in one global aggregate, so the
    samples are read once for each block however many models it has.
    """
    rows = smp.usable_samples(
        read_table(spark, folder, "wine_samples").where(F.col("dataset") == "training"), target=None
    ).select(TARGET, *MEASUREMENTS)
    out = []
    for models in _model_blocks(spark, folder):
        scored = scoring.with_predictions(rows, {f"p{i}": m for i, m in enumerate(models)})
        aggs = []
        for i, m in enumerate(models):
            label = m.dictionary.label_of(TARGET) if m.dictionary else F.lit(None).cast("double")
            aggs += [F.count(label).alias(f"r{i}"), F.count_if(F.col(f"p{i}") == label).alias(f"c{i}")]
        got = scored.agg(*aggs).first()
        out += [(m.model_id, got[f"r{i}"], got[f"c{i}"]) for i, m in enumerate(models)]
    counts = spark.createDataFrame(out, "model_id bigint, rows bigint, correct bigint")
    return counts.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def _model_blocks(spark: SparkSession, folder: str):
    return model_store.stored_model_blocks(read_table(spark, folder, "saved_models"), read_table(spark, folder, "label_maps"))


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class weights of every well-shaped stored model, one row per (model, class, feature)."""
    return model_store.pivot_weight_rows(read_table(spark, folder, "saved_models"))


def model_save(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save every stored model as a bundle (weights, feature order, dictionary) under ``out``.

    Returns, per model, what the written bundles hold when read back: the path, class and
    feature counts, the number of weights and of dictionary entries.
    """
    out = out or new_job_folder(spark, "model-bundles")
    rows = []
    for m in chain.from_iterable(_model_blocks(spark, folder)):
        path = os.path.join(out, str(m.model_id))
        model_store.save_model(spark, m, path, overwrite=False)
        back = model_store.load_model(spark, path)
        rows.append((back.model_id, path, back.num_classes, back.num_features, len(back.weights),
                     len(back.dictionary) if back.dictionary else 0))
    return spark.createDataFrame(
        rows, "model_id bigint, path string, num_classes int, num_features int, weights int, labels int"
    )


def model_save_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save every stored model as a bundle, load it back and compare predictions on test samples.

    The bundles go to ``out`` (default: a new folder under the shared checkpoint root).  The original
    and the reloaded models of a block are compiled into one projection, and one aggregate counts the
    rows and the agreeing rows per model.
    """
    out = out or new_job_folder(spark, "model-bundles")
    rows = smp.usable_samples(
        read_table(spark, folder, "wine_samples").where(F.col("dataset") == "test"), target=None
    ).select(*MEASUREMENTS)
    result = []
    for models in _model_blocks(spark, folder):
        pairs = [(m, model_store.load_model(spark, model_store.save_model(spark, m, os.path.join(out, str(m.model_id))))) for m in models]
        scored = scoring.with_predictions(rows, {f"{side}{i}": m for i, pair in enumerate(pairs) for side, m in zip("ab", pair)})
        same = []
        for i, pair in enumerate(pairs):
            a, b = F.col(f"a{i}"), F.col(f"b{i}")
            grades = [m.dictionary.decode(p) if m.dictionary else F.lit(None).cast("string") for m, p in zip(pair, (a, b))]
            same.append(F.count_if((a == b) & grades[0].eqNullSafe(grades[1])))
        n, *counts = scored.agg(F.count(F.lit(1)), *same).first()
        result += [(m.model_id, n, count) for m, count in zip(models, counts)]
    return spark.createDataFrame(result, "model_id bigint, rows bigint, same bigint")


# Reference SQL (DuckDB).

_M = MEASUREMENTS
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _M)
_USABLE = f"SELECT * FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples) WHERE {_PRESENT}"
_X = "[" + ", ".join(_M) + "]"


def _margins_sql(weights: str, classes: str, x: str = _X) -> str:
    return (
        f"[CASE WHEN k = 0 THEN 0.0 ELSE "
        f"list_reduce([{weights}[11 * (k - 1) + j + 1] * {x}[j + 1] for j in range(11)], lambda a, b: a + b) END "
        f"for k in range({classes})]"
    )


_MODEL = f"(SELECT * FROM saved_models WHERE model_id = {DEFAULT_MODEL})"
_SCORED = f"""
WITH m AS {_MODEL},
maps AS (SELECT DISTINCT label, value FROM label_maps WHERE model_id = {DEFAULT_MODEL}),
u AS ({_USABLE}),
s AS (
  SELECT u.*, {_margins_sql("m.weights", "m.num_classes")} AS margins FROM u, m
),
scored AS (
  SELECT s.*, (list_position(margins, list_max(margins)) - 1)::DOUBLE AS prediction,
         (SELECT min(label) FROM maps WHERE maps.value = s.quality::VARCHAR) AS label
  FROM s
)
"""

BATCH_SCORE_SQL = _SCORED + "SELECT sample_id, prediction, label FROM scored"

PROJECT_COLUMNS_SQL = _SCORED + f"SELECT sample_id, {_X} AS features, label, prediction FROM scored"

CLASS_MARGINS_SQL = _SCORED + (
    "SELECT sample_id, (i - 1)::INTEGER AS class, margins[i] AS margin "
    "FROM scored, range(1, 1 + len(margins)) t(i)"
)

CLASS_PROBABILITIES_SQL = _SCORED + (
    "SELECT sample_id, (i - 1)::INTEGER AS class, "
    "exp(margins[i] - list_max(margins)) / list_sum([exp(x - list_max(margins)) for x in margins]) AS probability "
    "FROM scored, range(1, 1 + len(margins)) t(i)"
)

SCORE_WITH_GRADES_SQL = _SCORED + """
SELECT sample_id, p.value AS predicted_grade, quality::VARCHAR AS actual_grade,
       CASE WHEN p.value IS NOT NULL AND quality IS NOT NULL THEN p.value = quality::VARCHAR END AS match
FROM scored LEFT JOIN maps p ON p.label = scored.prediction
"""

_F1 = """
cells AS (SELECT {g} label, prediction, count(*) AS n FROM r WHERE label IS NOT NULL GROUP BY ALL),
classes AS (
  SELECT {g} class, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT {g} label AS class, n AS support, 0 AS predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
    UNION ALL SELECT {g} prediction, 0, n, 0 FROM cells
  ) GROUP BY ALL
),
summary AS (
  SELECT {g} sum(support)::BIGINT AS rows, sum(tp)::BIGINT AS correct, sum(tp)::DOUBLE / sum(support) AS accuracy,
         sum(2.0 * tp / (support + predicted) * support) / sum(support) AS weighted_f1
  FROM classes GROUP BY ALL
)
"""

HOLDOUT_EVALUATION_SQL = _SCORED + ", r AS (SELECT * FROM scored WHERE " + (
    "(('0x' || substr(md5('42:' || sample_id::VARCHAR), 1, 8))::BIGINT % 10000) >= 9000), "
) + _F1.format(g="") + "SELECT rows, accuracy, 1.0 - accuracy AS test_error, weighted_f1 FROM summary"

METRICS_BY_DATASET_SQL = _SCORED + ", r AS (SELECT * FROM scored), " + _F1.format(g="dataset,") + (
    "SELECT dataset, rows, accuracy, weighted_f1 FROM summary"
)

METRICS_BY_PRODUCER_SQL = _SCORED + ", r AS (SELECT * FROM scored), " + _F1.format(g="producer_id,") + (
    "SELECT producer_id, rows, correct, accuracy FROM summary"
)

TRAINING_ACCURACY_SQL = f"""
WITH u AS (SELECT * FROM ({_USABLE}) WHERE dataset = 'training'),
maps AS (SELECT DISTINCT model_id, label, value FROM label_maps),
s AS (
  SELECT m.model_id, u.quality, {_margins_sql("m.weights", "m.num_classes")} AS margins FROM u, saved_models m
),
scored AS (
  SELECT model_id, (list_position(margins, list_max(margins)) - 1)::DOUBLE AS prediction,
         (SELECT min(label) FROM maps WHERE maps.model_id = s.model_id AND maps.value = s.quality::VARCHAR) AS label
  FROM s
)
SELECT model_id, count(label)::BIGINT AS rows, count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(label) END AS accuracy
FROM scored GROUP BY model_id
"""

MODEL_LOAD_SQL = """
SELECT model_id, (((i - 1) // num_features) + 1)::INTEGER AS class,
       feature_names[((i - 1) % num_features) + 1] AS feature, weights[i] AS weight
FROM saved_models, range(1, 1 + len(weights)) t(i)
WHERE len(weights) = (num_classes - 1) * num_features
"""

MODEL_SAVE_ROUNDTRIP_SQL = f"""
SELECT m.model_id, count(u.sample_id)::BIGINT AS rows, count(u.sample_id)::BIGINT AS same
FROM saved_models m LEFT JOIN (SELECT * FROM ({_USABLE}) WHERE dataset = 'test') u ON true
GROUP BY m.model_id
"""
