"""Evaluation reports over the prediction log.

Every report starts from the distinct log rows (a log row repeated with the same ``log_id`` is
counted once) and, except for ``prediction_counts`` and ``label_decode``, leaves out rows
without a true class.  The log is reduced once to confusion cells per model; every figure is
derived from those cells, so the full log is shuffled only for the de-duplication and a
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators import metrics
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.tables import read_table

LOG_COLUMNS = ["log_id", "model_id", "label", "prediction"]


def distinct_log(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct prediction-log rows, projected to the columns the reports use."""
    return read_table(spark, folder, "prediction_log").select(*LOG_COLUMNS).dropDuplicates(["log_id"])


def log_cells(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_cells(distinct_log(spark, folder), ["model_id"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form confusion matrix per model: every (label, prediction) cell that occurs."""
    return log_cells(spark, folder).select("model_id", "label", "prediction", "n")


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix per model as a grid with one count column per predicted class 0..9."""
    return metrics.wide_confusion(log_cells(spark, folder), ["model_id"], num_classes=10)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled log rows whose prediction equals the label, per model."""
    s = metrics.summary(log_cells(spark, folder), ["model_id"])
    return s.select("model_id", "rows", "correct", "accuracy")


def test_error(spark: SparkSession, folder: str) -> DataFrame:
    """One minus accuracy, per model."""
    s = metrics.summary(log_cells(spark, folder), ["model_id"])
    return s.select("model_id", "test_error")


def label_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of every class seen as a label or a prediction, per model."""
    r = metrics.class_report(log_cells(spark, folder), ["model_id"])
    return r.select("model_id", "class", "support", "predicted", "tp", "precision", "recall", "f1")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class F1 weighted by true class size, per model."""
    s = metrics.summary(log_cells(spark, folder), ["model_id"])
    return s.select("model_id", "rows", "weighted_f1")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared difference between predicted and true class index, per model."""
    s = metrics.summary(log_cells(spark, folder), ["model_id"])
    return s.select("model_id", "rows", "rmse")


def metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All evaluation figures of each model in one row."""
    s = metrics.summary(log_cells(spark, folder), ["model_id"])
    return s.select(
        "model_id", "rows", "accuracy", "test_error", "weighted_precision", "weighted_recall", "weighted_f1", "rmse"
    )


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per model and predicted class, labelled or not."""
    return metrics.prediction_counts(distinct_log(spark, folder), ["model_id"]).select("model_id", "prediction", "n")


def _label_maps(spark: SparkSession, folder: str) -> DataFrame:
    maps = read_table(spark, folder, "label_maps").select("model_id", "label", "value")
    return checked_broadcast(maps.dropDuplicates(["model_id", "label"]))


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Grade text of each logged prediction from its model's dictionary; null when out of range."""
    maps = _label_maps(spark, folder).select(
        "model_id", F.col("label").alias("prediction"), F.col("value").alias("grade")
    )
    log = distinct_log(spark, folder)
    return log.join(maps, ["model_id", "prediction"], "left").select("log_id", "model_id", "prediction", "grade")


def metrics_by_grade_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and true grade: how often the decoded prediction equals the decoded label."""
    maps = _label_maps(spark, folder)
    as_grade = maps.select("model_id", F.col("label"), F.col("value").alias("grade"))
    as_pred = maps.select("model_id", F.col("label").alias("prediction"), F.col("value").alias("predicted_grade"))
    # Only the few cells of the confusion matrix are decoded, not every logged row.
    decoded = log_cells(spark, folder).join(as_grade, ["model_id", "label"], "left").join(as_pred, ["model_id", "prediction"], "left")
    hit = F.coalesce(F.col("predicted_grade") == F.col("grade"), F.lit(False))
    out = decoded.groupBy("model_id", "grade").agg(F.sum("n").alias("rows"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("correct"))
    return out.select("model_id", "grade", "rows", "correct", (F.col("correct") / F.col("rows")).alias("recall"))


# Reference SQL (DuckDB) for the reports above, over tables registered under their names.

LOG_CELLS_SQL = """
WITH log AS (SELECT DISTINCT log_id, model_id, label, prediction FROM prediction_log),
cells AS (
  SELECT model_id, label, prediction, count(*)::BIGINT AS n
  FROM log WHERE label IS NOT NULL GROUP BY model_id, label, prediction
),
classes AS (
  SELECT model_id, class, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted,
         sum(tp)::BIGINT AS tp, sum(sq) AS sq
  FROM (
    SELECT model_id, label AS class, n AS support, 0 AS predicted,
           CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
           n * (prediction - label) * (prediction - label) AS sq
    FROM cells
    UNION ALL
    SELECT model_id, prediction AS class, 0, n, 0, 0.0 FROM cells
  ) GROUP BY model_id, class
),
report AS (
  SELECT model_id, class, support, predicted, tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
         2.0 * tp / (support + predicted) AS f1, sq
  FROM classes
),
summary AS (
  SELECT model_id, sum(support)::BIGINT AS rows, sum(tp)::BIGINT AS correct,
         sum(tp)::DOUBLE / sum(support) AS accuracy,
         sum(precision * support) / sum(support) AS weighted_precision,
         sum(recall * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1,
         sqrt(sum(sq) / sum(support)) AS rmse
  FROM report GROUP BY model_id
)
"""

CONFUSION_MATRIX_SQL = LOG_CELLS_SQL + "SELECT model_id, label, prediction, n FROM cells"

CONFUSION_MATRIX_WIDE_SQL = LOG_CELLS_SQL + (
    "SELECT model_id, label, "
    + ", ".join(f"coalesce(sum(CASE WHEN prediction = {c} THEN n END), 0)::BIGINT AS p{c}" for c in range(10))
    + " FROM cells GROUP BY model_id, label"
)

ACCURACY_SQL = LOG_CELLS_SQL + "SELECT model_id, rows, correct, accuracy FROM summary"

TEST_ERROR_SQL = LOG_CELLS_SQL + "SELECT model_id, 1.0 - accuracy AS test_error FROM summary"

LABEL_F1_SQL = LOG_CELLS_SQL + (
    "SELECT model_id, class, support, predicted, tp, precision, recall, f1 FROM report"
)

WEIGHTED_F1_SQL = LOG_CELLS_SQL + "SELECT model_id, rows, weighted_f1 FROM summary"

RMSE_SQL = LOG_CELLS_SQL + "SELECT model_id, rows, rmse FROM summary"

METRICS_SUMMARY_SQL = LOG_CELLS_SQL + (
    "SELECT model_id, rows, accuracy, 1.0 - accuracy AS test_error, weighted_precision, "
    "weighted_recall, weighted_f1, rmse FROM summary"
)

PREDICTION_COUNTS_SQL = """
SELECT model_id, prediction, count(*)::BIGINT AS n
FROM (SELECT DISTINCT log_id, model_id, label, prediction FROM prediction_log)
GROUP BY model_id, prediction
"""

LABEL_DECODE_SQL = """
WITH log AS (SELECT DISTINCT log_id, model_id, label, prediction FROM prediction_log),
maps AS (SELECT DISTINCT model_id, label, value FROM label_maps)
SELECT log.log_id, log.model_id, log.prediction, maps.value AS grade
FROM log LEFT JOIN maps ON maps.model_id = log.model_id AND maps.label = log.prediction
"""

METRICS_BY_GRADE_DECODED_SQL = """
WITH log AS (SELECT DISTINCT log_id, model_id, label, prediction FROM prediction_log WHERE label IS NOT NULL),
maps AS (SELECT DISTINCT model_id, label, value FROM label_maps),
decoded AS (
  SELECT log.model_id, g.value AS grade, p.value AS predicted_grade
  FROM log
  LEFT JOIN maps g ON g.model_id = log.model_id AND g.label = log.label
  LEFT JOIN maps p ON p.model_id = log.model_id AND p.label = log.prediction
)
SELECT model_id, grade, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE predicted_grade = grade)::BIGINT AS correct,
       (count(*) FILTER (WHERE predicted_grade = grade))::DOUBLE / count(*) AS recall
FROM decoded GROUP BY model_id, grade
"""
