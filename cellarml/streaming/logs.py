"""Running accuracy and weighted F1 of the models from the streamed prediction log.

The log arrives in ``scored_at`` order and may repeat a row (same ``log_id`` and content).  Every
micro-batch counts the rows whose ``log_id`` no earlier one has written (see
:func:`cellarml.streaming.requests.new_rows`) and appends its confusion cells per model to a durable
table, one partition per batch written with overwrite, so a replayed batch replaces its own cells.
The running figures are the metrics of the summed cells, equal to the batch figures over the whole log.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators import metrics
from cellarml.sources.tables import new_job_folder, table_files
from cellarml.streaming.requests import new_rows, parquet_stream


def _write_cells(batch: DataFrame, batch_id: int, out: str) -> None:
    counted = os.path.join(out, "counted")
    rows = new_rows(batch, batch_id, counted, "log_id", "scored_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics.confusion_cells(rows, ["model_id"]).write.mode("overwrite").parquet(os.path.join(out, "cells", f"batch_id={batch_id}"))
        rows.select("log_id").write.mode("overwrite").parquet(os.path.join(counted, f"batch_id={batch_id}"))
    finally:
        rows.unpersist()


def run_log_stream(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str = "*.parquet",
                   available_now: bool = True):
    """Start the stream of the log files in folder ``source``; returns the started query."""
    stream = parquet_stream(spark, source, file_glob).select("log_id", "model_id", "label", "prediction", "scored_at")
    writer = (
        stream.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_cells(df, batch_id, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Per model: rows, accuracy and weighted F1 of all cells written so far."""
    parts = spark.read.parquet(os.path.join(out, "cells")).drop("batch_id")
    cells = parts.groupBy("model_id", "label", "prediction").agg(F.sum("n").cast("bigint").alias("n"))
    return metrics.summary(cells, ["model_id"]).select("model_id", "rows", "accuracy", "weighted_f1")


def stream_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored prediction log to the end and return each model's running figures."""
    root = new_job_folder(spark, "log-stream")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    source, names = table_files(spark, folder, "prediction_log")
    query = run_log_stream(spark, source, out, checkpoint, file_glob=names)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return running_metrics(spark, out)


STREAM_MODEL_ACCURACY_SQL = """
WITH log AS (SELECT DISTINCT log_id, model_id, label, prediction FROM prediction_log WHERE label IS NOT NULL),
cells AS (SELECT model_id, label, prediction, count(*) AS n FROM log GROUP BY ALL),
classes AS (
  SELECT model_id, class, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT model_id, label AS class, n AS support, 0 AS predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
    UNION ALL SELECT model_id, prediction, 0, n, 0 FROM cells
  ) GROUP BY ALL
)
SELECT model_id, sum(support)::BIGINT AS rows, sum(tp)::DOUBLE / sum(support) AS accuracy,
       sum(2.0 * tp / (support + predicted) * support) / sum(support) AS weighted_f1
FROM classes GROUP BY model_id
"""
