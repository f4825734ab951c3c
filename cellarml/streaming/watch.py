"""Scoring delimited files as they land in a folder.

Each landed file is read by line, a large one by several tasks, its lines are numbered (the numbers
are part of the output key) and judged by the delivered-file rule, and the usable ones are scored with one saved model that
is loaded once when the job starts.  The file source records every processed file in the
checkpoint, so each file is scored exactly once, also after a restart.  Each micro-batch
writes its predictions and its rejected lines to its own ``batch_id`` partition with
overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from cellarml.functions.columns import all_present
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import scoring
from cellarml.sources import delimited
from cellarml.sources.model_store import LinearModel


def _score_batch(text: DataFrame, batch_id: int, out: str, model: LinearModel, file_name: Callable[[Column], Column]) -> None:
    lines = delimited.number_lines(text, file_name)
    parsed = delimited.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = delimited.kept_rows(parsed).where(all_present(MEASUREMENTS))
        scored = scoring.score(usable, model, target=TARGET).select(
            "file_name", "line_no", "prediction", model.dictionary.decode("prediction").alias("grade"), "label"
        )
        scored.write.mode("overwrite").parquet(os.path.join(out, "predictions", f"batch_id={batch_id}"))
        delimited.rejected_lines(parsed).drop("line_id").write.mode("overwrite").parquet(
            os.path.join(out, "quarantine", f"batch_id={batch_id}")
        )
    finally:
        parsed.unpersist()


def run_watch_folder(
    spark: SparkSession,
    landing: str,
    model: LinearModel,
    out: str,
    checkpoint: str,
    file_name: Callable[[Column], Column] = delimited.base_name,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start scoring files that land under ``landing``; returns the started query.

    ``file_name`` turns a landed file's path into the delivered file name (which selects the
    delimiter); by default it is the path's last component.
    """
    if model.dictionary is None:
        raise ValueError("the model needs its label dictionary to decode grades")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = delimited.text_lines(reader, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: _score_batch(df, batch_id, out, model, file_name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_predictions(spark: SparkSession, out: str) -> DataFrame:
    """All predictions written so far: one row per scored line."""
    return spark.read.parquet(os.path.join(out, "predictions")).drop("batch_id")


def landed_rejects(spark: SparkSession, out: str) -> DataFrame:
    """All quarantined lines written so far."""
    return spark.read.parquet(os.path.join(out, "quarantine")).drop("batch_id")
