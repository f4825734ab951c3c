"""Continuous scoring of the request stream.

Requests arrive in ``received_at`` order; a request may be resent later with identical
content.  One streaming query does all the work:

1. **First copies.**  Of the copies in a micro-batch the one received first counts, and requests
   that an earlier micro-batch has written are left out.  The written predictions are the only
   memory of what was seen: nothing is held as state, no clock or lateness drops a request, and
   a restarted or repeated micro-batch comes to the same rows.
2. **Scoring.**  The saved models are prepared once when the job starts and joined to the
   requests; each request is scored with the model it names, or rejected when the model is
   unknown or a measurement is missing.
3. **Durable outputs** via ``foreachBatch``: predictions, late requests, and per-batch partial
   counts per (model, hour) and per (model, grade).  Every output of micro-batch ``b`` is
   written to its own ``batch_id=b`` partition with overwrite, so a replayed batch after a
   failure replaces its own output and nothing is lost or counted twice.

Readers sum the partial counts, so the final figures equal a batch computation over all
rows however the stream was cut into batches.
"""

from __future__ import annotations

import os
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import all_present
from cellarml.layout import MEASUREMENTS
from cellarml.operators import scoring
from cellarml.sources import model_store
from cellarml.sources.tables import new_job_folder, read_table, table_files

LATE_AFTER_SECONDS = 3600
HOUR_SECONDS = 3600

OUTPUTS = ("predictions", "late_requests", "hourly_partials", "grade_partials")


def parquet_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files under ``folder`` (any depth) matching ``file_glob``, with the
    schema of the files already there."""
    opts = {"pathGlobFilter": file_glob, "recursiveFileLookup": "true"}
    schema = spark.read.options(**opts).parquet(folder).schema
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def new_rows(batch: DataFrame, batch_id: int, written: str, key: str, order: str) -> DataFrame:
    """The first copy, by ``order``, of each ``key`` in a micro-batch that no earlier one has written.

    ``written`` is a folder with one ``batch_id=...`` partition for each earlier micro-batch.  Only its
    keys are read.  What a failed attempt of this very batch has left there doesn't count.
    """
    others = [c for c in batch.columns if c != key]
    firsts = batch.groupBy(key).agg(F.min_by(F.struct(*others), order).alias("_first")).select(key, "_first.*")
    if not batch_id:
        return firsts
    before = batch.sparkSession.read.parquet(written).where(F.col("batch_id") < batch_id).select(key)
    return firsts.join(before, key, "left_anti")


def score_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Score each request with the model it names; unknown model or missing measurement rejects it."""
    staged = scoring.score_per_row_model(requests, models, MEASUREMENTS)
    ok = F.col("_known") & all_present(MEASUREMENTS)
    return staged.select(
        *requests.columns,
        F.when(ok, F.col("_pred")).alias("prediction"),
        F.when(ok, F.col("_grade")).alias("grade"),
        F.when(ok, F.lit("scored")).otherwise(F.lit("rejected")).alias("status"),
    )


def delay_seconds() -> F.Column:
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("measured_at"))
    return F.floor(micros / 1_000_000).cast("bigint")


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / HOUR_SECONDS) * HOUR_SECONDS)


def _write_batch(batch: DataFrame, batch_id: int, out: str, models) -> None:
    first = new_rows(batch, batch_id, os.path.join(out, "predictions"), "request_id", "received_at")
    scored = score_requests(first, models).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        late = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("measured_at")) > LATE_AFTER_SECONDS * 1_000_000
        outputs = {
            "predictions": scored.select(
                "request_id", "model_id", "measured_at", "received_at", "prediction", "grade", "status"
            ),
            "late_requests": scored.where(late).select(
                "request_id", "model_id", "measured_at", "received_at", delay_seconds().alias("delay_seconds")
            ),
            "hourly_partials": scored.groupBy("model_id", hour_start("measured_at").alias("window_start")).agg(
                F.count(F.lit(1)).cast("bigint").alias("requests"),
                F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
                F.count_if(late).cast("bigint").alias("late"),
            ),
            "grade_partials": scored.where(F.col("status") == "scored").groupBy("model_id", "grade").agg(
                F.count(F.lit(1)).cast("bigint").alias("n")
            ),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(os.path.join(out, name, f"batch_id={batch_id}"))
    finally:
        scored.unpersist()


def run_request_stream(
    spark: SparkSession,
    source: str,
    models: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str = "*.parquet",
):
    """Start the request-scoring stream over the Parquet files landing in folder ``source``.

    ``file_glob`` selects which files of the folder belong to the stream.  With
    ``available_now`` the query processes everything present and stops (a restartable
    catch-up run); otherwise it keeps running.  Returns the started query.
    """
    stream = parquet_stream(spark, source, file_glob, max_files_per_trigger)
    writer = (
        stream.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, out, models))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read one durable output of the request stream (without the batch partition column)."""
    df = spark.read.parquet(os.path.join(out, name))
    return df.drop("batch_id")


def predictions(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "predictions").select(
        "request_id", "model_id", "measured_at", "prediction", "grade", "status"
    )


def late_requests(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "late_requests")


def hourly_requests(spark: SparkSession, out: str) -> DataFrame:
    """Final per (model, hour) counts: the sum of every batch's partial counts."""
    return read_output(spark, out, "hourly_partials").groupBy("model_id", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.sum("late").cast("bigint").alias("late"),
    )


def grade_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final per (model, predicted grade) counts of scored requests."""
    return read_output(spark, out, "grade_partials").groupBy("model_id", "grade").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def saved_scoring_table(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The stored models ready for joining, prepared once and kept at ``path`` while a stream runs."""
    table = model_store.scoring_table(read_table(spark, folder, "saved_models"), read_table(spark, folder, "label_maps"), MEASUREMENTS)
    table.write.parquet(path)
    return spark.read.parquet(path)


def _run_over_tables(spark: SparkSession, folder: str) -> str:
    root = new_job_folder(spark, "request-stream")
    models = saved_scoring_table(spark, folder, os.path.join(root, "models"))
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    source, names = table_files(spark, folder, "score_requests")
    query = run_request_stream(spark, source, models, out, checkpoint, file_glob=names)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return out


def stream_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored request stream to the end; one durable row per request."""
    return predictions(spark, _run_over_tables(spark, folder))


def stream_late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose first copy arrived more than an hour after measurement."""
    return late_requests(spark, _run_over_tables(spark, folder))


def stream_hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, rejected and late requests per model and UTC hour of measurement."""
    return hourly_requests(spark, _run_over_tables(spark, folder))


def stream_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored requests per model and predicted grade."""
    return grade_counts(spark, _run_over_tables(spark, folder))


_M = MEASUREMENTS
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _M)
_X = "[" + ", ".join(_M) + "]"

# Reference SQL (DuckDB): the final outputs equal these batch queries over all stored requests.
_FIRST_COPIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at),
maps AS (SELECT DISTINCT model_id, label, value FROM label_maps),
s AS (
  SELECT r.*, m.weights, m.num_classes, (m.model_id IS NOT NULL AND {_PRESENT}) AS good
  FROM r LEFT JOIN saved_models m ON m.model_id = r.model_id
),
p AS (
  SELECT *, CASE WHEN good THEN (list_position(margins, list_max(margins)) - 1)::DOUBLE END AS prediction
  FROM (
    SELECT *, CASE WHEN good THEN [CASE WHEN k = 0 THEN 0.0 ELSE list_reduce(
      [weights[11 * (k - 1) + j + 1] * {_X}[j + 1] for j in range(11)], lambda a, b: a + b) END
      for k in range(num_classes)] END AS margins
    FROM s
  )
),
scored AS (
  SELECT p.request_id, p.model_id, p.measured_at, p.received_at, p.prediction, maps.value AS grade,
         CASE WHEN good THEN 'scored' ELSE 'rejected' END AS status,
         (epoch_us(p.received_at) - epoch_us(p.measured_at)) > 3600000000 AS late
  FROM p LEFT JOIN maps ON maps.model_id = p.model_id AND maps.label = p.prediction
)
"""

STREAM_SCORE_JOB_SQL = _FIRST_COPIES_SQL + (
    "SELECT request_id, model_id, measured_at, prediction, grade, status FROM scored"
)

STREAM_LATE_REQUESTS_SQL = _FIRST_COPIES_SQL + """
SELECT request_id, model_id, measured_at, received_at,
       floor((epoch_us(received_at) - epoch_us(measured_at)) / 1000000)::BIGINT AS delay_seconds
FROM scored WHERE late
"""

STREAM_HOURLY_REQUESTS_SQL = _FIRST_COPIES_SQL + """
SELECT model_id, to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS window_start,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE late)::BIGINT AS late
FROM scored GROUP BY 1, 2
"""

STREAM_PREDICTION_COUNTS_SQL = _FIRST_COPIES_SQL + """
SELECT model_id, grade, count(*)::BIGINT AS n FROM scored WHERE status = 'scored' GROUP BY 1, 2
"""
