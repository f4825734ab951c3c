"""Streaming jobs: once per request, first copy wins, and restarts neither lose nor repeat."""

import os

from pyspark.sql import functions as F

from cellarml.layout import MEASUREMENTS
from cellarml.plans.scoring import DEFAULT_MODEL
from cellarml.sources import model_store
from cellarml.streaming import logs, requests, watch

from reference_tables import duck, rows_of


def _models(spark, small):
    tables = (spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("saved_models", "label_maps"))
    return model_store.scoring_table(*tables, MEASUREMENTS)


def test_request_stream_restarts(spark, small, tmp_path):
    src = spark.read.parquet(os.path.join(small, "score_requests.parquet"))
    cut = src.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first_part = src.where(F.col("received_at") < cut)
    # A made-up resend: a request of the first part sent again later, once on time and late.
    probe = first_part.where(F.col("model_id").isNotNull()).orderBy("request_id").limit(1)
    resend = probe.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 HOURS"))
    second_part = src.where(F.col("received_at") >= cut).unionByName(resend)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    models = _models(spark, small)

    first_part.write.parquet(os.path.join(landing, "part1"))
    requests.run_request_stream(spark, landing, models, out, ck).awaitTermination()
    n1 = requests.predictions(spark, out).count()

    second_part.write.parquet(os.path.join(landing, "part2"))
    requests.run_request_stream(spark, landing, models, out, ck).awaitTermination()
    # A restart with nothing new changes nothing.
    requests.run_request_stream(spark, landing, models, out, ck).awaitTermination()

    preds = requests.predictions(spark, out)
    assert preds.count() == preds.select("request_id").distinct().count() > n1
    probe_id = probe.first()["request_id"]
    on_time = probe.select((F.unix_seconds("received_at") - F.unix_seconds("measured_at")).alias("d")).first()["d"]
    late_ids = {r["request_id"] for r in requests.late_requests(spark, out).collect()}
    assert (probe_id in late_ids) == (on_time > 3600)

    # The final outputs equal the batch computation over every landed row.
    con = duck(small)
    all_rows = os.path.join(landing, "*", "*.parquet")
    con.execute(f"CREATE OR REPLACE VIEW score_requests AS SELECT * FROM read_parquet('{all_rows}')")
    assert rows_of(preds.collect()) == rows_of(con.execute(requests.STREAM_SCORE_JOB_SQL).fetchall())
    assert rows_of(requests.hourly_requests(spark, out).collect()) == rows_of(
        con.execute(requests.STREAM_HOURLY_REQUESTS_SQL).fetchall()
    )
    assert rows_of(requests.grade_counts(spark, out).collect()) == rows_of(
        con.execute(requests.STREAM_PREDICTION_COUNTS_SQL).fetchall()
    )


def test_log_stream_counts_repeats_once(spark, small, tmp_path):
    log = spark.read.parquet(os.path.join(small, "prediction_log.parquet"))
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    half = log.agg(F.percentile_approx("scored_at", 0.5)).first()[0]
    log.where(F.col("scored_at") < half).write.parquet(os.path.join(landing, "a"))
    logs.run_log_stream(spark, landing, out, ck).awaitTermination()
    # The second delivery repeats every row of the first one.
    log.write.parquet(os.path.join(landing, "b"))
    logs.run_log_stream(spark, landing, out, ck).awaitTermination()
    got = rows_of(logs.running_metrics(spark, out).collect())
    assert got == rows_of(duck(small).execute(logs.STREAM_MODEL_ACCURACY_SQL).fetchall())


def test_no_request_is_lost_to_clocks_or_lateness(spark, small, tmp_path):
    src = spark.read.parquet(os.path.join(small, "score_requests.parquet")).dropDuplicates(["request_id"]).limit(60).persist()
    ids = sorted(r[0] for r in src.select("request_id").collect())
    # Made up: one clock runs years ahead, and one request arrives 60 days after its measurement.
    ahead = F.when(F.col("request_id") == ids[0], F.lit("2030-01-01").cast("timestamp")).otherwise(F.col("measured_at"))
    late = F.when(F.col("request_id") == ids[-1], F.col("received_at") - F.expr("INTERVAL 60 DAYS")).otherwise(ahead)
    src = src.withColumn("measured_at", late)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    models = _models(spark, small)
    for name, part in (("a", src.where(F.col("request_id") < ids[30])), ("b", src.where(F.col("request_id") != ids[5]))):
        part.write.parquet(os.path.join(landing, name))
        requests.run_request_stream(spark, landing, models, out, ck).awaitTermination()
    once = [r[0] for r in requests.predictions(spark, out).select("request_id").orderBy("request_id").collect()]
    assert once == ids
    # The last micro-batch runs again, as after a failure before its end was recorded.
    requests._write_batch(src.where(F.col("request_id") != ids[5]), 1, out, models)
    assert requests.predictions(spark, out).count() == len(ids)


def test_streams_read_tables_of_many_files(spark, small, tmp_path):
    for name in ("score_requests", "prediction_log", "saved_models", "label_maps"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (requests.stream_score_job, requests.stream_late_requests, logs.stream_model_accuracy):
        assert rows_of(job(spark, str(tmp_path)).collect()) == rows_of(job(spark, small).collect())


def test_watched_folder_scores_each_file_once(spark, small, tmp_path):
    models, maps = (spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("saved_models", "label_maps"))
    model = model_store.load_stored_model(models, DEFAULT_MODEL, maps)
    landing, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    landing.mkdir()
    line = ";".join(["7.4", "0.7", "0", "1.9", "0.076", "11", "34", "0.9978", "3.51", "0.56", "9.4", "5"])
    for name, n in (("a.csv", 3), ("b.csv", 2)):
        (landing / name).write_text("header\n" + f"{line}\n" * n + "broken\n")
        # The second run starts anew from the checkpoint; the third finds nothing to do.
        for _ in range(2):
            watch.run_watch_folder(spark, str(landing), model, out, ck).awaitTermination()
    got = sorted((r.file_name, r.line_no) for r in watch.landed_predictions(spark, out).collect())
    assert got == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2), ("b.csv", 3)]
    assert sorted((r.file_name, r.line_no) for r in watch.landed_rejects(spark, out).collect()) == [("a.csv", 5), ("b.csv", 4)]
