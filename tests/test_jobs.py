"""End-to-end delivered-file jobs: training saves a reloadable model, tuning picks one winner."""

import os

import pytest


def test_request_drift_counts_against_bounds(spark, small):
    from reference_tables import duck

    from cellarml.plans import monitoring

    rows = {r["feature"]: r for r in monitoring.request_drift(spark, small).collect()}
    con = duck(small)
    present = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in rows)
    first = f"SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at) WHERE {present}"
    n = con.execute(f"SELECT count(*) FROM ({first})").fetchone()[0]
    for c, r in rows.items():
        below, above = con.execute(
            f"SELECT count(*) FILTER (WHERE {c} < {r['train_q01']!r}), count(*) FILTER (WHERE {c} > {r['train_q99']!r}) FROM ({first})"
        ).fetchone()
        assert r["requests"] == n
        assert abs(r["below_share"] - below / n) < 1e-12 and abs(r["above_share"] - above / n) < 1e-12
        assert r["train_q01"] <= r["train_q50"] <= r["train_q99"]


def test_model_save_reports_written_bundles(spark, small, tmp_path):
    from cellarml.plans import scoring

    rows = scoring.model_save(spark, small, out=str(tmp_path / "bundles")).collect()
    stored = spark.read.parquet(os.path.join(small, "saved_models.parquet")).collect()
    assert {r["model_id"] for r in rows} == {r["model_id"] for r in stored}
    for r in rows:
        assert r["weights"] == r["num_classes"] * r["num_features"] and r["labels"] > 0
        assert os.path.isdir(r["path"])
