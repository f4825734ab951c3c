"""How the saved models stand: which one was in force, whether one is really better, and since when one got worse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import grade_text
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import scoring
from cellarml.operators.joins import checked_broadcast
from cellarml.operators.ordered import so_far
from cellarml.operators.samples import first_copies, usable_samples
from cellarml.sources import model_store
from cellarml.sources.model_store import LinearModel
from cellarml.sources.tables import read_table

#: Draws of samples that an interval is taken from; its ends are then within 2 % of its width.
DRAWS = 4000
#: Steady accuracy exceeds this strength in 5 % of cases (the largest value of a Brownian bridge).
FALL_STRENGTH = 1.224


def model_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """The newest saved model at each request's arrival, and what kind of model the request asked for.

    Requests and models are put in one order of time, cut into ranges; each request takes the latest model before it.
    """
    models = read_table(spark, folder, "saved_models").select("model_id", "saved_at")
    requests = first_copies(read_table(spark, folder, "score_requests"), ["received_at", "model_id"])
    saved_model, request = F.struct(F.unix_micros("saved_at").alias("at"), "model_id"), F.struct("request_id", "received_at", F.col("model_id").alias("requested"))
    # A model saved at the very moment of a request comes first.
    events = models.select(F.unix_micros("saved_at").alias("time"), F.lit(0).alias("kind"), saved_model.alias("model"), F.lit(None).cast("struct<request_id: bigint, received_at: timestamp, requested: bigint>").alias("request"))
    events = events.union(requests.select(F.unix_micros("received_at"), F.lit(1), F.lit(None).cast("struct<at: bigint, model_id: bigint>"), request))
    latest = so_far(events, ["time", "kind"], F.max, {"latest": "model"}).where("kind = 1").select("request.*", "latest", "time")
    asked = checked_broadcast(models.select(F.col("model_id").alias("requested"), F.unix_micros("saved_at").alias("_saved")))
    finding = (
        F.when(F.col("requested").isNull(), "not_asked").when(F.col("_saved").isNull(), "unknown").when(F.col("_saved") > F.col("time"), "not_yet_saved")
        .when(F.col("requested") == F.col("latest.model_id"), "current").otherwise("older")
    )
    age = F.floor((F.col("time") - F.col("latest.at")) / 1_000_000)
    return latest.join(asked, "requested", "left").select(
        "request_id", "received_at", "requested", F.col("latest.model_id").alias("in_force"), age.cast("bigint").alias("age_seconds"), finding.alias("finding")
    )


# Differences between models.


def _weighted_f1(truth: np.ndarray, predicted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weighted F1 for each row of ``counts``, which says how often a draw has each pair of true and predicted grade."""
    total = np.zeros(len(counts))
    for grade in np.unique(truth):
        true, said = truth == grade, predicted == grade
        support = counts[:, true].sum(axis=1)
        total += 2 * counts[:, true & said].sum(axis=1) * support / np.maximum(support + counts[:, said].sum(axis=1), 1)
    return total / counts.sum(axis=1)


def _interval(cells: pd.DataFrame) -> pd.DataFrame:
    """Difference of two models with the interval that it has when as many samples are drawn with replacement.

    ``cells`` counts the samples by true grade and both predictions.  A draw of samples is a draw of cells.
    """
    cells = cells.sort_values(["grade", "grade_a", "grade_b"], ignore_index=True)
    truth, n = cells["grade"].to_numpy(), cells["n"].to_numpy(np.int64)
    generator = np.random.default_rng([int(cells["a"].iloc[0]), int(cells["b"].iloc[0])])
    counts = np.vstack([n, generator.multinomial(n.sum(), n / n.sum(), DRAWS)])
    difference = _weighted_f1(truth, cells["grade_a"].to_numpy(), counts) - _weighted_f1(truth, cells["grade_b"].to_numpy(), counts)
    low, high = np.quantile(difference[1:], [0.025, 0.975])
    return pd.DataFrame({"a": cells["a"].iloc[:1], "b": cells["b"].iloc[:1], "difference": difference[:1], "low": low, "high": high})


def difference_intervals(samples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """``difference`` in weighted F1 of every two of ``models`` (their places ``a`` and ``b``) on the samples, with its 95 % interval.

    Predictions are compared as grades, by each model's dictionary; one without a grade is wrong.  Samples are counted once
    by true grade and the grades that both models give; there are few such cells, whatever the number of samples.
    """
    scored = scoring.with_predictions(samples, {f"_p{i}": m for i, m in enumerate(models)})
    said = [F.coalesce(m.dictionary.decode(f"_p{i}"), F.lit("")) if m.dictionary else F.lit("") for i, m in enumerate(models)]
    joint = scored.groupBy(grade_text(TARGET).alias("grade"), F.array(*said).alias("said")).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations(range(len(models)), 2)])
    cells = joint.select("grade", "said", "n", F.inline(pairs)).groupBy("a", "b", "grade", F.get("said", "a").alias("grade_a"), F.get("said", "b").alias("grade_b")).agg(F.sum("n").alias("n"))
    return cells.groupBy("a", "b").applyInPandas(_interval, "a int, b int, difference double, low double, high double")


def compare_models(spark: SparkSession, samples: DataFrame, models: Iterable[tuple[str, LinearModel]]) -> DataFrame:
    """The same with the models' names as ``model_a`` and ``model_b``, and which of them is ``better`` if that is not chance.

    Models saved in directories are compared by the names of those.  ``MODELS_AT_ONCE`` models are scored at once.
    """
    named = list(models)
    half = model_store.MODELS_AT_ONCE // 2
    blocks = [named[i : i + half] for i in range(0, len(named), half)]
    rows = samples.select(TARGET, *MEASUREMENTS).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for i, j in list(combinations(range(len(blocks)), 2)) or ([(0, 0)] if blocks else []):
            both = blocks[i] if i == j else blocks[i] + blocks[j]
            for r in difference_intervals(rows, [m for _, m in both]).collect() if len(both) > 1 else []:
                out.append((both[r.a][0], both[r.b][0], r.difference, r.low, r.high, both[r.a][0] if r.low > 0 else both[r.b][0] if r.high < 0 else None))
    finally:
        rows.unpersist()
    # Two models of one block come up with every other block; one of the results is enough.
    once = [next(same) for _, same in groupby(sorted(out, key=lambda r: r[:2]), key=lambda r: r[:2])]
    return spark.createDataFrame(once, "model_a string, model_b string, difference double, low double, high double, better string")


def model_difference_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Every two saved models with the difference of their weighted F1, its interval, and the one that is really better."""
    saved_models = read_table(spark, folder, "saved_models")
    good = saved_models.where(F.size("weights") == (F.col("num_classes") - 1) * F.col("num_features")).orderBy("model_id")
    models = [m for block in model_store.stored_model_blocks(good, read_table(spark, folder, "label_maps")) for m in block]
    found = compare_models(spark, usable_samples(read_table(spark, folder, "wine_samples")), [(str(m.model_id), m) for m in models])
    return found.select(*[F.col(c).cast("bigint" if c in ("model_a", "model_b", "better") else "double").alias(c) for c in found.columns])


# Change points.


def accuracy_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each model's logged accuracy began to fall, and whether the fall is more than chance.

    The change point is where the right predictions so far are furthest above their usual share.  They are summed up in
    ranges of time, so a model may have any share of the log.
    """
    log = read_table(spark, folder, "prediction_log").where(F.col("label").isNotNull()).dropDuplicates(["log_id"])
    rows = log.select("model_id", "scored_at", "log_id", (F.col("prediction") == F.col("label")).cast("long").alias("right"), F.lit(1).cast("long").alias("one"))
    summed = so_far(rows, ["scored_at", "log_id"], F.sum, {"at": "one", "right_at": "right"}, ["model_id"])
    totals = rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("right").alias("all_right")).where("rows > 1")
    # Each row but the first may be the first after the change; whole numbers make ties exact.
    t, c = F.col("at") - 1, F.col("right_at") - F.col("right")
    excess = c.cast("decimal(19,0)") * F.col("rows") - t.cast("decimal(19,0)") * F.col("all_right")
    candidates = summed.join(checked_broadcast(totals), "model_id").where("at > 1").select(
        "model_id", "rows", "all_right", F.struct(excess.alias("excess"), (-t).alias("order"), c.alias("right"), "scored_at").alias("change")
    )
    best = candidates.groupBy("model_id", "rows", "all_right").agg(F.max("change").alias("change"))
    share, before = F.col("all_right") / F.col("rows"), -F.col("change.order")
    strength = F.when((share > 0) & (share < 1), F.col("change.excess").cast("double") / F.col("rows") / F.sqrt(F.col("rows") * share * (1 - share))).otherwise(0.0)
    return best.select(
        "model_id", "rows", F.col("change.scored_at").alias("changed_at"), (F.col("change.right") / before).alias("before"),
        ((F.col("all_right") - F.col("change.right")) / (F.col("rows") - before)).alias("after"), strength.alias("strength"), (strength > FALL_STRENGTH).alias("fell"),
    )
