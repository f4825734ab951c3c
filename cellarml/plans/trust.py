"""How far the grades that a saved model gives to scoring requests can be trusted.

Every job calibrates on labelled samples and applies what it learned to the requests as literals, so requests
are read once and never joined with samples.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import grade_text
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import scoring
from cellarml.operators.ordered import kth_lowest, so_far
from cellarml.operators.samples import distinct_samples, first_copies, require_present, usable_samples
from cellarml.plans.scoring import DEFAULT_MODEL, stored_model
from cellarml.sources.model_store import LinearModel
from cellarml.sources.tables import read_table, saved

#: Share of all training samples below which a distance counts as unusual.
UNUSUAL_SHARE = 0.001


def labelled(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return usable_samples(read_table(spark, folder, "wine_samples").where(F.col("dataset") == dataset))


# Prediction sets.


def _true_probability(samples: DataFrame, model: LinearModel) -> DataFrame:
    """``score``: the probability that the model gives to the grade of a sample, 0 for a grade it doesn't know."""
    rows = scoring.with_probabilities(samples, model, [model.dictionary.label_of(TARGET).cast("int").alias("label")])
    return rows.select(F.coalesce(F.get("probabilities", F.col("label")), F.lit(0.0)).alias("score"))


def set_threshold(samples: DataFrame, model: LinearModel, miss: float = 0.1) -> float:
    """Least probability of a class in a prediction set, so that the true grade is missing in a share of ``miss`` at most.

    This is split-conformal calibration: the ``miss * (n + 1)``-th lowest probability that the ``n`` samples' true grades got.
    """
    scores = saved(_true_probability(samples, model))
    rank = int((scores.count() + 1) * miss + 1e-9)
    return kth_lowest(scores, [("score", rank)])[0] if rank else 0.0


def _grades_from(threshold: float, model: LinearModel) -> Column:
    """Grades of all classes with at least that probability, the most probable first; classes without a grade are left out."""
    classes = F.transform("probabilities", lambda p, k: F.struct((-p).alias("p"), k.alias("k"), model.dictionary.decode(k.cast("double")).alias("grade")))
    likely = F.filter(classes, lambda c: (c.p <= -threshold) & c.grade.isNotNull())
    return F.transform(F.array_sort(likely), lambda c: c.grade)


def prediction_sets(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL, miss: float = 0.1, skip_missing: bool = True) -> DataFrame:
    """The grades that the wine of each request may have; the true one is among them in a share of ``1 - miss`` of all cases.

    Requests with a missing measurement are skipped, or an error unless ``skip_missing``.
    """
    model = stored_model(spark, folder, model_id)
    threshold = set_threshold(labelled(spark, folder, "validation"), model, miss)
    requests = first_copies(read_table(spark, folder, "score_requests"), MEASUREMENTS, MEASUREMENTS, skip_missing)
    return scoring.with_probabilities(requests, model, ["request_id"]).select("request_id", _grades_from(threshold, model).alias("grades"))


def prediction_set_coverage(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL, miss: float = 0.1) -> DataFrame:
    """On test samples: how often the set holds the true grade, and how many grades it has on average."""
    model = stored_model(spark, folder, model_id)
    threshold = set_threshold(labelled(spark, folder, "validation"), model, miss)
    rows = scoring.with_probabilities(labelled(spark, folder, "test"), model, [grade_text(TARGET).alias("grade")])
    sets = rows.select("grade", _grades_from(threshold, model).alias("grades"))
    return sets.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.array_contains("grades", F.col("grade")).cast("double")).alias("covered"), F.avg(F.size("grades")).alias("mean_size")
    )


# Recalibrated probabilities.


def _confident(rows: DataFrame, model: LinearModel, keep: list[str | Column]) -> DataFrame:
    """``keep``, the predicted ``grade`` and its probability, the ``confidence``."""
    best = F.array_max("probabilities")
    grade = model.dictionary.decode((F.array_position("probabilities", best) - 1).cast("double"))
    return scoring.with_probabilities(rows, model, keep).select("*", grade.alias("grade"), best.alias("confidence")).drop("probabilities")


def _right(samples: DataFrame, model: LinearModel) -> DataFrame:
    """``confidence`` of each sample's prediction and whether it is ``right`` (1 or 0)."""
    return _confident(samples, model, [grade_text(TARGET).alias("true")]).select("confidence", F.coalesce((F.col("grade") == F.col("true")).cast("double"), F.lit(0.0)).alias("right"))


class Calibration:
    """Share of right predictions by confidence: the rising step function that fits the samples best (isotonic regression)."""

    def __init__(self, samples: DataFrame) -> None:
        fitted = IsotonicRegression(featuresCol="confidence", labelCol="right").fit(samples) if samples.limit(1).count() else None
        steps = list(zip(fitted.boundaries, fitted.predictions, strict=True)) if fitted else []
        #: Confidence from which each value holds, and the values.
        self.steps = [s for i, s in enumerate(steps) if i == 0 or s[1] != steps[i - 1][1]]

    def apply(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the value at ``confidence``; between samples that of the next lower one holds."""
        values = F.array(*[F.lit(float(value)) for _, value in self.steps])
        if len(self.steps) < 2:
            return rows.withColumn(output, F.lit(float(self.steps[0][1]) if self.steps else None).cast("double"))
        splits = [-float("inf"), *(float(start) for start, _ in self.steps[1:]), float("inf")]
        placed = Bucketizer(splits=splits, inputCol="confidence", outputCol="_step").transform(rows)
        return placed.withColumn(output, F.get(values, F.col("_step").cast("int"))).drop("_step")


def recalibrated_probabilities(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Grade of each request with the share of validation samples graded with such confidence that were right."""
    model = stored_model(spark, folder, model_id)
    calibration = Calibration(_right(labelled(spark, folder, "validation"), model))
    requests = first_copies(read_table(spark, folder, "score_requests"), MEASUREMENTS, MEASUREMENTS)
    return calibration.apply(_confident(requests, model, ["request_id"])).select("request_id", "grade", "confidence", "probability")


def calibration_error(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL, bins: int = 20) -> DataFrame:
    """On test samples: mean difference between the promised and the true share of right predictions, before and after."""
    model = stored_model(spark, folder, model_id)
    calibration = Calibration(_right(labelled(spark, folder, "validation"), model))
    rows = calibration.apply(_right(labelled(spark, folder, "test"), model))
    kinds = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(c).alias("promised")) for name, c in (("before", "confidence"), ("after", "probability"))])
    each = rows.select("right", F.inline(kinds)).groupBy("stage", F.floor(F.col("promised") * bins).alias("bin"))
    gaps = each.agg(F.count(F.lit(1)).alias("n"), F.abs(F.avg("promised") - F.avg("right")).alias("gap"))
    return gaps.groupBy("stage").agg((F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("error"))


# Unusual requests.


def _distance(train: DataFrame) -> Column:
    """Mahalanobis distance of a row of measurements from the rows of ``train``."""
    pairs = [(i, j) for i in range(len(MEASUREMENTS)) for j in range(i + 1)]
    figures = train.agg(*[F.avg(c) for c in MEASUREMENTS], *[F.covar_samp(MEASUREMENTS[i], MEASUREMENTS[j]) for i, j in pairs]).first()
    means, covariance = figures[: len(MEASUREMENTS)], np.zeros((len(MEASUREMENTS),) * 2)
    for (i, j), value in zip(pairs, figures[len(MEASUREMENTS) :], strict=True):
        covariance[i, j] = covariance[j, i] = np.nan if value is None else value
    spread = np.sqrt(np.diag(covariance))
    # Scaled to a spread of 1, the units of measurements don't matter.
    if not (np.isfinite(covariance).all() and (spread > 0).all() and np.linalg.matrix_rank(covariance / np.outer(spread, spread), hermitian=True) == len(spread)):
        raise ValueError("the training samples' measurements have no invertible covariance: one is constant or follows from others")
    lower = np.linalg.inv(np.linalg.cholesky(covariance / np.outer(spread, spread)))
    scaled = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(MEASUREMENTS, means, spread, strict=True)]
    squares = [F.pow(sum((float(row[j]) * scaled[j] for j in range(1, i + 1)), float(row[0]) * scaled[0]), 2.0) for i, row in enumerate(lower)]
    return F.sqrt(sum(squares[1:], squares[0]))


def unusual_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each request from the training samples as a whole, and the share of those that are as far away."""
    samples = read_table(spark, folder, "wine_samples").where(F.col("dataset") == "training")
    train = require_present(distinct_samples(samples), MEASUREMENTS, skip_missing=True).select(*MEASUREMENTS)
    distance = _distance(train).alias("distance")
    requests = saved(first_copies(read_table(spark, folder, "score_requests"), ["producer_id", *MEASUREMENTS], MEASUREMENTS).select("request_id", "producer_id", distance))
    # Equal distances are counted first, so each occurs once in the order.
    both = train.select(distance, F.lit(1).alias("n")).union(requests.select("distance", F.lit(0)))
    counts = both.groupBy("distance").agg(F.sum("n").alias("n")).withColumn("nearness", -F.col("distance"))
    ranked = so_far(counts, ["nearness"], F.sum, {"as_far": "n"})
    total = train.count()
    rarity = F.col("as_far") / F.lit(float(total))
    return requests.join(ranked, "distance").select("request_id", "producer_id", "distance", rarity.alias("rarity"), (rarity < UNUSUAL_SHARE).alias("unusual"))
