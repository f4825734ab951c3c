"""Monitoring of the inputs a model is applied to.

A grading model is only trustworthy on measurements like those it was trained on.  The drift
report compares, per measurement, the scoring requests with the training samples: the training
1% / 50% / 99% quantiles (mergeable sketches, one pass), the requests' median, and the share of
requests below the training 1% or above the training 99% quantile.  The quantiles are fitted
once and applied as literals, so the requests are read in one more pass with no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import all_present, grade_text
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import samples as smp
from cellarml.operators import scoring
from cellarml.plans.scoring import _SCORED as SCORED_SQL
from cellarml.plans.scoring import DEFAULT_MODEL, scored_samples, stored_model
from cellarml.sources.model_store import LinearModel, scoring_table
from cellarml.sources.tables import read_table

# A rank error of 1 in 5,000; finer sketches would only be larger to merge.
DRIFT_ACCURACY = 5000


def first_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request once, as first received, with every measurement present."""
    req = read_table(spark, folder, "score_requests")
    first = req.groupBy("request_id").agg(
        F.min_by(F.struct(*MEASUREMENTS), F.col("received_at")).alias("r")
    ).select("request_id", "r.*")
    return first.where(all_present(MEASUREMENTS))


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement: training quantiles, the requests' median and the shares outside training range."""
    train = smp.usable_samples(read_table(spark, folder, "wine_samples").where(F.col("dataset") == "training"), target=None)
    probs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    q = train.agg(*[F.percentile_approx(c, probs, DRIFT_ACCURACY).alias(c) for c in MEASUREMENTS]).first()
    req = first_requests(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(MEASUREMENTS):
        lo, hi = q[c][0], q[c][2]
        aggs += [
            F.percentile_approx(c, F.lit(0.5), DRIFT_ACCURACY).alias(f"m{i}"),
            F.count_if(F.col(c) < F.lit(lo)).alias(f"b{i}"),
            F.count_if(F.col(c) > F.lit(hi)).alias(f"a{i}"),
        ]
    wide = req.agg(*aggs).first()
    rows = [
        (c, float(q[c][0]), float(q[c][1]), float(q[c][2]), wide[f"m{i}"], int(wide["n"]),
         wide[f"b{i}"] / wide["n"] if wide["n"] else None, wide[f"a{i}"] / wide["n"] if wide["n"] else None)
        for i, c in enumerate(MEASUREMENTS)
    ]
    return spark.createDataFrame(
        rows,
        "feature string, train_q01 double, train_q50 double, train_q99 double, request_q50 double, "
        "requests bigint, below_share double, above_share double",
    )


def producer_calibration(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per producer and measured grade: how far the saved model's predicted grade sits from it.

    Rows are distinct usable samples with a grade whose prediction decodes to a grade.
    ``mean_error`` is the mean of predicted minus measured grade and ``exact_share`` the share
    predicted exactly.  The grouping is a partial aggregate, so a producer holding a large
    share of the samples is pre-counted in every partition before the shuffle.
    """
    model = stored_model(spark, folder, model_id)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"))
    scored = scoring.score(rows.select("producer_id", TARGET, *MEASUREMENTS), model)
    decoded = scored.select(
        "producer_id", TARGET, model.dictionary.decode("prediction").cast("double").alias("predicted")
    ).where(F.col("predicted").isNotNull())
    out = decoded.groupBy("producer_id", grade_text(TARGET).alias("grade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col("predicted") - F.col(TARGET)).alias("mean_error"),
        F.avg((F.col("predicted") == F.col(TARGET)).cast("double")).alias("exact_share"),
    )
    return out


_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)
_X = "[" + ", ".join(MEASUREMENTS) + "]"

PRODUCER_CALIBRATION_SQL = f"""
WITH u AS (
  SELECT * FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples) WHERE {_PRESENT} AND quality IS NOT NULL
),
m AS (SELECT * FROM saved_models WHERE model_id = {DEFAULT_MODEL}),
maps AS (SELECT DISTINCT label, value FROM label_maps WHERE model_id = {DEFAULT_MODEL}),
s AS (
  SELECT u.producer_id, u.quality,
    [CASE WHEN k = 0 THEN 0.0 ELSE list_reduce([m.weights[11 * (k - 1) + j + 1] * {_X}[j + 1]
      for j in range(11)], lambda a, b: a + b) END for k in range(m.num_classes)] AS margins
  FROM u, m
),
p AS (
  SELECT producer_id, quality, maps.value::DOUBLE AS predicted
  FROM s JOIN maps ON maps.label = (list_position(margins, list_max(margins)) - 1)::DOUBLE
)
SELECT producer_id, quality::VARCHAR AS grade, count(*)::BIGINT AS rows, avg(predicted - quality) AS mean_error,
       avg(CASE WHEN predicted = quality THEN 1.0 ELSE 0.0 END) AS exact_share
FROM p GROUP BY 1, 2
"""


CALIBRATION_BINS = 10


def probability_calibration(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Whether the saved model's confidence can be trusted: labelled usable samples binned by the
    probability of the predicted class, with the mean confidence and the observed accuracy of
    each bin.

    The top probability is ``1 / sum_j exp(m_j - m_max)``, computed from the margin array once per
    row; bins are tenths of probability.
    """
    model = stored_model(spark, folder, model_id)
    rows = smp.usable_samples(read_table(spark, folder, "wine_samples"), target=None)
    with_m = rows.select(
        model.dictionary.label_of(TARGET).alias("label"), scoring.margins(model).alias("m")
    ).where(F.col("label").isNotNull())
    top = with_m.select(
        "label", "m", F.array_max("m").alias("top")
    ).select(
        "label",
        (F.array_position("m", F.col("top")) - 1).cast("double").alias("prediction"),
        (F.lit(1.0) / F.aggregate("m", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top")))).alias("p"),
    )
    binned = top.select(
        F.least(F.floor(F.col("p") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int").alias("bin"),
        "p", (F.col("prediction") == F.col("label")).cast("double").alias("hit"),
    )
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("p").alias("mean_confidence"),
        F.avg("hit").alias("accuracy"),
    )


PROBABILITY_CALIBRATION_SQL = f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples) WHERE {_PRESENT}),
m AS (SELECT * FROM saved_models WHERE model_id = {DEFAULT_MODEL}),
maps AS (SELECT DISTINCT label, value FROM label_maps WHERE model_id = {DEFAULT_MODEL}),
s AS (
  SELECT (SELECT min(label) FROM maps WHERE maps.value = u.quality::VARCHAR) AS label,
    [CASE WHEN k = 0 THEN 0.0 ELSE list_reduce([m.weights[11 * (k - 1) + j + 1] * {_X}[j + 1]
      for j in range(11)], lambda a, b: a + b) END for k in range(m.num_classes)] AS margins
  FROM u, m
),
p AS (
  SELECT label, (list_position(margins, list_max(margins)) - 1)::DOUBLE AS prediction,
         1.0 / list_sum([exp(x - list_max(margins)) for x in margins]) AS p
  FROM s WHERE label IS NOT NULL
)
SELECT least(floor(p * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1})::INTEGER AS bin, count(*)::BIGINT AS rows,
       avg(p) AS mean_confidence, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY 1
"""


def grade_shift_by_month(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per UTC month of measurement and grade: how many samples were given it by tasters and by the model.

    It shows seasons and vintages in what producers send, and whether the model follows them.  Shares
    are of all samples of the month; a missing grade is a grade of its own.
    """
    model = stored_model(spark, folder, model_id)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("measured_at") / 86_400).cast("int"))
    given = F.struct(grade_text(TARGET).alias("grade"), F.lit(1).alias("measured"), F.lit(0).alias("predicted"))
    guessed = F.struct(model.dictionary.decode("prediction").alias("grade"), F.lit(0).alias("measured"), F.lit(1).alias("predicted"))
    both = scored_samples(spark, folder, model_id).select(F.trunc(day, "month").alias("month"), F.inline(F.array(given, guessed)))
    counts = both.groupBy("month", "grade").agg(F.sum("measured").alias("measured"), F.sum("predicted").alias("predicted"))
    month = Window.partitionBy("month")
    return counts.select("*", *((F.col(c) / F.sum(c).over(month)).alias(f"{c}_share") for c in ("measured", "predicted")))


GRADE_SHIFT_BY_MONTH_SQL = SCORED_SQL + """
, g AS (
  SELECT date_trunc('month', measured_at)::DATE AS month, quality::VARCHAR AS given, maps.value AS guessed
  FROM scored LEFT JOIN maps ON maps.label = scored.prediction
),
c AS (SELECT month, given AS grade, 1 AS m, 0 AS p FROM g UNION ALL SELECT month, guessed, 0, 1 FROM g),
n AS (SELECT month, grade, sum(m)::BIGINT AS measured, sum(p)::BIGINT AS predicted FROM c GROUP BY 1, 2)
SELECT *, measured / sum(measured) OVER (PARTITION BY month), predicted / sum(predicted) OVER (PARTITION BY month) FROM n
"""


def prediction_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged prediction made again with today's model and sample, and what has become of it.

    ``finding`` is ``no_model``, ``no_sample``, ``unusable`` (a measurement is missing), ``changed`` or ``same``.
    """
    log = read_table(spark, folder, "prediction_log").select("log_id", "model_id", "sample_id", F.col("prediction").alias("logged"))
    samples = smp.distinct_samples(read_table(spark, folder, "wine_samples").select("sample_id", *MEASUREMENTS))
    found = log.dropDuplicates(["log_id"]).join(samples.withColumn("_found", F.lit(True)), "sample_id", "left")
    models = scoring_table(read_table(spark, folder, "saved_models"), read_table(spark, folder, "label_maps"), MEASUREMENTS)
    again = scoring.score_per_row_model(found, models, MEASUREMENTS)
    finding = (
        F.when(~F.col("_known"), "no_model").when(F.col("_found").isNull(), "no_sample").when(~all_present(MEASUREMENTS), "unusable")
        .when(F.col("_pred") != F.col("logged"), "changed").otherwise("same")
    )
    replayed = F.when(finding.isin("changed", "same"), F.col("_pred"))
    return again.select("log_id", "model_id", "sample_id", "logged", replayed.alias("replayed"), finding.alias("finding"))


PREDICTION_REPLAY_JOB_SQL = f"""
WITH log AS (SELECT DISTINCT ON (log_id) * FROM prediction_log),
samples AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples),
j AS (
  SELECT log.log_id, log.model_id, log.sample_id, log.prediction AS logged, m.model_id AS known, s.sample_id AS found,
    ({_PRESENT}) AS usable, [CASE WHEN k = 0 THEN 0.0 ELSE list_reduce([m.weights[11 * (k - 1) + j + 1] * {_X}[j + 1]
      for j in range(11)], lambda a, b: a + b) END for k in range(m.num_classes)] AS margins
  FROM log LEFT JOIN samples s ON s.sample_id = log.sample_id LEFT JOIN saved_models m ON m.model_id = log.model_id
),
r AS (SELECT *, (list_position(margins, list_max(margins)) - 1)::DOUBLE AS again FROM j)
SELECT log_id, model_id, sample_id, logged, CASE WHEN known IS NOT NULL AND found IS NOT NULL AND usable THEN again END AS replayed,
  CASE WHEN known IS NULL THEN 'no_model' WHEN found IS NULL THEN 'no_sample' WHEN NOT usable THEN 'unusable'
       WHEN again != logged THEN 'changed' ELSE 'same' END AS finding
FROM r
"""


def correct_if_shuffled(pairs: DataFrame, model: LinearModel) -> DataFrame:
    """Counts of ``rows`` and of ``right`` predictions, to be summed by ``feature``, whose value is taken from ``next``.

    ``pairs`` has a ``label`` and the measurements ``own`` and ``next``.  Where ``feature`` is null, all values are the row's own.
    """
    names = model.feature_names
    sides = [F.col(side)[c].cast("double").alias(f"{side}_{c}") for side in ("own", "next") for c in names]

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            label = batch["label"].to_numpy()
            right = []
            for shuffled in (None, *MEASUREMENTS):
                columns = [batch[f"next_{c}" if c == shuffled else f"own_{c}"].to_numpy() for c in names]
                right.append(int((scoring.predicted_classes(model, columns) == label).sum()))
            yield pd.DataFrame({"feature": [None, *MEASUREMENTS], "rows": len(batch), "right": right})

    return pairs.select("label", *sides).mapInPandas(count, "feature string, rows long, right long")


def measurement_importance(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL, seed: int = 42) -> DataFrame:
    """Per measurement: how many correct predictions the model loses if that measurement is shuffled.

    Samples are ordered by a hash of their id, and each takes the value of the next one, the last that
    of the first.  The order is cut into ranges of the hash, so no task sorts all samples.
    """
    rows = scored_samples(spark, folder, model_id).where(F.col("label").isNotNull()).select("sample_id", "label", *MEASUREMENTS)
    values = F.struct(*MEASUREMENTS)
    keyed = rows.select("label", values.alias("own"), F.md5(F.concat(F.lit(f"{seed}:"), F.col("sample_id").cast("string"))).alias("hash"))
    keyed = keyed.withColumn("range", F.substring("hash", 1, 3))
    # At most 4,096 ranges: the first sample of each follows the last one of the range before.
    firsts = keyed.groupBy("range").agg(F.min_by("own", "hash").alias("first"))
    order = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("after"))
    following = F.lead("own").over(Window.partitionBy("range").orderBy("hash"))
    pairs = keyed.withColumn("next", following).join(F.broadcast(after), "range").select("label", "own", F.coalesce("next", "after").alias("next"))
    tried = correct_if_shuffled(pairs, stored_model(spark, folder, model_id))
    counts = tried.groupBy("feature").agg(F.sum("rows").alias("rows"), F.sum("right").alias("right"))
    plain = F.max(F.when(F.col("feature").isNull(), F.col("right"))).over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("correct", plain).where("feature is not null").select(
        "feature", "rows", "correct", F.col("right").alias("shuffled_correct"), ((F.col("correct") - F.col("right")) / F.col("rows")).alias("accuracy_drop")
    )


_SHUFFLED = ", ".join(f"('{c}', [{', '.join(f'next.{x}' if x == c else f'own.{x}' for x in MEASUREMENTS)}])" for c in MEASUREMENTS)
MEASUREMENT_IMPORTANCE_SQL = SCORED_SQL + f"""
, o AS (SELECT scored AS own, row_number() OVER (ORDER BY md5('42:' || sample_id)) AS place FROM scored WHERE label IS NOT NULL),
n AS (SELECT count(*) AS n FROM o),
pairs AS (SELECT a.own, b.own AS next FROM o a JOIN n ON true JOIN o b ON b.place = a.place % n.n + 1),
x AS (SELECT own, unnest([{_SHUFFLED}]) AS t FROM pairs),
tried AS (
  SELECT own.label AS label, own.prediction AS plain, t[1] AS feature, [CASE WHEN k = 0 THEN 0.0 ELSE list_reduce([m.weights[11 * (k - 1) + j + 1] * t[2][j + 1]
    for j in range(11)], lambda a, b: a + b) END for k in range(m.num_classes)] AS margins
  FROM x, m
)
SELECT feature, count(*)::BIGINT AS rows, count(*) FILTER (plain = label)::BIGINT AS correct,
  count(*) FILTER (list_position(margins, list_max(margins)) - 1 = label)::BIGINT AS shuffled_correct,
  (count(*) FILTER (plain = label) - count(*) FILTER (list_position(margins, list_max(margins)) - 1 = label)) / count(*) AS accuracy_drop
FROM tried GROUP BY feature
"""
