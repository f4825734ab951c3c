"""Preparation reports over the labelled samples: cleaning, features, dictionaries and splits.

Every report reads ``wine_samples`` and first removes exact repeats (rows sharing a
``sample_id`` are copies).  *Usable* samples have all 11 measurements present (neither null
nor NaN); *labelled* samples also have a grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.columns import feature_array, grade_text
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import features as feats
from cellarml.operators import samples as smp
from cellarml.operators.labels import LabelDictionary, label_frame, rank_shift, with_labels
from cellarml.operators.splits import assign_split, split_counts as count_parts, split_label_balance
from cellarml.operators.stages import FeatureStages
from cellarml.sources.tables import new_job_folder, read_table

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Columns whose sketch estimate is at most this many values are recounted exactly.
EXACT_DISTINCT_BELOW = 1000


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wine_samples")


def labelled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples with every measurement present and a grade."""
    return smp.usable_samples(samples(spark, folder))


def labeled_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, LabelDictionary]:
    """Labelled samples with ``label`` and ``features`` (plus the measurement columns), and the
    dictionary fitted on them."""
    rows = labelled_samples(spark, folder)
    dictionary = LabelDictionary.fit(rows, TARGET)
    out = rows.select(
        "sample_id", TARGET, *MEASUREMENTS,
        dictionary.label_of(TARGET).alias("label"), feature_array(MEASUREMENTS).alias("features"),
    )
    return out, dictionary


def sample_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct sample, all columns."""
    return smp.distinct_samples(samples(spark, folder))


def unusable_samples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Samples that cannot be assembled or labelled, with the reason counted, written to a
    Parquet quarantine table (``out``, default a new folder under the shared root) and read back."""
    path = out or new_job_folder(spark, "unusable-samples")
    smp.unusable_samples(samples(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def measurement_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Null, NaN, negative and present counts per measurement and the grade."""
    return smp.measurement_validity(samples(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 distinct samples by id."""
    return smp.preview(samples(spark, folder), 20)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of usable samples (grade ignored)."""
    return smp.assemble(samples(spark, folder))


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measurement."""
    return feats.feature_stats(assemble_features(spark, folder))


def feature_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements divided by their sample standard deviation over all usable samples."""
    rows = assemble_features(spark, folder)
    scaler = feats.Standardizer.fit(rows)
    return rows.select("sample_id", scaler.scaled().alias("scaled"))


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1/25/50/75/99% quantiles of each measurement over usable samples.

    One pass of mergeable quantile sketches (``percentile_approx``); each returned value
    occurs in the data and its rank is within ``n / QUANTILE_ACCURACY`` of the target.
    """
    rows = assemble_features(spark, folder)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    wide = rows.agg(*[
        F.percentile_approx(F.col("features").getItem(j), probs, QUANTILE_ACCURACY).alias(f"q{j}")
        for j in range(len(MEASUREMENTS))
    ])
    stack = ", ".join(f"'{n}', q{j}" for j, n in enumerate(MEASUREMENTS))
    long = wide.selectExpr(f"stack({len(MEASUREMENTS)}, {stack}) as (feature, q)")
    return long.select(
        "feature", *[F.col("q").getItem(i).alias(name) for i, name in enumerate(["q01", "q25", "q50", "q75", "q99"])]
    )


def feature_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of each measurement and the grade.

    A HyperLogLog++ sketch per column in one pass gives the estimate; columns whose estimate
    is small are then recounted exactly from distinct ``(column, value)`` pairs, which is
    cheap because a small column contributes few pairs after the map-side de-duplication.
    """
    cols = MEASUREMENTS + [TARGET]
    rows = smp.distinct_samples(samples(spark, folder)).select(
        *[feats._normalised(F.col(c)).alias(c) for c in cols]
    ).cache()
    try:
        est = rows.agg(*[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in cols]).collect()[0]
        small = [c for c in cols if est[c] <= EXACT_DISTINCT_BELOW]
        exact = {}
        if small:
            stack = ", ".join(f"'{c}', {c}" for c in small)
            pairs = rows.selectExpr(f"stack({len(small)}, {stack}) as (feature, value)").where("value IS NOT NULL")
            got = pairs.distinct().groupBy("feature").count().collect()
            exact = {r["feature"]: r["count"] for r in got}
            exact.update({c: 0 for c in small if c not in exact})
    finally:
        rows.unpersist()
    values = [(c, float(exact.get(c, est[c]))) for c in cols]
    return spark.createDataFrame(values, "feature string, distinct_estimate double")


def label_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The label dictionary of all distinct samples with a grade: (value, label, n)."""
    return label_frame(smp.distinct_samples(samples(spark, folder)), TARGET).select("value", "label", "n")


def label_index_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test samples indexed by the dictionary of training samples, never refitted."""
    # Copies of a sample are identical, so each dataset can be filtered before de-duplication.
    raw = samples(spark, folder)
    dictionary = label_frame(smp.distinct_samples(raw.where(F.col("dataset") == "training")), TARGET)
    held = smp.distinct_samples(raw.where(F.col("dataset").isin("validation", "test")))
    return with_labels(held, dictionary, TARGET).select("sample_id", "dataset", grade_text(TARGET).alias("value"), "label")


def label_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How grade ranks differ between a training dictionary and one refitted on test samples."""
    raw = samples(spark, folder)
    before = label_frame(smp.distinct_samples(raw.where(F.col("dataset") == "training")), TARGET)
    after = label_frame(smp.distinct_samples(raw.where(F.col("dataset") == "test")), TARGET)
    return rank_shift(before, after)


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """(sample_id, label, features) of labelled samples."""
    rows = labelled_samples(spark, folder)
    labelled = with_labels(rows, label_frame(rows, TARGET), TARGET)
    return labelled.select("sample_id", "label", feature_array(MEASUREMENTS).alias("features"))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed 90/10 train/test part of every distinct sample (seed 42)."""
    ids = samples(spark, folder).select("sample_id").distinct()
    return assign_split(ids, "sample_id", (0.9, 0.1), seed=42).select("sample_id", "bucket", "split")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of labelled samples in each part of the keyed 90/10 split."""
    rows = assign_split(labelled_samples(spark, folder).select("sample_id"), "sample_id", (0.9, 0.1), seed=42)
    return count_parts(rows)


def split_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance of each part of the keyed 90/10 split."""
    rows, dictionary = labeled_rows(spark, folder)
    parts = assign_split(rows, "sample_id", (0.9, 0.1), seed=42)
    return split_label_balance(parts, dictionary).select("split", "label", "value", "n", "share")


def vector_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature slot: distinct values, whether categorical (at most 11) and its categories."""
    return feats.category_table(assemble_features(spark, folder), MEASUREMENTS, 11)


def vector_index_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors with categorical slots recoded to their category index."""
    rows = assemble_features(spark, folder)
    index = feats.CategoryIndex.fit(rows, len(MEASUREMENTS), 11)
    return rows.select("sample_id", index.indexed().alias("indexed"))


def feature_stages_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit dictionary and scale on the 90% train part only, save them as one unit, load them back
    and apply them unchanged to the test part."""
    rows = assign_split(labelled_samples(spark, folder), "sample_id", (0.9, 0.1), seed=42)
    stages = FeatureStages.fit(rows.where(F.col("split") == "train"))
    path = out or new_job_folder(spark, "feature-stages")
    stages.save(spark, path)
    loaded = FeatureStages.load(spark, path)
    return loaded.transform(rows.where(F.col("split") == "test"), "sample_id")


# Reference SQL (DuckDB) for the reports above.

_M = MEASUREMENTS
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _M)
_DISTINCT = "SELECT DISTINCT ON (sample_id) * FROM wine_samples"
_USABLE = f"SELECT * FROM ({_DISTINCT}) WHERE {_PRESENT}"
_LABELLED = f"SELECT * FROM ({_USABLE}) WHERE quality IS NOT NULL"
_FEATURES = "[" + ", ".join(_M) + "]"
_BUCKET = "(('0x' || substr(md5('42:' || sample_id::VARCHAR), 1, 8))::BIGINT % 10000)::INTEGER"


def _dictionary_sql(rows: str) -> str:
    return (
        f"SELECT value, (row_number() OVER (ORDER BY n DESC, value ASC) - 1)::DOUBLE AS label, n FROM ("
        f"SELECT quality::VARCHAR AS value, count(*)::BIGINT AS n FROM ({rows}) "
        f"WHERE quality IS NOT NULL GROUP BY 1)"
    )


SAMPLE_DEDUP_SQL = _DISTINCT

UNUSABLE_SAMPLES_SQL = f"""
SELECT sample_id,
  ({" + ".join(f"({c} IS NULL)::INT" for c in _M)})::INTEGER AS null_features,
  ({" + ".join(f"coalesce(isnan({c}), false)::INT" for c in _M)})::INTEGER AS nan_features,
  quality IS NULL AS missing_grade
FROM ({_DISTINCT})
WHERE NOT ({_PRESENT}) OR quality IS NULL
"""

MEASUREMENT_VALIDITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE isnan({c}))::BIGINT AS nans, count(*) FILTER (WHERE {c} < 0)::BIGINT AS negatives, "
    f"(count(*) - count(*) FILTER (WHERE {c} IS NULL) - count(*) FILTER (WHERE isnan({c})))::BIGINT AS present "
    f"FROM ({_DISTINCT})"
    for c in _M + ["quality"]
)

PREVIEW_ROWS_SQL = f"SELECT * FROM ({_DISTINCT}) ORDER BY sample_id LIMIT 20"

ASSEMBLE_FEATURES_SQL = f"SELECT sample_id, {_FEATURES} AS features FROM ({_USABLE})"

FEATURE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM ({_USABLE})"
    for c in _M
)

FEATURE_STANDARDIZE_SQL = f"""
WITH u AS ({_USABLE}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in _M)} FROM u)
SELECT sample_id, [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in _M)}] AS scaled
FROM u, s
"""

LABEL_INDEX_FIT_SQL = _dictionary_sql(_DISTINCT)

LABEL_INDEX_APPLY_SQL = f"""
WITH d AS ({_DISTINCT}),
dict AS ({_dictionary_sql("SELECT * FROM d WHERE dataset = 'training'")})
SELECT d.sample_id, d.dataset, d.quality::VARCHAR AS value, dict.label
FROM d LEFT JOIN dict ON dict.value = d.quality::VARCHAR
WHERE d.dataset IN ('validation', 'test')
"""

LABEL_RANK_SHIFT_SQL = f"""
WITH d AS ({_DISTINCT}),
a AS ({_dictionary_sql("SELECT * FROM d WHERE dataset = 'training'")}),
b AS ({_dictionary_sql("SELECT * FROM d WHERE dataset = 'test'")})
SELECT coalesce(a.value, b.value) AS value, a.label AS train_label, a.n AS train_n,
       b.label AS test_label, b.n AS test_n,
       CASE WHEN a.label IS NOT NULL AND b.label IS NOT NULL THEN a.label <> b.label END AS shifted
FROM a FULL OUTER JOIN b ON a.value = b.value
"""

LABELED_POINTS_SQL = f"""
WITH l AS ({_LABELLED}), dict AS ({_dictionary_sql("SELECT * FROM l")})
SELECT l.sample_id, dict.label, {_FEATURES} AS features
FROM l JOIN dict ON dict.value = l.quality::VARCHAR
"""

RANDOM_SPLIT_SQL = f"""
SELECT sample_id, {_BUCKET} AS bucket, CASE WHEN {_BUCKET} < 9000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT sample_id FROM wine_samples)
"""

SPLIT_COUNTS_SQL = f"""
SELECT CASE WHEN {_BUCKET} < 9000 THEN 'train' ELSE 'test' END AS split, count(*)::BIGINT AS rows
FROM ({_LABELLED}) GROUP BY 1
"""

SPLIT_GRADE_COUNTS_SQL = f"""
WITH l AS ({_LABELLED}), dict AS ({_dictionary_sql("SELECT * FROM l")}),
c AS (
  SELECT CASE WHEN {_BUCKET} < 9000 THEN 'train' ELSE 'test' END AS split, dict.label, dict.value, count(*)::BIGINT AS n
  FROM l JOIN dict ON dict.value = l.quality::VARCHAR GROUP BY 1, 2, 3
)
SELECT split, label, value, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""

VECTOR_INDEX_FIT_SQL = f"""
WITH u AS ({_USABLE}),
pairs AS (
  SELECT DISTINCT slot, CASE WHEN v = 0 THEN 0.0 ELSE v END AS v FROM (
    {" UNION ALL ".join(f"SELECT {j} AS slot, {c} AS v FROM u" for j, c in enumerate(_M))}
  )
),
counts AS (SELECT slot, count(*)::BIGINT AS distinct_values FROM pairs GROUP BY slot),
names AS (SELECT * FROM (VALUES {", ".join(f"({j}, '{c}')" for j, c in enumerate(_M))}) t(slot, feature))
SELECT counts.slot::INTEGER AS slot, names.feature, counts.distinct_values, counts.distinct_values <= 11 AS categorical,
  CASE WHEN counts.distinct_values <= 11 THEN
    (SELECT list(v ORDER BY (v <> 0), v) FROM pairs p WHERE p.slot = counts.slot) END AS categories
FROM counts JOIN names ON names.slot = counts.slot
"""

FEATURE_STAGES_FIT_SQL = f"""
WITH l AS ({_LABELLED}),
parts AS (SELECT *, {_BUCKET} < 9000 AS is_train FROM l),
dict AS ({_dictionary_sql("SELECT * FROM parts WHERE is_train")}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in _M)} FROM parts WHERE is_train)
SELECT sample_id, dict.label,
  [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in _M)}] AS scaled
FROM parts LEFT JOIN dict ON dict.value = parts.quality::VARCHAR, s
WHERE NOT is_train
"""

VECTOR_INDEX_APPLY_SQL = f"""
WITH fit AS ({VECTOR_INDEX_FIT_SQL}),
u AS ({_USABLE})
SELECT sample_id, [{", ".join(
    f"CASE WHEN (SELECT categorical FROM fit WHERE slot = {j}) "
    f"THEN (list_position((SELECT categories FROM fit WHERE slot = {j}), CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END) - 1)::DOUBLE "
    f"ELSE {c} END"
    for j, c in enumerate(_M)
)}] AS indexed
FROM u
"""
