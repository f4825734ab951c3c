"""Model fitting jobs on the labelled samples, each judged on a keyed holdout.

Rows are the labelled samples (distinct, every measurement present, a grade), their class
index from the dictionary fitted on all of them, and a keyed split: 90/10 for the logistic
fits, 70/30 for the comparison of model families.  Prepared rows are persisted for the
duration of a fit (estimators pass over them many times) and released afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators import metrics, models, scoring, trees
from cellarml.operators.features import Standardizer
from cellarml.operators.labels import LabelDictionary
from cellarml.operators.splits import assign_split
from cellarml.plans.preparation import labeled_rows
from cellarml.sources.model_store import LinearModel
from cellarml.sources.tables import new_job_folder, read_table

PIVOT_CLASSES = 10
# Convergence tolerance of the pivot fits.  The objective is badly conditioned (density is
# nearly constant and there is no intercept), so a looser tolerance stops while single
# weights are still visibly off; at most 500 iterations still apply.
PIVOT_TOL = 1e-8
# Measurements with at most so many values are categories: for classifiers, and for boosted grade trees.
CLASS_CATEGORIES, GRADE_CATEGORIES = 11, 4


def split_rows(spark: SparkSession, folder: str, weights=(0.9, 0.1), seed: int = 42):
    """Persisted labelled rows with ``split``, and the dictionary fitted before the split."""
    rows, dictionary = labeled_rows(spark, folder)
    parts = assign_split(rows, "sample_id", weights, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    return parts, dictionary


def _train(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("split") == "train")


def _test(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("split") == "test")


def pivot_classes(dictionary: LabelDictionary) -> int:
    return max(PIVOT_CLASSES, len(dictionary))


def logreg_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Weights (original units) of the 10-class pivot logistic model fitted on the 90% part."""
    parts, dictionary = split_rows(spark, folder)
    try:
        model = models.fit_pivot_logistic(_train(parts), pivot_classes(dictionary), tol=PIVOT_TOL)
    finally:
        parts.unpersist()
    rows = [
        (k, MEASUREMENTS[j], model.weight(k, j))
        for k in range(1, model.num_classes) for j in range(model.num_features)
    ]
    return spark.createDataFrame(rows, "class int, feature string, weight double")


def logreg_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and centred intercepts of an elastic-net (mix 0.8, strength 0.01) fit."""
    parts, dictionary = split_rows(spark, folder)
    try:
        model = models.fit_logistic(_train(parts), len(dictionary), 0.01, 0.8, 500, True)
    finally:
        parts.unpersist()
    rows = []
    for k in range(model.num_classes):
        rows += [(k, MEASUREMENTS[j], model.weight(k, j)) for j in range(model.num_features)]
        rows.append((k, "intercept", model.intercepts[k]))
    return spark.createDataFrame(rows, "class int, term string, value double")


def _holdout_row(spark: SparkSession, train_rows: int, test_rows: int, scored: DataFrame) -> DataFrame:
    s = metrics.evaluate(scored)
    return s.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.lit(test_rows).cast("bigint").alias("test_rows"),
        "accuracy", "weighted_f1",
    )


def _family_scores(parts: DataFrame, dictionary: LabelDictionary, family: str) -> DataFrame:
    """Fit one model family on the train part and return the scored test part."""
    train, test = _train(parts), _test(parts)
    k = len(dictionary)
    if family == "logreg_pivot":
        m = models.fit_pivot_logistic(train, pivot_classes(dictionary), tol=PIVOT_TOL)
        return scoring.score(test.select("label", *MEASUREMENTS), m)
    if family == "logreg_elastic_net":
        m = models.fit_logistic(train, k, 0.01, 0.8, 500, True)
        return scoring.score(test.select("label", *MEASUREMENTS), m)
    if family == "decision_tree":
        indexer = models.index_categories(parts, CLASS_CATEGORIES)
        m = models.fit_decision_tree(train, k, indexer)
        return models.predict_with(m, test.select("label", "features"), indexer)
    if family == "random_forest":
        indexer = models.index_categories(parts, CLASS_CATEGORIES)
        m = models.fit_random_forest(train, k, indexer)
        return models.predict_with(m, test.select("label", "features"), indexer)
    if family in ("mlp_classifier", "mlp_classifier_scaled"):
        if family == "mlp_classifier_scaled":
            scaler = Standardizer.fit(train)
            train = train.select("label", scaler.scaled().alias("features"))
            test = test.select("label", scaler.scaled().alias("features"))
        m = models.fit_mlp(train.select("label", "features"), k)
        return models.predict_with(m, test.select("label", "features"))
    raise ValueError(f"unknown model family {family!r}")


def _holdout_job(spark: SparkSession, folder: str, family: str) -> DataFrame:
    parts, dictionary = split_rows(spark, folder, (0.7, 0.3))
    try:
        counts = {r["split"]: r["n"] for r in parts.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        scored = _family_scores(parts, dictionary, family)
        row = _holdout_row(spark, counts.get("train", 0), counts.get("test", 0), scored).collect()
    finally:
        parts.unpersist()
    return spark.createDataFrame(row, "train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree (depth 5, 32 bins) fitted on the 70% part; holdout accuracy and weighted F1."""
    return _holdout_job(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 20 trees (depth 5) fitted on the 70% part; holdout figures."""
    return _holdout_job(spark, folder, "random_forest")


def mlp_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Network 11-5-4-K on raw measurements; holdout accuracy and weighted F1."""
    return _holdout_job(spark, folder, "mlp_classifier")


def mlp_classifier_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Network 11-5-4-K on measurements scaled by their training standard deviations."""
    return _holdout_job(spark, folder, "mlp_classifier_scaled")


COMPARED_FAMILIES = ("logreg_pivot", "logreg_elastic_net", "decision_tree", "random_forest", "mlp_classifier_scaled")


def model_comparison(spark: SparkSession, folder: str, parallelism: int = 3) -> DataFrame:
    """Holdout accuracy and weighted F1 of each model family on the same 70/30 keyed split.

    Up to ``parallelism`` families are fitted at once: between the steps of one optimiser, cores work for the others.
    """
    parts, dictionary = split_rows(spark, folder, (0.7, 0.3))

    def judged(family: str) -> tuple:
        s = metrics.evaluate(_family_scores(parts, dictionary, family)).first()
        return family, s["rows"], s["accuracy"], s["weighted_f1"]

    try:
        # All fits read the persisted rows, so these are made first.
        parts.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            # The network is last and takes longest, so it starts first.
            out = list(pool.map(judged, reversed(COMPARED_FAMILIES)))[::-1]
    finally:
        parts.unpersist()
    return spark.createDataFrame(out, "model string, rows bigint, accuracy double, weighted_f1 double")


def gbt_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Ten boosted regression trees on the numeric grade; holdout RMSE and rounded accuracy."""
    parts, _ = split_rows(spark, folder, (0.7, 0.3))
    try:
        counts = {r["split"]: r["n"] for r in parts.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        train = _train(parts).select(F.col(TARGET).cast("double").alias(TARGET), "features")
        indexer = models.index_categories(parts, GRADE_CATEGORIES)
        m = models.fit_gbt_regressor(train, TARGET, indexer)
        scored = models.predict_with(m, _test(parts).select(TARGET, "features"), indexer)
        row = scored.agg(
            F.sqrt(F.avg((F.col("prediction") - F.col(TARGET)) ** 2)).alias("rmse"),
            F.avg((F.round("prediction") == F.col(TARGET)).cast("double")).alias("rounded_accuracy"),
        ).first()
    finally:
        parts.unpersist()
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), row["rmse"], row["rounded_accuracy"])],
        "train_rows bigint, test_rows bigint, rmse double, rounded_accuracy double",
    )


def evaluate_candidates(
    fit_rows: DataFrame, check_rows: DataFrame, grid: list[dict], num_classes: int,
    metric: str = "f1", parallelism: int = 2,
) -> list[tuple[dict, float, LinearModel]]:
    """Fit one logistic model per grid entry and measure every model on ``check_rows``.

    Returns ``(params, weighted_f1, rmse, model)`` per candidate; ``metric`` (``f1`` or ``rmse``)
    only selects the winner later, see :func:`_rank`.  Up to ``parallelism`` fits run at once, each an ordinary distributed
    job.  All fitted models are then compiled into one projection over the checking rows and
    measured in a single pass: one confusion aggregate keyed by candidate.
    """
    if metric not in ("f1", "rmse"):
        raise ValueError("metric must be 'f1' or 'rmse'")
    # The vectors are built once and shared by every candidate's fit.
    fit_rows = models.prepare_fit_rows(fit_rows, num_classes).persist(StorageLevel.MEMORY_AND_DISK)

    def run(params: dict) -> LinearModel:
        return models.fit_logistic(
            fit_rows, num_classes, params["reg_param"], params["elastic_net_param"], params["max_iter"],
            params["fit_intercept"],
        )

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(run, grid))
    finally:
        fit_rows.unpersist()
    long = scoring.predictions_by_model(check_rows, fitted, MEASUREMENTS, keep=["label"])
    per_candidate = {r["model"]: r for r in metrics.evaluate(long, ["model"]).collect()}
    out = []
    for i, (params, m) in enumerate(zip(grid, fitted)):
        r = per_candidate.get(i)
        out.append((params, None if r is None else r["weighted_f1"], None if r is None else r["rmse"], m))
    return out


def _rank(results, metric: str):
    """Order ``(params, f1, rmse, model)`` best first by ``metric``: higher F1 or lower RMSE.

    Ties go to the lower candidate id; a candidate without a score comes last.
    """
    def key(r):
        value = r[1] if metric == "f1" else r[2]
        if value is None:
            return (1, 0.0, r[0]["candidate_id"])
        return (0, -value if metric == "f1" else value, r[0]["candidate_id"])

    return sorted(results, key=key)


# Largest tuning grid brought to the driver.
MAX_GRID = 10000


def read_grid(spark: SparkSession, folder: str) -> list[dict]:
    """The candidate settings of the stored tuning grid, in candidate order (bounded)."""
    rows = read_table(spark, folder, "tuning_grid").orderBy("candidate_id").limit(MAX_GRID + 1).collect()
    if len(rows) > MAX_GRID:
        raise ValueError(f"tuning grid larger than {MAX_GRID} candidates")
    return [r.asDict() for r in rows]


def tune_grid(spark: SparkSession, folder: str, metric: str = "f1", parallelism: int = 2) -> DataFrame:
    """Rank the tuning grid's logistic settings on a fixed inner split of the 70% train part.

    Ranking is by validation weighted F1 by default, or by RMSE between class indices with
    ``metric="rmse"``; ``validation_f1`` always reports the weighted F1.
    """
    parts, dictionary = split_rows(spark, folder, (0.7, 0.3))
    grid = read_grid(spark, folder)
    try:
        train = assign_split(_train(parts).drop("bucket", "split"), "sample_id", (0.8, 0.2), seed=7,
                             names=("fit", "check"))
        fit_rows = train.where(F.col("split") == "fit").select("label", "features", *MEASUREMENTS)
        check_rows = train.where(F.col("split") == "check").select("label", "features", *MEASUREMENTS)
        results = evaluate_candidates(fit_rows, check_rows, grid, len(dictionary), metric, parallelism)
    finally:
        parts.unpersist()
    ranked = _rank(results, metric)
    out = [
        (p["candidate_id"], p["reg_param"], p["max_iter"], p["fit_intercept"], p["elastic_net_param"],
         score, i + 1, i == 0)
        for i, (p, score, _, _) in enumerate(ranked)
    ]
    return spark.createDataFrame(
        out,
        "candidate_id int, reg_param double, max_iter int, fit_intercept boolean, elastic_net_param double, "
        "validation_f1 double, rank int, chosen boolean",
    )


def tree_leaf_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each leaf of the 20-tree forest: its rule, predicted grade and holdout rows reaching it."""
    parts, dictionary = split_rows(spark, folder, (0.7, 0.3))
    try:
        indexer = models.index_categories(parts, CLASS_CATEGORIES)
        forest = models.fit_random_forest(_train(parts), len(dictionary), indexer)
        forest.setLeafCol("leaves")
        back = {j: {float(i): float(v) for v, i in m.items()} for j, m in indexer.categoryMaps.items()}
        rules = trees.leaf_rules(spark, forest, new_job_folder(spark, "forest"), MEASUREMENTS, back)
        scored = forest.transform(indexer.transform(models.with_vector(_test(parts).select("features"))))
        counts = trees.leaf_counts(scored).collect()
    finally:
        parts.unpersist()
    rule_of = {(t, leaf): (rule, pred) for t, leaf, rule, pred in rules}
    out = []
    for r in counts:
        rule, pred = rule_of[(r["tree"], r["leaf"])]
        grade = dictionary.values[int(pred)] if int(pred) < len(dictionary) else None
        out.append((r["tree"], r["leaf"], rule, grade, r["rows"]))
    return spark.createDataFrame(out, "tree int, leaf int, rule string, prediction string, rows bigint")
