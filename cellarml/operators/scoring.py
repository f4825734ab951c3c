"""Scoring with linear models compiled into Catalyst expressions.

A model's weights are small, so they become literals in the plan: margins, the predicted
class and probabilities are plain arithmetic inside whole-stage code generation.  Scoring is
a narrow projection; it never shuffles the scored rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cellarml.functions.columns import argmax_index
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.model_store import LinearModel


def margin_columns(model: LinearModel, features: Sequence[str] | None = None) -> list[Column]:
    """One margin expression per class: ``intercept_k + sum_j w_kj * x_j``.

    ``features`` names the input columns in the model's feature order (default: the model's
    own feature names).  A class whose weights and intercept are all zero has margin 0.
    """
    names = list(features) if features is not None else list(model.feature_names)
    if len(names) != model.num_features:
        raise ValueError(f"model {model.model_id} takes {model.num_features} features, got {len(names)}")
    out = []
    for k in range(model.num_classes):
        b = model.intercepts[k] if model.intercepts else 0.0
        terms = [(model.weight(k, j), names[j]) for j in range(model.num_features)]
        if b == 0.0 and all(w == 0.0 for w, _ in terms):
            out.append(F.lit(0.0))
            continue
        expr = F.lit(float(b)) if b != 0.0 else None
        for w, name in terms:
            term = F.lit(float(w)) * F.col(name)
            expr = term if expr is None else expr + term
        out.append(expr)
    return out


def margins(model: LinearModel, features: Sequence[str] | None = None) -> Column:
    """All class margins of a row as ``array<double>``."""
    return F.array(*margin_columns(model, features))


def with_predictions(
    rows: DataFrame, named: dict[str, LinearModel], features: Sequence[str] | None = None
) -> DataFrame:
    """Append one predicted-class column per model, named by the keys of ``named``.

    The margin arrays are computed in one projection and the arg-max in the next; the arrays
    are referenced, not re-evaluated, so the generated code grows linearly with the models.
    """
    keep = [F.col(c) for c in rows.columns]
    arrays = {name: f"_m_{i}" for i, name in enumerate(named)}
    staged = rows.select(*keep, *[margins(m, features).alias(arrays[n]) for n, m in named.items()])
    return staged.select(*keep, *[argmax_index(F.col(arrays[n])).alias(n) for n in named])


def predicted_classes(model: LinearModel, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Predicted class of each row of a batch, given as one array for each feature.

    Products are added in the order of :func:`margin_columns`, so both give the same classes, and ties
    go to the lowest class.  Whole batches take far less time than an expression for each row and class.
    """
    margins = np.zeros((model.num_classes, len(columns[0])))
    for k, margin in enumerate(margins):
        margin += model.intercepts[k] if model.intercepts else 0.0
        weights = [model.weight(k, j) for j in range(model.num_features)]
        if any(weights):
            for weight, column in zip(weights, columns, strict=True):
                margin += weight * column
    return margins.argmax(axis=0)


def predictions_by_model(
    rows: DataFrame, models: Sequence[LinearModel], features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per (input row, model index) with that model's predicted class.

    Meant for scoring one table with many models at once (such as tuning candidates): the plan has the
    same size whatever the number of models, and the table is read once.  All features must be present.
    """
    if not models:
        raise ValueError("no models to score with")
    kept, inputs = [f"_keep_{i}" for i in range(len(keep))], [f"_x_{j}" for j in range(len(features))]

    def predict(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [batch[c].to_numpy(np.float64) for c in inputs]
            for i, model in enumerate(models):
                yield batch[kept].assign(model=np.int32(i), prediction=predicted_classes(model, columns).astype(np.float64))

    given = rows.select(
        *[F.col(c).alias(name) for c, name in zip(keep, kept)], *[F.col(c).cast("double").alias(name) for c, name in zip(features, inputs)]
    )
    schema = StructType([*given.select(*kept).schema.fields, StructField("model", IntegerType()), StructField("prediction", DoubleType())])
    return given.mapInPandas(predict, schema).select(*[F.col(name).alias(c) for c, name in zip(keep, kept)], "model", "prediction")


def score(
    rows: DataFrame,
    model: LinearModel,
    features: Sequence[str] | None = None,
    target: str | None = None,
    prediction_col: str = "prediction",
    label_col: str = "label",
) -> DataFrame:
    """Append the predicted class and, with ``target``, the true class from the model's dictionary.

    Rows are scored whether or not they carry a grade; an unmapped or null grade gives a
    null label and the row is still scored.
    """
    out = with_predictions(rows, {prediction_col: model}, features)
    if target is not None:
        if model.dictionary is None:
            raise ValueError(f"model {model.model_id} has no label dictionary to map {target!r}")
        out = out.withColumn(label_col, model.dictionary.label_of(target))
    return out


def score_per_row_model(rows: DataFrame, models: DataFrame, features: Sequence[str], model_col: str = "model_id") -> DataFrame:
    """Append ``_known`` (the row names a known model), ``_pred`` and ``_grade`` for rows that
    each name their model in ``model_col``.

    ``models`` comes from :func:`cellarml.sources.model_store.scoring_table`.  It is joined, so any number
    of models may be in use; up to a checked size it is sent to every executor and no row is shuffled.
    """
    table = checked_broadcast(models.select(F.col("model_id").alias("_model"), "classes", "grades"))
    margin = F.transform("classes", lambda w: sum((w[j] * F.col(c) for j, c in enumerate(features[1:], 1)), w[0] * F.col(features[0])))
    staged = rows.join(table, F.col(model_col) == F.col("_model"), "left").select(
        *rows.columns, F.col("_model").isNotNull().alias("_known"), "grades", margin.alias("_m")
    ).withColumn("_pred", argmax_index(F.col("_m")))
    return staged.select(*rows.columns, "_known", "_pred", F.try_element_at("grades", F.col("_pred")).alias("_grade"))


def class_probability_rows(
    rows: DataFrame, key: str, model: LinearModel, features: Sequence[str] | None = None
) -> DataFrame:
    """One row per (key, class) with the class probability, computed without overflow.

    Margins, their maximum and the sum of ``exp(m_j - max)`` are computed once per row and shared by its
    classes.  The largest term is 1, so nothing overflows or divides by zero.
    """
    with_m = rows.select(key, margins(model, features).alias("m")).withColumn("top", F.array_max("m"))
    summed = with_m.withColumn("total", F.aggregate("m", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top"))))
    per_class = summed.select(key, "top", "total", F.posexplode("m").alias("class", "margin"))
    return per_class.select(key, F.col("class").cast("int").alias("class"), (F.exp(F.col("margin") - F.col("top")) / F.col("total")).alias("probability"))


def class_rows(rows: DataFrame, key: str, values: Column, value_name: str) -> DataFrame:
    """One row per (key, class) from an array column, with the class as an int."""
    return rows.select(key, F.posexplode(values).alias("class", value_name)).select(
        key, F.col("class").cast("int").alias("class"), value_name
    )


def with_probabilities(rows: DataFrame, model: LinearModel, keep: Sequence[str | Column], features: Sequence[str] | None = None) -> DataFrame:
    """``keep`` and the ``probabilities`` of all classes, as one array."""
    with_m = rows.select(*keep, margins(model, features).alias("_m")).withColumn("_top", F.array_max("_m"))
    terms = with_m.withColumn("_m", F.transform("_m", lambda x: F.exp(x - F.col("_top")))).drop("_top")
    total = F.aggregate("_m", F.lit(0.0), lambda acc, x: acc + x)
    return terms.withColumn("_total", total).withColumn("probabilities", F.transform("_m", lambda x: x / F.col("_total"))).drop("_m", "_total")
