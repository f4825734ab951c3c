"""Classification metrics as DataFrames, all derived from one confusion aggregate.

The scored rows are reduced once to confusion cells ``(group..., label, prediction, n)``
with a partial (map-side) aggregate, so the only shuffle carries at most one row per cell
per partition.  Every other figure -- per-class precision, recall and F1, accuracy, weighted
F1, RMSE -- is computed from the cells, which are tiny, in a single chain without self-joins.

For class ``c`` with ``tp`` correct rows, ``support`` rows labelled ``c`` and ``predicted``
rows predicted ``c``: precision = tp / predicted (0 when predicted = 0), recall = tp / support
(0 when support = 0), f1 = 2 tp / (support + predicted).  Classes that are only predicted add
nothing to weighted figures but lower other classes' precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_cells(
    scored: DataFrame,
    group: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Rows per (group, true class, predicted class); rows without a true class are left out.

    Every cell that occurs is kept, including predictions of classes never seen as labels.
    """
    return (
        scored.where(F.col(label_col).isNotNull())
        .groupBy(*group, F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def wide_confusion(cells: DataFrame, group: Sequence[str] = (), num_classes: int = 10) -> DataFrame:
    """One row per (group, true class) with a count column ``p0 .. p{K-1}`` per predicted class.

    The pivot values are given explicitly, so no extra job discovers them.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col("prediction") == float(c), F.col("n"))), F.lit(0)).cast("bigint").alias(f"p{c}")
        for c in range(num_classes)
    ]
    return cells.groupBy(*group, "label").agg(*aggs)


def _class_sides(cells: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each cell counted once on its true class's side and once on its predicted class's side."""
    hit = F.col("label") == F.col("prediction")
    sides = F.array(
        F.struct(
            F.col("label").alias("class"),
            F.col("n").alias("support"),
            F.lit(0).cast("bigint").alias("predicted"),
            F.when(hit, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
            (F.col("n") * (F.col("prediction") - F.col("label")) ** 2).alias("sq"),
        ),
        F.struct(
            F.col("prediction").alias("class"),
            F.lit(0).cast("bigint").alias("support"),
            F.col("n").alias("predicted"),
            F.lit(0).cast("bigint").alias("tp"),
            F.lit(0.0).alias("sq"),
        ),
    )
    return cells.select(*group, F.explode(sides).alias("s")).select(*group, "s.*")


def class_report(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per (group, class seen as a label or a prediction) with support, predicted, tp,
    precision, recall and f1."""
    per_class = _class_sides(cells, group).groupBy(*group, "class").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("sq").alias("sq"),
    )
    return per_class.select(
        *group,
        F.col("class").cast("double").alias("class"),
        "support",
        "predicted",
        "tp",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0).alias("recall"),
        (2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
        "sq",
    )


def summary(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per group: rows, correct, accuracy, test_error, weighted precision, recall and F1,
    and the RMSE between predicted and true class index."""
    report = class_report(cells, group)
    agg = report.groupBy(*group).agg(
        F.sum("support").cast("bigint").alias("rows"),
        F.sum("tp").cast("bigint").alias("correct"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("sq").alias("sq"),
    )
    rows = F.col("rows")
    accuracy = F.try_divide(F.col("correct").cast("double"), rows)
    return agg.select(
        *group,
        "rows",
        "correct",
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("test_error"),
        F.try_divide(F.col("wp"), rows).alias("weighted_precision"),
        F.try_divide(F.col("wr"), rows).alias("weighted_recall"),
        F.try_divide(F.col("wf"), rows).alias("weighted_f1"),
        F.sqrt(F.try_divide(F.col("sq"), rows)).alias("rmse"),
    )


def evaluate(
    scored: DataFrame,
    group: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Shortcut: :func:`summary` of the confusion cells of scored rows."""
    return summary(confusion_cells(scored, group, label_col, prediction_col), group)


def prediction_counts(scored: DataFrame, group: Sequence[str] = (), prediction_col: str = "prediction") -> DataFrame:
    """Rows per (group, predicted class), labelled or not."""
    return scored.groupBy(*group, prediction_col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
