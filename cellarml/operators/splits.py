"""Keyed, repeatable train/test splits.

A row's part depends only on its key and the seed, never on partitioning or row order, so
the same sample lands in the same part on every run and every cluster size.  The split is a
projection: it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import split_bucket, split_name


def assign_split(
    rows: DataFrame,
    key: str,
    weights: Sequence[float] = (0.9, 0.1),
    seed: int = 42,
    names: Sequence[str] = ("train", "test"),
    bucket_col: str = "bucket",
    split_col: str = "split",
) -> DataFrame:
    """Add ``bucket`` and ``split``; parts are consecutive bucket ranges of the normalised weights.

    Null keys have no repeatable part, so they are rejected with an error when met.
    """
    key_col = F.col(key)
    checked = F.when(key_col.isNull(), F.raise_error(F.lit(f"split key {key} is null"))).otherwise(key_col)
    with_bucket = rows.withColumn(bucket_col, split_bucket(checked, seed))
    return with_bucket.withColumn(split_col, split_name(F.col(bucket_col), weights, names))


def split_counts(rows: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows per part, in one pass."""
    return rows.groupBy(split_col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def split_label_balance(rows: DataFrame, dictionary, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Rows per (part, class) with the grade text and the share of the part.

    The per-part totals come from a window over the small (part, class) aggregate.
    """
    counts = rows.groupBy(split_col, label_col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    part_total = F.sum("n").over(Window.partitionBy(split_col))
    return counts.select(
        split_col,
        label_col,
        dictionary.decode(F.col(label_col)).alias("value"),
        "n",
        (F.col("n") / part_total).cast("double").alias("share"),
    )
