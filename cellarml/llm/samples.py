"""Bounded samples of labelled documents that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled(docs: DataFrame, labelled: DataFrame, key: str, label: str, rows: int, each: bool = False) -> DataFrame:
    """The documents of at most ``rows`` keys of ``labelled``, or of so many for ``each`` label, with their label.

    Keys are taken in the order of their hash, so the sample is the same for any partitioning.  Only
    keys and labels are ranked, and each task passes on at most ``rows`` of them (for each label);
    whole documents are then read for the chosen keys alone.
    """
    keys = labelled.where(F.col(label).isNotNull()).select(key, label)
    if each:
        order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
        chosen = keys.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows).drop("_rank")
    else:
        chosen = keys.orderBy(F.xxhash64(key), key).limit(rows)
    return docs.drop(label).join(F.broadcast(chosen), key)
