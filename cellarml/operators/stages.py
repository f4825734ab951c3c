"""Feature stages fitted on training rows and saved as one unit.

The stages are the label dictionary and the per-feature scale (sample standard deviation,
no centring).  Fitting reads the training rows once per stage; applying is a projection with
the fitted values as literals.  Saving writes one small Parquet table, so the exact stages
used for training are the ones used for scoring later.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellarml.functions.columns import feature_array
from cellarml.layout import MEASUREMENTS, TARGET
from cellarml.operators.features import Standardizer
from cellarml.operators.labels import LabelDictionary


@dataclass(frozen=True)
class FeatureStages:
    dictionary: LabelDictionary
    scaler: Standardizer
    feature_names: tuple[str, ...] = tuple(MEASUREMENTS)

    @classmethod
    def fit(cls, rows: DataFrame, target: str = TARGET, features: Sequence[str] = MEASUREMENTS) -> "FeatureStages":
        dictionary = LabelDictionary.fit(rows, target)
        scaler = Standardizer.fit(rows.select(feature_array(features).alias("features")), len(features))
        return cls(dictionary, scaler, tuple(features))

    def transform(self, rows: DataFrame, key: str, target: str = TARGET) -> DataFrame:
        """``(key, label, scaled)``: class index (null for an unseen grade) and scaled features."""
        vec = rows.select(key, target, feature_array(self.feature_names).alias("features"))
        return vec.select(key, self.dictionary.label_of(target).alias("label"), self.scaler.scaled().alias("scaled"))

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> str:
        row = [(list(self.feature_names), list(self.dictionary.values), list(self.scaler.stds))]
        df = spark.createDataFrame(row, "feature_names array<string>, labels array<string>, stds array<double>")
        df.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(os.path.join(path, "stages"))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStages":
        got = spark.read.parquet(os.path.join(path, "stages")).limit(2).collect()
        if len(got) != 1:
            raise ValueError(f"{path} does not hold exactly one set of feature stages")
        r = got[0]
        return cls(LabelDictionary(tuple(r["labels"])), Standardizer(tuple(r["stds"])), tuple(r["feature_names"]))


__all__ = ["FeatureStages"]
