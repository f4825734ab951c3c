"""Sampling rates that give a training mixture the wanted share of each domain.

Documents rarely belong to one domain alone, so a classifier fitted on labelled documents gives each
a probability for every domain.  The tokens that a domain is expected to get are then a linear function
of the documents' sampling rates.  Projected gradient descent finds nonnegative rates, as near to 1 as
possible, for which these totals meet the targets.  A step needs only the totals, one small aggregation
over all documents; a document's rate follows from its probabilities and the steps taken, so rates are
never collected or joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.llm.tables import stored
from cellarml.sources.tables import saved

#: Words, and runs of other characters, as the classifier sees them.
_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
FEATURES = 2**14
SAMPLE_PARTITIONS = 8
#: Largest miss of a target, as a share of all tokens, and most steps taken to get there.
MISS, STEPS = 1e-4, 60


@dataclass(frozen=True)
class DomainModel:
    """Domains in the order of their probabilities; without a classifier the only domain is certain."""

    domains: list[str]
    classifier: Model | None = None

    def apply(self, docs: DataFrame, text: str) -> DataFrame:
        """Add ``_tokens`` and ``_chances``, one probability for each domain."""
        counted = _featured(docs, text)
        if self.classifier is None:
            return counted.withColumn("_chances", F.array(*[F.lit(1.0)] * len(self.domains))).drop("_features")
        return self.classifier.transform(counted).withColumn("_chances", vector_to_array("_chances")).drop("_features")


@dataclass(frozen=True)
class Rates:
    """Steps that lead from rate 1 to each document's rate, and the share of tokens that domains then have."""

    steps: list[list[float]] = field(default_factory=list)
    shares: dict[str, float] = field(default_factory=dict)

    def column(self, chances: Column) -> Column:
        rate = F.lit(1.0)
        for step in self.steps:
            rate = F.greatest(F.lit(0.0), rate - _dot(chances, step))
        return rate


def _dot(chances: Column, weights: Sequence[float]) -> Column:
    return sum((chances[i] * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def _featured(docs: DataFrame, text: str) -> DataFrame:
    pieces = F.regexp_extract_all(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(_PIECES), F.lit(0))
    counted = docs.withColumn("_pieces", pieces).withColumn("_tokens", F.size("_pieces").cast("double"))
    return HashingTF(inputCol="_pieces", outputCol="_features", numFeatures=FEATURES, binary=True).transform(counted).drop("_pieces")


def fit_domains(labelled: DataFrame, text: str = "text", domain: str = "domain") -> DomainModel:
    """Fit the classifier on ``labelled``, a bounded sample; rows without a domain are left out."""
    known = labelled.where(F.col(domain).isNotNull()).select(F.col(text).alias("_text"), F.col(domain).cast("string").alias("_domain"))
    # Every pass over the sample sends one gradient per partition, so a bounded sample has few.
    rows = saved(_featured(known, "_text").select("_features", "_domain").repartition(SAMPLE_PARTITIONS))
    domains = [r[0] for r in rows.select("_domain").distinct().orderBy("_domain").collect()]
    if len(domains) < 2:
        return DomainModel(domains)
    indexed = StringIndexer(inputCol="_domain", outputCol="_label", stringOrderType="alphabetAsc").fit(rows).transform(rows)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_chances", rawPredictionCol="", predictionCol="", regParam=0.001, maxIter=40, tol=1e-4, family="multinomial"
    )
    return DomainModel(domains, regression.fit(indexed))


def fit_rates(members: DataFrame, domains: Sequence[str], targets: Mapping[str, float]) -> Rates:
    """Fit rates for ``members`` (``_tokens`` and ``_chances`` of each document) to the ``targets``.

    The total number of tokens stays.  Each step is scaled by the domains' shared tokens, so that it
    would meet the targets at once if no rate had to be kept from falling below 0.
    """
    tokens, chances = F.col("_tokens"), F.col("_chances")
    size = range(len(domains))
    pairs = [F.sum(tokens * chances[i] * chances[j]) for i in size for j in size]
    overlap = np.array(members.agg(*pairs).first(), dtype=float).reshape(len(domains), -1) if domains else np.zeros((0, 0))
    total = np.nan_to_num(overlap).sum()
    if not total or not any(targets.get(d) for d in domains):
        return Rates()
    wanted = np.array([float(targets.get(d, 0.0)) for d in domains])
    wanted *= total / wanted.sum()
    inverse = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    steps: list[list[float]] = []
    while True:
        rate = Rates(steps).column(chances)
        reached = np.array(members.agg(*(F.sum(tokens * chances[i] * rate) for i in size)).first(), dtype=float)
        if np.abs(reached - wanted).max() <= MISS * total or len(steps) == STEPS:
            return Rates(steps, dict(zip(domains, (reached / max(reached.sum(), 1e-300)).tolist(), strict=True)))
        steps.append((inverse @ (reached - wanted)).tolist())


def mix_to_targets(
    docs: DataFrame, model: DomainModel, targets: Mapping[str, float], text: str = "text", result: str = "mixing", columns: Sequence[str] | None = None
) -> DataFrame:
    """``docs``, or some ``columns`` of it, with ``result``: ``rate``, ``tokens`` and ``domains``, a map of probabilities.

    ``rate`` is how often a document is to be used in a mixture with as many tokens as ``docs``: 0.2 is
    once in five passes.  ``targets`` are relative weights of domains; the model's other domains get 0.
    If no target domain is known or there is no text, every rate is 1.  Null texts count as empty.  Every
    row comes back once; a column already named ``result`` is replaced.
    """
    kept = docs.drop(result) if columns is None else docs.select(*columns)
    row = F.struct(*(docs[c] for c in kept.columns)).alias("_row")  # packed, other columns may have any name
    # The texts are classified once; the steps and the result read what is stored here.
    members = stored(model.apply(docs.select(row, docs[text].alias("_text")), "_text").select("_row", "_tokens", "_chances"), "mixing")
    rates = fit_rates(members, model.domains, targets)
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    mixing = F.struct(
        rates.column(F.col("_chances")).alias("rate"), F.col("_tokens").cast("long").alias("tokens"), F.map_from_arrays(names, F.col("_chances").cast("array<double>")).alias("domains")
    )
    return members.select("_row.*", mixing.alias(result))
