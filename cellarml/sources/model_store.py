"""Saved linear models: the older stored layout, and our own bundle of weights plus dictionary.

The older layout keeps, per model, ``(K - 1) x F`` weights (class 0 is the pivot whose weights
are all zero), a scalar intercept and a binary threshold, but no label dictionary; the
dictionary lives in a separate table.  A *bundle* written by :func:`save_model` keeps weights,
feature order and dictionary together, so a model can never be scored with the wrong labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellarml.functions.columns import literal_map
from cellarml.layout import MEASUREMENTS
from cellarml.operators.labels import LabelDictionary

# Models compiled into one plan at once; more are taken in several passes.
MODELS_AT_ONCE = 64


class ModelShapeError(ValueError):
    """A stored model whose weight count does not fit its class and feature counts."""


@dataclass(frozen=True)
class LinearModel:
    """A multinomial linear classifier: margin_k = intercepts[k] + weights_k . x.

    ``weights`` is row-major ``num_classes x num_features``.  For a pivot model row 0 is zero.
    """

    model_id: int | None
    num_classes: int
    num_features: int
    feature_names: tuple[str, ...]
    weights: tuple[float, ...]
    intercepts: tuple[float, ...] = ()
    dictionary: LabelDictionary | None = None
    model_class: str = "logistic_pivot"
    extra: dict = field(default_factory=dict, compare=False)
    #: Name of the directory that the model was read from.
    name: str | None = field(default=None, compare=False)

    def weight(self, k: int, j: int) -> float:
        return self.weights[k * self.num_features + j]

    def with_dictionary(self, dictionary: LabelDictionary) -> "LinearModel":
        return LinearModel(
            self.model_id, self.num_classes, self.num_features, self.feature_names,
            self.weights, self.intercepts, dictionary, self.model_class, name=self.name,
        )


def pivot_weight_rows(saved_models: DataFrame) -> DataFrame:
    """Per-class weights of older-layout models: one row per (model, class 1..K-1, feature).

    Models whose weight count differs from ``(num_classes - 1) * num_features`` are rejected
    and produce no rows.  Runs as a narrow ``posexplode``; nothing reaches the driver.
    """
    ok = F.size("weights") == (F.col("num_classes") - 1) * F.col("num_features")
    exploded = saved_models.where(ok).select(
        "model_id", "num_features", "feature_names", F.posexplode("weights").alias("pos", "weight")
    )
    return exploded.select(
        "model_id",
        (F.floor(F.col("pos") / F.col("num_features")) + 1).cast("int").alias("class"),
        F.element_at("feature_names", (F.col("pos") % F.col("num_features") + 1).cast("int")).alias("feature"),
        F.col("weight").cast("double").alias("weight"),
    )


def _from_stored_row(row) -> LinearModel:
    k, nf = int(row["num_classes"]), int(row["num_features"])
    weights = [float(w) for w in row["weights"]]
    names = tuple(row["feature_names"] or ())
    if len(weights) != (k - 1) * nf:
        raise ModelShapeError(
            f"model {row['model_id']}: {len(weights)} weights, expected ({k} - 1) x {nf} = {(k - 1) * nf}"
        )
    if len(names) != nf:
        raise ModelShapeError(f"model {row['model_id']}: {len(names)} feature names for {nf} features")
    full = [0.0] * nf + weights
    # The layout stores an intercept, but its models were fitted without one and never add it.
    return LinearModel(
        None if row["model_id"] is None else int(row["model_id"]), k, nf, names, tuple(full), (0.0,) * k,
        model_class=row["model_class"] or "logistic_pivot", name=row["name"] if "name" in row else None,
    )


def _dictionaries(label_maps: DataFrame | None, model_ids: list[int]) -> dict[int, LabelDictionary]:
    if label_maps is None:
        return {}
    rows = (
        label_maps.where(F.col("model_id").isin(model_ids))
        .dropDuplicates(["model_id", "label"])
        .select("model_id", "label", "value")
        .collect()
    )
    by_model: dict[int, dict[int, str]] = {}
    for r in rows:
        by_model.setdefault(int(r["model_id"]), {})[int(r["label"])] = r["value"]
    out = {}
    for mid, entries in by_model.items():
        top = max(entries) + 1
        # An index without an entry decodes to null; keep positions aligned with indices.
        out[mid] = LabelDictionary(tuple(entries.get(i) for i in range(top)))
    return out


def load_stored_models(
    saved_models: DataFrame, label_maps: DataFrame | None = None, model_ids: list[int] | None = None
) -> list[LinearModel]:
    """Read the older-layout models ``model_ids`` (default: all) and their dictionaries to the driver.

    A model of the wrong shape raises :class:`ModelShapeError`.  To go through a table of any size use
    :func:`stored_model_blocks`; to score rows that name their model, :func:`scoring_table`.
    """
    rows = (saved_models if model_ids is None else saved_models.where(F.col("model_id").isin(list(model_ids)))).collect()
    if model_ids is not None and (missing := set(model_ids) - {int(r["model_id"]) for r in rows}):
        raise KeyError(f"no saved model with id {sorted(missing)}")
    return _with_dictionaries(rows, label_maps)


def _with_dictionaries(rows, label_maps: DataFrame | None) -> list[LinearModel]:
    models = [_from_stored_row(row) for row in rows]
    dicts = _dictionaries(label_maps, [m.model_id for m in models if m.model_id is not None])
    return [m.with_dictionary(dicts[m.model_id]) if m.model_id in dicts else m for m in models]


def stored_model_blocks(
    saved_models: DataFrame, label_maps: DataFrame | None = None, size: int = MODELS_AT_ONCE
) -> Iterator[list[LinearModel]]:
    """All older-layout models in blocks of at most ``size``, so that a plan holds so many at once."""
    rows = saved_models.toLocalIterator()
    while block := list(islice(rows, size)):
        yield _with_dictionaries(block, label_maps)


def load_stored_model(saved_models: DataFrame, model_id: int, label_maps: DataFrame | None = None) -> LinearModel:
    """One older-layout model by id, with its dictionary when ``label_maps`` is given."""
    return load_stored_models(saved_models, label_maps, [model_id])[0]


def read_model_directories(spark: SparkSession, path: str, model_ids: Mapping[str, int] | None = None) -> DataFrame:
    """All models saved in the older layout below ``path``, one directory each, as rows of the stored table.

    ``name`` is the directory's name, whatever it is.  ``model_id`` says whose label dictionary the model
    uses: the number that ``model_ids`` gives for the name, else the name itself if it is a number, else
    null.  ``metadata`` holds one line of JSON and ``data`` one row.  The layout names no features: they are
    the measurements in their usual order.
    """
    given = literal_map(dict(model_ids or {}), "string", "bigint")
    def directory(part: str) -> Column:
        # Paths are percent-encoded; the decoder would take a plus sign for a blank.
        name = F.regexp_extract("_metadata.file_path", rf"([^/]+)/{part}/[^/]+$", 1)
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("directory")

    about = spark.read.schema("`class` string, version string, numFeatures int, numClasses int").json(f"{path}/*/metadata").select(
        directory("metadata"), F.col("class").alias("model_class"), "version", F.col("numFeatures").alias("num_features"), F.col("numClasses").alias("num_classes")
    )
    rows = spark.read.parquet(f"{path}/*/data")
    weights = F.col("weights") if isinstance(rows.schema["weights"].dataType, ArrayType) else vector_to_array("weights")
    data = rows.select(directory("data"), weights.alias("weights"), "intercept", "threshold")
    return about.join(data, "directory").select(
        F.coalesce(F.try_element_at(given, F.col("directory")), F.col("directory").try_cast("bigint")).alias("model_id"), F.col("directory").alias("name"), "model_class", "version", "num_features", "num_classes", "weights", "intercept", "threshold",
        F.array(*map(F.lit, MEASUREMENTS)).alias("feature_names"),
    )


def scoring_table(saved_models: DataFrame, label_maps: DataFrame, features: Sequence[str]) -> DataFrame:
    """Models as rows to join: ``model_id``, ``classes`` (weights of each class) and ``grades`` by class index.

    Weights are put in the order of ``features``, whatever the order a model was saved with.  Models of
    the wrong shape, or with other features, are left out.
    """
    names = F.array(*map(F.lit, features))
    n = F.col("num_features")
    good = (F.size("weights") == (F.col("num_classes") - 1) * n) & (F.size("feature_names") == n) & (F.array_sort("feature_names") == F.array_sort(names))

    def of_class(k: Column) -> Column:
        return F.transform(names, lambda name: F.get("weights", ((k - 1) * n + F.array_position("feature_names", name) - 1).cast("int")))

    pivot = F.array(*[F.lit(0.0)] * len(features))
    classes = F.when(F.col("num_classes") > 1, F.transform(F.sequence(F.lit(1), F.col("num_classes") - 1), of_class)).otherwise(F.array().cast("array<array<double>>"))
    entries = label_maps.dropDuplicates(["model_id", "label"]).groupBy("model_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("label").cast("double"), "value"))).alias("grades")
    )
    return saved_models.where(good).select("model_id", F.concat(F.array(pivot), classes).alias("classes")).join(entries, "model_id", "left")


_BUNDLE_SCHEMA = (
    "model_id bigint, model_class string, num_classes int, num_features int, "
    "feature_names array<string>, weights array<double>, intercepts array<double>, labels array<string>"
)


def save_model(spark: SparkSession, model: LinearModel, path: str, overwrite: bool = False) -> str:
    """Write ``model`` with its feature order and dictionary to ``path``, as one row.

    An existing path is refused unless ``overwrite`` is true; with ``overwrite`` the bundle
    replaces what was there.  Uses Spark's writers, so any shared filesystem works.
    """
    row = (
        int(model.model_id), model.model_class, int(model.num_classes), int(model.num_features), list(model.feature_names),
        [float(w) for w in model.weights], [float(b) for b in model.intercepts] if model.intercepts else None,
        list(model.dictionary.values) if model.dictionary else None,
    )
    spark.createDataFrame([row], _BUNDLE_SCHEMA).coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Read a bundle written by :func:`save_model`."""
    row = spark.read.parquet(path).limit(2).collect()
    if len(row) != 1:
        raise ValueError(f"{path} does not hold exactly one model")
    r = row[0]
    k, nf = int(r["num_classes"]), int(r["num_features"])
    weights = tuple(float(w) for w in r["weights"])
    if len(weights) != k * nf:
        raise ModelShapeError(f"{path}: {len(weights)} weights for {k} classes x {nf} features")
    return LinearModel(
        int(r["model_id"]), k, nf, tuple(r["feature_names"]), weights,
        tuple(r["intercepts"]) if r["intercepts"] is not None else (),
        LabelDictionary(tuple(r["labels"])) if r["labels"] is not None else None, r["model_class"],
    )
