"""Tree models as tables: each leaf's rule from root to leaf, and how many rows reach it."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A tree of depth d has at most 2^(d+1) - 1 nodes; rule tables are bounded by this per tree.
MAX_RULE_ROWS = 1_000_000


def _fmt(v: float) -> str:
    return repr(float(v))


def leaf_rules(
    spark: SparkSession,
    model,
    model_path: str,
    feature_names: Sequence[str],
    category_values: dict[int, dict[float, float]] | None = None,
) -> list[tuple[int, int, str, float]]:
    """``(tree, leaf, rule, predicted class)`` for every leaf of a fitted tree or forest.

    The model is saved to ``model_path`` and its node table read back; leaves are numbered
    per tree in depth-first, left-first order, the numbering of the models' ``leafCol``.
    Categorical splits are written with the original values when ``category_values`` maps a
    slot's category index back to its value.
    """
    model.write().save(model_path)
    nodes = spark.read.parquet(os.path.join(model_path, "data"))
    if "treeID" not in nodes.columns:
        nodes = nodes.select(F.lit(0).alias("treeID"), F.col("*"))
    flat = nodes.select(
        F.col("treeID").alias("tree"),
        "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("left"),
        F.col("nodeData.split.numCategories").alias("numCategories"),
    )
    rows = flat.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError("tree model too large to describe leaf by leaf")
    by_tree: dict[int, dict[int, object]] = {}
    for r in rows:
        by_tree.setdefault(int(r["tree"]), {})[int(r["id"])] = r
    cats = category_values or {}
    out = []
    for tree, table in sorted(by_tree.items()):
        stack = [(0, [])]
        leaf = 0
        while stack:
            node_id, conds = stack.pop()
            node = table[node_id]
            if node["leftChild"] < 0:
                out.append((tree, leaf, " AND ".join(conds) if conds else "TRUE", float(node["prediction"])))
                leaf += 1
                continue
            j = int(node["feature"])
            name = feature_names[j]
            if node["numCategories"] is not None and node["numCategories"] >= 0:
                back = cats.get(j, {})
                values = sorted(back.get(float(c), float(c)) for c in node["left"])
                inside = f"{name} IN ({', '.join(_fmt(v) for v in values)})"
                left_c, right_c = inside, f"NOT ({inside})"
            else:
                t = _fmt(node["left"][0])
                left_c, right_c = f"{name} <= {t}", f"{name} > {t}"
            # Right is pushed first so the left subtree is visited first (depth-first order).
            stack.append((int(node["rightChild"]), conds + [right_c]))
            stack.append((int(node["leftChild"]), conds + [left_c]))
    return out


def leaf_counts(scored: DataFrame, leaf_col: str = "leaves") -> DataFrame:
    """Rows reaching each (tree, leaf), from the per-tree leaf vector of a tree model's output."""
    exploded = scored.select(F.posexplode(vector_to_array(F.col(leaf_col))).alias("tree", "leaf"))
    return exploded.groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
