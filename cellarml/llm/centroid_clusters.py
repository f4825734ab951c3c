"""Clusters vectors around centroids, updating stored dot products by what has changed.

Every vector keeps its exact dot products with all centroids.  When centroids move, only the components
that changed are multiplied, so a round costs less the more the centroids settle.  With the lengths of
vectors and centroids, the dot products give all squared distances; no distance is ever estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.tables import Workspace
from cellarml.llm.vectors import matrix, rows, whole_numbers

STATE = "vector array<int>, dots array<long>, cluster int, distance long"


def _moved(batches: Iterator[pa.RecordBatch], steps: np.ndarray, squares: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add to each vector's dot products what the ``steps`` of the centroids change, and choose the nearest one.

    ``squares`` are the squared lengths of the centroids.  Of equally near centroids the first is chosen.
    """
    changes = [(k, np.flatnonzero(step), step) for k, step in enumerate(steps) if step.any()]
    for batch in batches:
        vectors = matrix(batch["vector"])
        dots = matrix(batch["dots"]) if "dots" in batch.schema.names else np.zeros((len(vectors), len(steps)), np.int64)
        for k, at, step in changes:
            dots[:, k] += vectors[:, at] @ step[at]
        distances = squares - 2 * dots + (vectors * vectors).sum(axis=1, keepdims=True)
        nearest = distances.argmin(axis=1)
        found = [batch["vector"], rows(dots), pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(nearest)), nearest])]
        yield pa.RecordBatch.from_arrays([batch["key"], *found], names=["key", "vector", "dots", "cluster", "distance"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors of each cluster, with their number and the sum of their distances as two more components."""
    for batch in batches:
        clusters, vectors = batch["cluster"].to_numpy(), matrix(batch["vector"])
        values = np.column_stack([vectors, np.ones_like(clusters, np.int64), batch["distance"].to_numpy()])
        order = np.argsort(clusters, kind="stable")
        found, first = np.unique(clusters[order], return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), rows(np.add.reduceat(values[order], first) if len(found) else values)], names=["cluster", "sums"])


def _totals(state: DataFrame) -> dict[int, list[int]]:
    """The sums of all vectors of each cluster that has any, see ``_summed``."""
    parts = state.select("cluster", "vector", "distance").mapInArrow(_summed, "cluster int, sums array<long>")
    each = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    found = each.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))), lambda x: x.sum).alias("sums"))
    return {r.cluster: [int(total) for total in r.sums] for r in found.collect()}


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Nearest of ``clusters`` centroids for each vector after ``rounds`` rounds of moving them.

    Vectors without exactly ``size`` finite components are left out; the others become the integers
    ``floor(scale * x)``.  The first centroids are the vectors with the lowest SHA-256 of ``seed:key``, those without a
    key last; of fewer vectors than ``clusters`` each is one.  A round assigns every vector to the
    nearest centroid (squared Euclidean distance, on ties the first) and moves each centroid to the floor of
    its vectors' mean; one without vectors stays.  After the last round vectors are assigned once more.

    Returns ``key``, ``cluster``, ``distance``, the sums of distances ``cluster_inertia`` and ``inertia``, and
    ``centroid``.  Repeated rows count, and come back, as often as they occur; an empty table gives an empty one.
    Other columns of ``vectors`` are not read.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "clusters")
    usable = vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector), size, scale).alias("vector")).where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    schema = f"key {usable.schema['key'].dataType.simpleString()}, {STATE}"
    if not first:
        return _described(spark.createDataFrame([], schema), {}, centroids, key)
    state, before = usable, np.zeros_like(centroids)
    for number in range(rounds + 1):
        steps, squares = centroids - before, (centroids * centroids).sum(axis=1)
        state = work.store(state.mapInArrow(lambda batches, s=steps, q=squares: _moved(batches, s, q), schema), str(number))
        if number:
            work.remove(str(number - 1))
        totals, before = _totals(state), centroids
        if number < rounds:
            centroids = before.copy()
            for k, (*sums, count, _) in totals.items():
                centroids[k] = [total // count for total in sums]
    return _described(state, totals, centroids, key)


def _described(state: DataFrame, totals: dict[int, list[int]], centroids: np.ndarray, key: str) -> DataFrame:
    inertia = sum(sums[-1] for sums in totals.values())
    about = [(k, sums[-1], inertia, centroids[k].tolist()) for k, sums in totals.items()]
    known = state.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(known), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
