"""Finds hard negatives: vectors of other labels that score nearly as high as the true matches.

All vectors lie in R-trees of bounded size, packed by sorting and tiling one coordinate after the other, so that
the vectors of a page are near each other.  A page's bounding box gives, coordinate by coordinate, between
which values its scores with a query must lie.  Boxes are searched best first; those that can't reach a wanted
range, or can't beat what is found already, are never opened.  The result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.llm.tables import Workspace
from cellarml.llm.vectors import matrix, whole_numbers
from cellarml.sources.tables import saved

#: Vectors in a tree, which one task holds at a time; vectors in a page; boxes in a larger box.
TREE_ROWS, PAGE_ROWS, FANOUT = 100_000, 256, 16
#: Fewest vectors for which a tree of their own is worth it.
LEAST_ROWS = 2_000


def tiled(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Pages of ``rows``: slabs along one coordinate, each cut along the next one, and so on."""
    if len(rows) <= PAGE_ROWS:
        yield rows
        return
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    pages, left = math.ceil(len(rows) / PAGE_ROWS), vectors.shape[1] - axis
    slabs = pages if left == 1 else math.ceil(round(pages ** (1 / left), 9))
    width = math.ceil(pages / slabs) * PAGE_ROWS
    for begin in range(0, len(rows), width):
        slab = rows[begin : begin + width]
        if left == 1:
            yield slab
        else:
            yield from tiled(vectors, slab, axis + 1)


class Tree:
    """An R-tree over vectors with ids, all of one label.

    ``levels`` holds the lowest and highest corner of all boxes, from the pages up; box ``i`` contains the boxes
    ``FANOUT * i`` and following of the level below.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        pages = list(tiled(vectors, np.arange(len(ids))))
        order, self.ends = np.concatenate(pages), np.cumsum([0, *map(len, pages)])
        # Products of small numbers are exact in floating point too, and faster.
        small = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2**52
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64 if small else np.int64)
        low, high = (f.reduceat(self.vectors, self.ends[:-1]) for f in (np.minimum, np.maximum))
        self.levels = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))


def best_first(
    trees: Sequence[Tree], query: np.ndarray, ranges: Sequence[tuple[float, float]], k: int, but: int | None = None
) -> list[list[tuple[int, int]]]:
    """For each range of scores the ``k`` vectors that score highest within it, as ``(-score, id)``; ``but`` is left out."""
    rising, falling = np.maximum(query, 0), np.minimum(query, 0)
    found: list[list[tuple[int, int]]] = [[] for _ in ranges]
    # Lower scores are of no use; nothing is in an empty range.
    least = [low if low <= high else math.inf for low, high in ranges]
    # The highest possible score (negative), the tree, the level and number of the box, the lowest possible score.
    queue = [(-math.inf, i, len(tree.levels) - 1, 0, -math.inf) for i, tree in enumerate(trees)]
    while queue:
        top, i, level, box, bottom = heapq.heappop(queue)
        if -top < min(least):
            break
        if all(-top < low or bottom > high for low, (_, high) in zip(least, ranges, strict=True)):
            continue
        tree = trees[i]
        if level:
            low, high = (corner[box * FANOUT : (box + 1) * FANOUT] for corner in tree.levels[level - 1])
            tops, bottoms = (high @ rising + low @ falling).tolist(), (low @ rising + high @ falling).tolist()
            for inner, bounds in enumerate(zip(tops, bottoms, strict=True), box * FANOUT):
                heapq.heappush(queue, (-bounds[0], i, level - 1, inner, bounds[1]))
            continue
        begin, end = tree.ends[box : box + 2]
        scores = tree.vectors[begin:end] @ query
        for r, (_, high) in enumerate(ranges):
            at = np.flatnonzero((scores >= least[r]) & (scores <= high))
            if len(at):
                new = ((-int(score), key) for score, key in zip(scores[at].tolist(), tree.ids[begin:end][at].tolist(), strict=True) if key != but)
                found[r] = heapq.nsmallest(k, [*found[r], *new])
                if len(found[r]) == k:
                    # Equal scores may still win by a lower id.
                    least[r] = -found[r][-1][0]
    return found


def _searched(batches: Iterator[pa.RecordBatch], k: int, lowest: int, highest: int) -> Iterator[pa.RecordBatch]:
    """Search each tree for the queries that follow its vectors.

    A query without ``matches`` wants its ``k`` best vectors, the others the best in a range for each match.
    """
    number, parts, trees = None, [], {}
    for batch in batches:
        numbers, asked = batch["tree"].to_numpy(), np.asarray(batch["asked"].to_numpy(zero_copy_only=False), bool)
        edges = np.flatnonzero((np.diff(numbers) != 0) | np.diff(asked)) + 1
        out = []
        for begin, end in zip([0, *edges], [*edges, len(numbers)], strict=True):
            part = batch.slice(begin, end - begin)
            if not len(part):
                continue
            if number != numbers[begin]:
                number, parts, trees = numbers[begin], [], {}
            if not asked[begin]:
                parts.append(part)
                continue
            if parts:
                trees, parts = _trees(parts), []
            for key, label, vector, matches in zip(part["key"].to_pylist(), part["label"].to_pylist(), matrix(part["vector"]), part["matches"].to_pylist(), strict=True):
                if matches is None:
                    ranges, wanted = [(-math.inf, math.inf)], [tree for other, tree in trees.items() if other == label]
                else:
                    # The limits are percentages; scores are whole numbers.
                    ranges = [(-(-lowest * m["score"] // 100), highest * m["score"] // 100) for m in matches]
                    wanted = [tree for other, tree in trees.items() if other != label]
                for i, best in enumerate(best_first(wanted, vector, ranges, k, key)):
                    match = matches[i] if matches else {"key": None, "score": None}
                    out += [(key, match["key"], match["score"], found, -score) for score, found in best]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "match", "match_score", "found", "score"])


def _trees(parts: list[pa.RecordBatch]) -> dict[object, Tree]:
    """One tree for each label."""
    rows = pa.Table.from_batches(parts).combine_chunks()
    labels, ids, vectors = rows["label"].to_numpy(), rows["key"].to_numpy(), np.concatenate([matrix(part["vector"]) for part in parts])
    return {label.item() if hasattr(label, "item") else label: Tree(ids[labels == label], vectors[labels == label]) for label in np.unique(labels)}


def _best(trees: DataFrame, queries: DataFrame, count: int, k: int, lowest: int = 0, highest: int = 0) -> DataFrame:
    """The ``k`` best vectors of all trees for each query, or for each of its matches; see ``_searched``."""
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("tree"), F.lit(True).alias("asked"), "key", "label", "vector", "matches")
    rows = trees.select("tree", F.lit(False).alias("asked"), "key", "label", "vector", F.lit(None).cast(queries.schema["matches"].dataType).alias("matches"))
    dealt = rows.union(asked).repartition(count, "tree").sortWithinPartitions("tree", "asked")
    found = dealt.mapInArrow(lambda batches: _searched(batches, k, lowest, highest), "anchor long, match long, match_score long, found long, score long")
    order = Window.partitionBy("anchor", "match").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", size: int = 64, scale: int = 256,
    positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
) -> DataFrame:
    """For the rows that ``anchors`` chooses, the best positives and for each of those the hardest negatives.

    The score of two rows is the inner product of their vectors as the integers ``floor(scale * x)``.  An anchor's positives are
    the ``positives`` rows of its label with the highest scores; ties go to the lower ``key``.  The negatives of
    a positive are the ``negatives`` rows of other labels that score highest from ``lowest`` to ``highest`` per cent of the
    positive's score.  All rows are searched for every anchor.

    Rows take part if they have a key and a label and ``size`` finite components.  Rows with one key are the same row:
    only the first by label and vector counts.  Anchors without positives or
    negatives have no row in the result: ``anchor``, ``positive``, ``positive_score``, ``negative``, ``negative_score``, ``rank``.
    """
    work = Workspace(vectors.sparkSession, "negatives")
    row = F.struct(F.col(label).alias("label"), whole_numbers(F.col(vector), size, scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = vectors.select(F.col(key).cast("long").alias("key"), row.alias("row")).where("key is not null and row.label is not null and row.vector is not null")
    rows = work.store(usable.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*"), "rows")
    total, cores = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(total / TREE_ROWS), min(cores, total // LEAST_ROWS), 1)
    # Neighbours by label and first coordinate come into one tree; the key parts equal vectors.
    trees = work.store(rows.repartitionByRange(wanted, "label", F.get("vector", F.lit(0)), "key").withColumn("tree", F.spark_partition_id()), "trees")
    count = (trees.agg(F.max("tree")).first()[0] or 0) + 1
    queries = rows.where("anchor").select("key", "label", "vector", F.lit(None).cast("array<struct<key: long, score: long>>").alias("matches"))
    nearest = _best(trees, queries, count, positives)
    matches = saved(nearest.groupBy("anchor").agg(F.collect_list(F.struct(F.col("found").alias("key"), "score")).alias("matches")))
    asked = queries.drop("matches").join(matches, F.col("key") == F.col("anchor")).drop("anchor")
    return _best(trees, asked, count, negatives, lowest, highest).select(
        "anchor", F.col("match").alias("positive"), F.col("match_score").alias("positive_score"), F.col("found").alias("negative"), F.col("score").alias("negative_score"), "rank"
    )
