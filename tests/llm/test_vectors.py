import hashlib
import math
import random

from pyspark.sql import functions as F

from cellarml.llm import hard_negatives
from cellarml.llm.centroid_clusters import cluster_vectors
from cellarml.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def scaled(vector):
    return [math.floor(256 * x) for x in vector]


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def odd_rows(size):
    """Rows that no operator can use."""
    half = [0.5] * (size - 1)
    return [(901, None, 1, "a"), (902, [], 1, None), (903, [*half, None], 1, "a"), (904, [*half, math.nan], 1, "a"), (905, [*half, math.inf], 1, "a"), (906, half, 1, "a")]


def clusters_by_brute_force(rows, clusters, rounds):
    rows = [(key, scaled(v)) for key, v in rows]
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    for number in range(rounds + 1):
        found = []
        for key, v in rows:
            distances = [sum((x - c) ** 2 for x, c in zip(v, centre)) for centre in centroids]
            found.append((key, distances.index(min(distances)), min(distances)))
        if number < rounds:
            for k in range(len(centroids)):
                near = [v for (_, v), (_, cluster, _) in zip(rows, found) if cluster == k]
                centroids[k] = [sum(x) // len(near) for x in zip(*near)] if near else centroids[k]
    return sorted((key, k, d, tuple(centroids[k])) for key, k, d in found)


def test_clusters_match_brute_force(spark):
    random.seed(5)
    # Few different values, so that distances tie and vectors repeat.
    rows = [(i, [random.choice([-0.5, 0.0, 0.251]) for _ in range(4)]) for i in range(200)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows] + odd_rows(4), SCHEMA).repartition(5)
    got = cluster_vectors(table, size=4, clusters=7, rounds=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in got) == clusters_by_brute_force(rows, 7, 3)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    assert all(r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster) for r in got)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], 0, ""), (None, [0.5, 0.0], 0, ""), (1, [0.5, 1.0], 0, "")], SCHEMA)
    got = cluster_vectors(few, size=2, clusters=40).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert cluster_vectors(spark.createDataFrame(odd_rows(2), SCHEMA), size=2).count() == 0


def negatives_by_brute_force(rows, positives, negatives):
    rows = [(key, scaled(v), label) for key, v, label in rows]
    found = set()
    for anchor, query, label in rows:
        if anchor % 5:
            continue
        scores = sorted((-dot(query, v), key, other) for key, v, other in rows if key != anchor)
        for score, key, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found |= {(anchor, key, -score, other, -s, rank) for rank, (s, other, _) in enumerate(hard, 1)}
    return found


def test_negatives_match_brute_force(spark, monkeypatch):
    random.seed(6)
    # One vector and one label are common; scores tie.
    rows = [(i, [random.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)] if i % 3 else [1.0, 0.5, 0.0, -0.5], random.choice([1, 1, 2, 3])) for i in range(400)]
    unused = [(907, [1.0] * 4, None, "a"), (None, [1.0] * 4, 1, "a")]
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in [*rows, *rows[:50]]] + odd_rows(4) + unused, SCHEMA).repartition(3)
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 50)
    got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, size=4)
    assert got.columns == ["anchor", "positive", "positive_score", "negative", "negative_score", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == negatives_by_brute_force(rows, 5, 3)
    assert mine_hard_negatives(table.limit(0), F.lit(True), size=4).count() == 0


def test_boxes_hold_pages_and_searches_open_few(monkeypatch):
    import numpy as np

    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                opened.append(at)
            return super().__getitem__(at)

    generator = np.random.default_rng(7)
    centres = generator.integers(-1000, 1000, (40, 3))
    vectors = np.repeat(centres, 1000, axis=0) + generator.integers(-9, 9, (40_000, 3))
    tree = hard_negatives.Tree(np.arange(40_000), vectors)
    assert sorted(tree.ids) == list(range(40_000)) and np.diff(tree.ends).max() <= hard_negatives.PAGE_ROWS
    tree.vectors = tree.vectors.view(Counted)
    scores = vectors @ centres[0]
    best = hard_negatives.best_first([tree], centres[0], [(-math.inf, math.inf)], 5)
    assert best == [sorted((-int(s), i) for i, s in enumerate(scores))[:5]]
    assert 0 < len(opened) < len(tree.ends) / 4
