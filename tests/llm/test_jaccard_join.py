import random

from cellarml.llm import jaccard_join
from cellarml.llm.components import connected_components
from cellarml.llm.jaccard_join import least_matches, link_near_duplicates


def runs(text):
    words = (text or "").lower().replace(".", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = [runs(t) for _, t in docs]
    linked = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(docs)))
    for _ in docs:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(docs))]
    return {d: (docs[label[i]][0], len(linked[i])) for i, (d, _) in enumerate(docs)}


def copies(seed, groups, size, edits):
    random.seed(seed)
    docs = []
    for _ in range(groups):
        base = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 3) for _ in range(random.randint(3, 120))]
        for _ in range(random.randint(1, size)):
            words = list(base)
            for _ in range(random.randint(0, edits)):
                words[random.randrange(len(words))] = random.choice("xyz")
            docs.append((len(docs), " ".join(words) + random.choice(["", "."])))
    return docs


def found(docs):
    return {r.doc_id: (r.class_id, r.n_links) for r in link_near_duplicates(docs).collect()}


def test_links_match_brute_force(spark):
    docs = copies(3, 40, 5, 4)
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == expected(docs)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    docs = copies(4, 3, 60, 3)
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == expected(docs)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "One"), (5, "one."), (None, "a b c d e f g"), (7, "a b c d e f g"), (7, "a b c d e f g"), (8, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in link_near_duplicates(docs).select("doc_id", "class_id", "n_links").na.fill(-1).collect())
    assert got == [(-1, 7, 2), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (7, 7, 2), (7, 7, 2), (8, 8, 0)]
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_what_may_be_similar():
    least = least_matches(0.8, 1e-6)
    assert len(least) == jaccard_join.BANDS and list(least) == sorted(least)
    assert least[0] == 0 and 0.5 < least[-1] / 125 < 0.8


def test_components(spark):
    random.seed(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    edges = [random.choice([(a, b), (b, a)]) for a, b in edges]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}
