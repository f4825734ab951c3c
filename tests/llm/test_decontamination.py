import random
import re

from cellarml.llm.decontamination import WINDOW, mark_benchmark_passages


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def expected(text, items):
    said, hit, names = words(text), set(), set()
    for name, passage in items:
        own = words(passage)
        n = min(len(own), WINDOW)
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(said) - n + 1):
            if tuple(said[i : i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(said), sorted(hit), sorted(names)


def cases():
    random.seed(6)
    make = lambda n: [random.choice("abcdefghij") for _ in range(n)]
    items = [(i, " ".join(make(random.choice([1, 3, 4, 5, 7, 9, 10, 11, 14, 30])))) for i in range(30) if i != 8] + [(8, None), (9, "")]
    items = [x for x in items if len(words(x[1])) != 1]
    docs = []
    for _ in range(80):
        said = make(random.randint(0, 60))
        for _ in range(random.randint(0, 3)):
            part = words(random.choice(items)[1])
            a = random.randint(0, max(0, len(part) - 10))
            said += [*part[a : a + random.randint(5, 30)], *make(2)]
        docs.append(" ".join(said).upper() + random.choice(["", "!"]))
    return items, [*docs, None, ""]


def check(marked, docs, items):
    for row in marked.collect():
        hits = row.benchmark_hits
        assert (hits.n_words, [i for s in hits.spans for i in range(s.first, s.last)], hits["items"]) == expected(docs[row.doc_id], items)


def test_hits_match_brute_force(spark, texts):
    items, docs = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(mark_benchmark_passages(texts(docs), benchmark), docs, items)
    check(mark_benchmark_passages(texts(docs), benchmark, block_words=60), docs, items)


def test_empty_tables(spark, texts):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    (row,) = mark_benchmark_passages(texts(["a b"]), benchmark).collect()
    assert (row.benchmark_hits.n_words, row.benchmark_hits.spans, row.benchmark_hits["items"]) == (2, [], [])
    assert mark_benchmark_passages(texts(["a"]).limit(0), benchmark).count() == 0
