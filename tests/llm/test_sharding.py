import random

from cellarml.llm import sharding
from cellarml.llm.sharding import even_capacity, pack, shard_documents, write_shards


def packed_plainly(sizes, capacity):
    """Best fit decreasing by looking at every shard."""
    rooms, places = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        place = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(capacity)
        rooms[place] -= size
        places.append(place)
    return places


def test_packing_matches_a_plain_search():
    random.seed(8)
    for _ in range(50):
        sizes = sorted((random.randint(1, 40) for _ in range(200)), reverse=True)
        assert pack(sizes, 50) == packed_plainly(sizes, 50)


def test_even_capacity():
    assert even_capacity([10, 10, 10, 10], 2) == 20
    # The first group is larger than a shard should be; the others share what is left.
    assert even_capacity([100, 10, 10, 10, 10], 3) == 20


def check(rows, got, shards):
    places = {}
    for r in got:
        places.setdefault(r.placement.shard, []).append(r.placement.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(places) < shards and len(got) == len(rows)
    groups = {}
    for r in got:
        groups.setdefault(r.text, set()).add(r.placement.shard)
        assert r.placement.size == len((r.text or "").encode()) + 16
    assert all(len(found) == 1 for found in groups.values())


def test_shards_are_even_and_keep_copies_together(spark, monkeypatch):
    random.seed(9)
    monkeypatch.setattr(sharding, "PARCELS", 300)
    texts = [None, "", *("é" * random.randint(1, 50) for _ in range(300)), *(f"text {i} " * random.randint(1, 30) for i in range(3000))]
    rows = [(i if i % 9 else None, text, "x") for i, text in enumerate([*texts, *texts[:200]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    sharded = shard_documents(docs, 8)
    assert sharded.columns == ["doc_id", "text", "shard", "placement"]
    got = sharded.collect()
    check(rows, got, 8)
    loads = [sum(r.placement.size for r in got if r.placement.shard == shard) for shard in range(8)]
    assert max(loads) - min(loads) < 0.02 * max(loads)


def test_one_text_may_fill_a_shard(spark):
    rows = [(i, "one very common text " * 5) for i in range(300)] + [(i, f"text {i}") for i in range(300, 900)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    check(rows, got, 4)
    loads = sorted(sum(r.placement.size for r in got if r.placement.shard == shard) for shard in range(4))
    assert loads[2] - loads[0] < 100


def test_capacity_and_written_files(spark, tmp_path):
    rows = [(i, f"text {i % 70:02}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sharded = shard_documents(docs, capacity=230)
    assert sharded.select("placement.shard").distinct().count() == 10
    write_shards(sharded, str(tmp_path / "out"))
    back = spark.read.json(str(tmp_path / "out"))
    assert {(r.doc_id, r.text, r.shard) for r in back.collect()} == {(r.doc_id, r.text, r.placement.shard) for r in sharded.collect()}
    assert shard_documents(docs.limit(0), 3).count() == 0
