"""Deals documents into shards of even size without parting equal texts.

Groups of equal texts are packed like parcels: the largest first, each into the fullest shard that still has
room for it (best fit decreasing).  There may be billions of groups, but few are large.  Small ones are put
together by their hash into parcels first, so what is packed has a fixed number of entries at any scale.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.llm.tables import Workspace
from cellarml.operators.joins import checked_broadcast

#: Groups of at least one part in so many of all bytes are packed on their own, the others in so many parcels.
PARCELS = 10_000


class Rooms:
    """Shards ordered by the room that is left, in a balanced tree (a treap).

    A node is ``(room, shard, weight, smaller, larger)``; parents weigh more than their children, and weights are
    as good as random, so paths are short.
    """

    def __init__(self) -> None:
        self._root = None

    def put(self, room: int, shard: int) -> None:
        smaller, larger = _cut(self._root, (room, shard))
        self._root = _joined(_joined(smaller, (room, shard, zlib.crc32(b"%d" % shard), None, None)), larger)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that is enough for ``size``."""
        found, node = None, self._root
        while node:
            found, node = (node, node[3]) if node[0] >= size else (found, node[4])
        return found and self._removed(found)

    def take_emptiest(self) -> tuple[int, int]:
        """Remove and return the shard with the most room."""
        node = self._root
        while node[4]:
            node = node[4]
        return self._removed(node)

    def _removed(self, node: tuple) -> tuple[int, int]:
        smaller, rest = _cut(self._root, node[:2])
        self._root = _joined(smaller, _cut(rest, (node[0], node[1] + 1))[1])
        return node[:2]


def _cut(node: tuple | None, at: tuple[int, int]) -> tuple[tuple | None, tuple | None]:
    """The nodes before ``at`` and the others."""
    if node is None:
        return None, None
    if node[:2] < at:
        smaller, larger = _cut(node[4], at)
        return (*node[:4], smaller), larger
    smaller, larger = _cut(node[3], at)
    return smaller, (*node[:3], larger, node[4])


def _joined(smaller: tuple | None, larger: tuple | None) -> tuple | None:
    if smaller is None or larger is None:
        return smaller or larger
    if smaller[2] > larger[2]:
        return (*smaller[:4], _joined(smaller[4], larger))
    return (*larger[:3], _joined(smaller, larger[3]), larger[4])


def even_capacity(sizes: Sequence[int], shards: int) -> int:
    """Size of each shard if ``sizes`` (largest first) are spread evenly and those that are larger have a shard alone."""
    total = sum(sizes)
    for size in sizes:
        if shards == 1 or size * shards <= total:
            break
        total, shards = total - size, shards - 1
    return -(-total // shards)


def pack(sizes: Sequence[int], capacity: int, shards: int | None = None) -> list[int]:
    """Shard of each of ``sizes``, which come largest first; each goes where it leaves the least room.

    What fits nowhere opens a new shard, or goes where most room is left if there are ``shards`` already.
    """
    rooms, opened, places = Rooms(), 0, []
    for shard in range(shards or 0):
        rooms.put(capacity, shard)
    for size in sizes:
        place = rooms.take_tightest(size) or (rooms.take_emptiest() if shards else None)
        if place is None:
            place, opened = (capacity, opened), opened + 1
        rooms.put(place[0] - size, place[1])
        places.append(place[1])
    return places


def _parcels(rows: DataFrame) -> list[tuple[bool, int, int]]:
    """Whether it is a single group, number (a group's hash, or one of ``PARCELS``) and bytes of each parcel, largest first."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    single = F.col("bytes") * PARCELS >= total
    parcels = groups.groupBy(single.alias("single"), F.when(single, F.col("group")).otherwise(_parcel()).alias("number")).agg(F.sum("bytes").alias("bytes"))
    # At most PARCELS groups are so large, so there are at most twice as many rows.
    return sorted((tuple(r) for r in parcels.collect()), key=lambda p: (-p[2], p[0], p[1]))


def _parcel() -> Column:
    return F.pmod("group", F.lit(PARCELS))


def shard_documents(
    docs: DataFrame, shards: int | None = None, capacity: int | None = None, text: str = "text", columns: Iterable[str] | None = None,
    overhead: int = 16, result: str = "placement",
) -> DataFrame:
    """``docs`` (or only its ``columns``) with the ``shard`` of each document, its ``slot`` there and its ``size``.

    Give the number of ``shards`` (they get even sizes) or the ``capacity`` of a shard in bytes (few shards are used).
    A document takes the bytes of its text in UTF-8 (none if it is null) and ``overhead``.  Documents with
    equal texts stay together, also if they need more than a shard should hold; they then have one to
    themselves.  Slots number the documents of a shard from 0 without gaps.  Every row comes back once,
    repeated ones too; an empty table gives an empty one.  A column already named ``result`` is replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    work = Workspace(docs.sparkSession, "shards")
    kept = [docs[c] for c in (docs.columns if columns is None else columns) if c != result]
    whole = F.coalesce(F.octet_length(docs[text].cast("string")), F.lit(0)).cast("long")
    rows = work.store(
        docs.select(F.struct(*kept).alias("row"), (whole + overhead).alias("size"), F.xxhash64(docs[text].cast("string")).alias("group"), F.monotonically_increasing_id().alias("at")),
        "rows",
    )
    parcels = _parcels(rows)
    sizes = [size for _, _, size in parcels]
    if capacity is not None and sum(sizes) > capacity * PARCELS // 10:
        raise ValueError(f"more than {PARCELS // 10} shards; divide the documents first and pack each part")
    places = pack(sizes, capacity or even_capacity(sizes, shards), shards)
    spark = docs.sparkSession
    known = [(number, shard) for (single, number, _), shard in zip(parcels, places, strict=True) if single]
    mixed = [(number, shard) for (single, number, _), shard in zip(parcels, places, strict=True) if not single]
    placed = (
        rows.join(F.broadcast(spark.createDataFrame(known, "group long, alone int")), "group", "left")
        .join(F.broadcast(spark.createDataFrame(mixed, "parcel long, mixed int")), _parcel() == F.col("parcel"), "left")
        .select("row", "size", "at", F.shiftright("at", 33).alias("part"), F.coalesce("alone", "mixed").alias("shard"))
    )
    # Documents are numbered within the part of the table that they came from, after those of the parts before it.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return placed.join(checked_broadcast(counts), ["shard", "part"]).select("row.*", F.struct("shard", slot.alias("slot"), "size").alias(result))


def write_shards(sharded: DataFrame, path: str, result: str = "placement") -> None:
    """Write what ``shard_documents`` returned as compressed JSON lines, in folders ``shard=<number>`` and in the order of slots.

    The folder's name takes the place of a column ``shard`` that the documents have.
    """
    place = [f"{result}.shard", f"{result}.slot"]
    rows = sharded.withColumn("shard", F.col(place[0])).repartitionByRange(*place).sortWithinPartitions(*place)
    rows.drop(result).write.partitionBy("shard").json(path, compression="gzip")
