"""Removing lines that repeat across documents, exactly or with few words changed.

Two lines are one edit apart if they become equal by leaving out a word of one or of both.  So lines emit their deletion
neighbourhood, the hashes of the line without each of its words, and lines that meet in a hash are near copies.  One
word apart also means that one half of the line is unchanged; only lines that share a half with another line
emit neighbourhoods, which for most collections is a few lines in a hundred.  Each group keeps its earliest line.

Long lines may differ in more words, one in ``WORDS_PER_EDIT``, which makes too many variants.  But near copies always share
one of their rarest pairs of neighbouring words.  Long lines of about the same length that share one are compared
whole.  In large groups most lines are copies of the first ones, so they are compared with these; only the
others are then compared with all earlier lines, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_values
from cellarml.llm.tables import Workspace
from cellarml.llm.words import Words, after, chunks, letters_and_digits, mix
from cellarml.operators.joins import checked_broadcast

#: Lines of fewer words are removed only if they equal a line of an earlier document; within a document they are refrains and list items.
NEAR_WORDS = 5

#: Lines may differ in one word of so many in the shorter one, and in one word anyway; from ``LONG_WORDS`` on that is two or more.
WORDS_PER_EDIT = 20
LONG_WORDS = 2 * WORDS_PER_EDIT
#: Long lines are compared with those of about their length: lengths in one class differ by a factor of up to this one.
LENGTHS = 1.12

#: Counters of how often words occur; words share them by their hash.
COUNTERS = 2**17

#: Up to so many edits are looked for one by one; up to ``FEW``, that is faster than telling first whether the words are about the same.
SLIDES, FEW = 12, 4

#: Groups of more lines than ``SMALL`` are first compared with ``LEADERS`` of their first lines, then in blocks of about ``BLOCK_WORDS`` words.
SMALL, LEADERS, BLOCK_WORDS = 64, 8, 200_000
#: Groups of up to so many words are united with others that have the same first line.
UNITED_WORDS = 10_000
#: Most text of first lines that is sent to every executor; more is joined by a shuffle.
BROADCAST_BYTES = 50_000_000
#: What a line does in a group: it looks for earlier ones, others find it, or both.  A line that does so in two rows looks first.
BOTH, ASKED, KNOWN = 0, 1, 2

#: Kinds of variants: a line with a gap at some word, a whole line, a line from which a word was taken.
GAP, WHOLE, SHORTENED = 0, 1, 2


class Lines:
    """The lines of some texts: which text each is from, its number there, its words, their count and a hash of all."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        lines = [(t or "").split("\n") for t in texts]
        sizes = np.array([len(of) for of in lines], np.int64)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.words = Words([line for of in lines for line in of], letters_and_digits())
        first, last = self.words.first[:-1], self.words.first[1:]
        self.count = last - first
        self.hash = mix(self.words.sums(first, last) + self.count.astype(np.uint64)).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    for batch in batches:
        for begin, end in chunks(pc.fill_null(pc.binary_length(batch["_text"]), 0).to_pylist()):
            part = batch.slice(begin, end - begin)
            yield part, Lines(part["_text"].to_pylist())


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has words, and a last row with how often words occur."""
    names, seen, empty = ["_id", "_copy", "no", "line", "short", "seen"], np.zeros(COUNTERS, np.int64), None
    for part, lines in _parts(batches):
        at = np.flatnonzero(lines.count)
        of = pa.array(lines.text[at])
        made = [pa.array(lines.number[at], pa.int32()), pa.array(lines.hash[at]), pa.array(lines.count[at] < NEAR_WORDS), pa.nulls(len(at), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([part["_id"].take(of), part["_copy"].take(of), *made], names=names)
        seen += np.bincount((lines.words.hashes % COUNTERS).astype(np.int64), minlength=COUNTERS)
        empty = part["_id"].slice(0, 0)
    if empty is not None:
        types = [empty.type, pa.int64(), pa.int32(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types), pa.array([seen], pa.list_(pa.int64()))], names=names)


def rare_pairs(lines: Lines, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of a long line and hash of one of its rarest pairs of neighbouring words.

    An edit takes away two pairs at most.  So of two lines within ``e`` edits, the ``2e + 1`` rarest pairs have one in
    common, whatever order counts as rare, if it is the same for all lines.  A pair that a line has twice is two pairs.
    ``ranks`` has the place of each counter among all, rare words first.
    """
    # Sorting small integers is faster.
    line = np.repeat(np.arange(len(lines.count), dtype=np.min_scalar_type(len(lines.count))), lines.count)
    at = np.flatnonzero((line[:-1] == line[1:]) & np.repeat(lines.count >= LONG_WORDS, lines.count)[:-1])
    hashes, line, place = lines.words.hashes, line[at], np.arange(len(at))
    rarity = ranks[(hashes % COUNTERS).astype(np.int64)]
    # One number holds the rank of a pair, then its hash.
    pair = mix(hashes[at] * np.uint64(3) + hashes[at + 1]) // np.uint64(COUNTERS)
    pair += np.minimum(rarity[at], rarity[at + 1]) * np.uint64(2**64 // COUNTERS)
    order = np.argsort(pair)
    order = order[np.argsort(line[order], kind="stable")]
    line, pair = line[order], pair[order]
    new_line = np.append(True, line[1:] != line[:-1])[: len(line)]
    new_pair = new_line | np.append(True, pair[1:] != pair[:-1])[: len(line)]
    rank, again = (place - np.maximum.accumulate(np.where(new, place, 0)) for new in (new_line, new_pair))
    chosen = rank <= 2 * (lines.count // WORDS_PER_EDIT)[line]
    return line[chosen].astype(np.int64), mix(pair[chosen] + again[chosen].astype(np.uint64)).view(np.int64)


def halves(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Number of a line that is not long and hash of one of its halves.

    A line of ``n`` words has halves of ``n // 2`` and ``(n - 1) // 2`` words at either end, so that it
    shares one with every line that is one word longer, shorter or different.
    """
    line = np.flatnonzero((lines.count >= NEAR_WORDS) & (lines.count <= LONG_WORDS))
    # Both sizes are the same if the number of words is odd.
    even = line[lines.count[line] % 2 == 0]
    keys = []
    for of, half in ((line, lines.count[line] // 2), (even, (lines.count[even] - 1) // 2)):
        first, last, size = lines.words.first[of], lines.words.first[of + 1], half.astype(np.uint64) * np.uint64(2)
        keys += [mix(lines.words.sums(first, first + half) + size), mix(lines.words.sums(last - half, last) + size + np.uint64(1))]
    return np.concatenate([line, line, even, even]), np.concatenate(keys).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch], seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    ranks = np.unique(seen, return_inverse=True)[1].astype(np.uint64)
    for _, lines in _parts(batches):
        (a, halved), (b, rare) = halves(lines), rare_pairs(lines, ranks)
        at = np.concatenate([a, b])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([halved, rare])), pa.array(lines.hash[at]), pa.array(lines.count[at], pa.int32())], names=["key", "line", "words"])


def variants(lines: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The deletion neighbourhood of each line: number of the line, hash and kind.  Equal hashes mean at most one edit.

    Lines of more than ``LONG_WORDS`` words have none, they are compared whole.
    """
    return _variants(Words(lines, letters_and_digits()))


def _variants(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first, last = words.first[:-1], words.first[1:]
    short = np.flatnonzero(last - first <= LONG_WORDS)
    whole = mix(words.sums(first[short], last[short]) + (last - first)[short].astype(np.uint64))
    line = np.repeat(np.arange(len(first)), last - first)
    gap = np.flatnonzero((last - first)[line] <= LONG_WORDS)
    line = line[gap]
    before, n = gap - first[line], (last - first)[line].astype(np.uint64)
    left = words.sums(first[line], gap) + after(words.sums(gap + 1, last[line]), before)
    gaps, taken = mix(mix(left + n) + before.astype(np.uint64)), mix(left + n - np.uint64(1))
    # Without one or the other of two equal neighbours, a line is the same.
    new = np.flatnonzero(np.append(True, (taken[1:] != taken[:-1]) | (line[1:] != line[:-1]))[: len(line)])
    kinds = np.repeat(np.array([GAP, WHOLE, SHORTENED], np.int32), [len(gaps), len(whole), len(new)])
    return np.concatenate([line, short, line[new]]), np.concatenate([gaps, whole, taken[new]]).view(np.int64), kinds


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lines are compared by: all variants of the line in ``said``, and the marks of a long one."""
    for batch in batches:
        for begin, end in chunks(pc.fill_null(pc.binary_length(batch["said"]), 0).to_pylist()):
            part = batch.slice(begin, end - begin)
            words = Words(part["said"].to_pylist(), letters_and_digits())
            line, key, kind = _variants(words)
            order = np.argsort(line, kind="stable")
            ends = np.searchsorted(line[order], np.arange(len(part) + 1)).astype(np.int32)
            made = pa.StructArray.from_arrays([pa.array(key[order]), pa.array(kind[order])], names=["key", "kind"])
            long = np.diff(words.first) >= LONG_WORDS
            marks = pa.array([row.tobytes() if of_long else None for row, of_long in zip(marks_of(words), long, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["line"], part["first"], part["node"], pa.ListArray.from_arrays(pa.array(ends), made), marks], names=["line", "first", "node", "v", "marks"]
            )


def within_one_edit(pairs: Sequence[dict]) -> list[tuple[bool]]:
    """Whether the lines ``a`` and ``b`` differ in one word at most, added, left out or changed."""
    out = []
    for pair in pairs:
        words = Words([pair["a"], pair["b"]], letters_and_digits())
        a, b = words.hashes[: words.first[1]], words.hashes[words.first[1] :]
        n = min(len(a), len(b))
        head = int(np.argmin(np.append(a[:n] == b[:n], False)))
        tail = int(np.argmin(np.append((a[::-1][:n] == b[::-1][:n]), False)))
        out.append((max(len(a), len(b)) - min(head + tail, n) <= 1,))
    return out


def _few_edits(a: list[int], b: list[int], most: int) -> bool:
    """Whether ``a`` and ``b`` become equal by ``most`` edits; fast if these are few."""
    n, m = len(a), len(b)
    far = {0: -1}
    for edits in range(most + 1):
        before, far = far, {}
        for k in range(-edits, edits + 1):
            # A word of both, of a or of b is passed by an edit.
            x = max(before.get(k, -2) + 1, before.get(k - 1, -2) + 1, before.get(k + 1, -2))
            if x < 0 or x > n or not 0 <= x - k <= m:
                continue
            while x < n and x - k < m and a[x] == b[x - k]:
                x += 1
            far[k] = x
        if far.get(n - m, -1) >= n:
            return True
    return False


def _edits(a: list[int], b: list[int]) -> int:
    """How many edits make ``a`` equal to ``b``.

    Each word of ``b`` adds a column to the table of distances between all beginnings of both.  Bit ``i`` of ``up`` and
    ``down`` tells whether the distance grows or falls from ``i`` to ``i + 1`` words of ``a``.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    last, up, down, edits = 1 << len(a) >> 1, every, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = down | every & ~(level | up), up & level
        edits += bool(more & last) - bool(less & last)
        more, less, same = more << 1 | 1, less << 1, same | down
        up, down = (less | ~(same | more)) & every, more & same & every
    return edits


def near_words(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether the words ``a`` become ``b`` by adding, leaving out or changing ``most`` of them."""
    if most <= FEW:
        return _few_edits(a.tolist(), b.tolist(), most)
    # What both begin and end with takes no edit.
    for _ in range(2):
        n = min(len(a), len(b))
        same = int(np.argmin(np.append(a[:n] == b[:n], False)))
        a, b = a[same:][::-1], b[same:][::-1]
    if max(len(a), len(b)) <= most or abs(len(a) - len(b)) > most or not len(a) or not len(b):
        return max(len(a), len(b)) <= most
    # An edit takes away one word at most, wherever it stands.
    more = np.bincount((a % 64).astype(np.int64), minlength=64) - np.bincount((b % 64).astype(np.int64), minlength=64)
    if max(more[more > 0].sum(), -more[more < 0].sum()) > most:
        return False
    return _few_edits(a.tolist(), b.tolist(), most) if most <= SLIDES else _edits(a.tolist(), b.tolist()) <= most


def within_edits(words: Words, i: int, j: int, most: int) -> bool:
    """The same for the texts ``i`` and ``j``."""
    a, b = (words.hashes[words.first[k] : words.first[k + 1]] for k in (i, j))
    return near_words(a, b, most)


def marks_of(words: Words) -> np.ndarray:
    """A row of 512 bits for each text: each word sets one of the first half, each pair of neighbouring words one of the second."""
    line, hashes = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)), words.hashes
    at = np.flatnonzero(line[1:] == line[:-1])
    bits = np.zeros((len(words.first) - 1, 512), bool)
    bits[line, (hashes % 256).astype(np.int64)] = True
    bits[line[at], 256 + (mix(hashes[at] * np.uint64(3) + hashes[at + 1]) % 256).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _least_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many edits at least make texts with the marks ``a`` those with ``b``: one takes away a word and two pairs at most."""
    lost = np.bitwise_count(a & ~b)
    return np.maximum(lost[..., :4].sum(axis=-1, dtype=np.int64), (lost[..., 4:].sum(axis=-1, dtype=np.int64) + 1) // 2)


def likely_near(groups: Sequence[list[dict]]) -> list[tuple[list[int]]]:
    """Nodes of each group that another one there may be near to, by marks and length.  None that is near to another is left out."""
    out = []
    for group in groups:
        marks = np.frombuffer(b"".join(line["marks"] for line in group), np.uint64).reshape(len(group), -1)
        count = np.array([line["words"] for line in group])
        edits = _least_edits(marks[:, None], marks)
        likely = np.maximum(np.maximum(edits, edits.T), abs(count[:, None] - count)) <= np.minimum(count[:, None], count) // WORDS_PER_EDIT
        np.fill_diagonal(likely, False)
        out.append(([group[i]["node"] for i in np.flatnonzero(likely.any(axis=1))],))
    return out


def _later_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes whose lines are near an earlier one of their group.  Rows come group by group, in the order of lines."""
    group, earlier, known = None, [], np.zeros((64, 9), np.uint64)
    for batch in batches:
        near, texts = [], batch["said"].tolist()
        for begin, end in chunks(map(len, texts)):
            words, part = Words(texts[begin:end], letters_and_digits()), batch.iloc[begin:end]
            # What a line is compared by first: its marks and length.
            about = np.column_stack([marks_of(words), np.diff(words.first).astype(np.uint64)])
            for i, (*place, node, role) in enumerate(zip(*(part[c].tolist() for c in ("bucket", "low", "high", "node", "role")), strict=True)):
                if place != group:
                    group, earlier = place, []
                said = words.hashes[words.first[i] : words.first[i + 1]].copy()
                if role != KNOWN and earlier:
                    others, mine = known[: len(earlier)], about[i]
                    most = np.minimum(others[:, 8], mine[8]) // np.uint64(WORDS_PER_EDIT)
                    apart = np.maximum(others[:, 8], mine[8]) - np.minimum(others[:, 8], mine[8])
                    likely = np.flatnonzero((apart <= most) & (np.bitwise_count(mine[:4] & ~others[:, :4]).sum(axis=1) <= most))
                    some = others[likely, :8]
                    likely = likely[np.maximum(_least_edits(mine[:8], some), _least_edits(some, mine[:8])) <= most[likely]]
                    if any(near_words(said, earlier[j], int(most[j])) for j in likely[np.argsort(apart[likely], kind="stable")]):
                        near.append(node)
                if role != ASKED:
                    if len(earlier) == len(known):
                        known = np.concatenate([known, np.zeros_like(known)])
                    known[len(earlier)] = about[i]
                    earlier.append(said)
        yield pd.DataFrame({"node": near}, dtype="int64")


def near_copies(pairs: Sequence[dict]) -> list[tuple[bool]]:
    """Whether the long lines ``a`` and ``b`` differ in few words for their length."""
    out = []
    for pair in pairs:
        texts = pair["a"], pair["b"]
        words = Words(texts, letters_and_digits())
        out.append((within_edits(words, 0, 1, int(np.diff(words.first).min()) // WORDS_PER_EDIT),))
    return out


def _near_leaders(large: DataFrame, said: DataFrame, work: Workspace) -> DataFrame:
    """Nodes of large groups that are near one of the first lines there.  Most copies of a line are found so, with few comparisons."""
    places = [f"leader{i}" for i in range(LEADERS)]
    firsts = large.groupBy("bucket").agg(*(F.min(F.when(F.col("node") % LEADERS == i, F.col("node"))).alias(p) for i, p in enumerate(places)))
    leaders = large.join(checked_broadcast(work.store(firsts, "leaders")), "bucket").groupBy("node").agg(*(F.min(p).alias(p) for p in places))
    pairs = work.store(leaders.select("node", F.explode(F.array(*places)).alias("leader")).where("leader < node"), "led_by")
    leading = said.join(checked_broadcast(pairs.select(F.col("leader").alias("node")).distinct()), "node", "left_semi")
    leading = work.store(leading.select(F.col("node").alias("leader"), F.col("said").alias("b")), "leading")
    size = leading.agg(F.sum(F.octet_length("b"))).first()[0] or 0
    texts = said.select("node", F.col("said").alias("a")).join(checked_broadcast(pairs), "node").join(F.broadcast(leading) if size <= BROADCAST_BYTES else leading, "leader")
    near = from_values(F.struct("a", "b"), "near boolean", lambda: near_copies).getField("near")
    return work.store(texts.select("node", near.alias("near")).where("near").select("node").distinct(), "led")


def united(groups: DataFrame) -> DataFrame:
    """A row for each node of each group, where groups with the same first node are one.

    Copies of a line share many keys.  So they are compared once, not for each key.  Groups of much text stay apart,
    which bounds the text of those that are united.
    """
    by = F.when(F.col("size") <= UNITED_WORDS, F.array_min("nodes")).otherwise(F.col("bucket"))
    return groups.select(by.alias("bucket"), F.explode("nodes").alias("node")).distinct()


def _near_long_copies(said: DataFrame, marked: DataFrame, met: DataFrame, work: Workspace) -> DataFrame:
    """Long lines (their hashes) that are near an earlier one, of those that share a key in ``met``.

    ``marked`` has ``line``, ``node`` and ``marks`` of each long line in ``said``.
    """
    # Lines within a factor of LENGTHS ** 0.5 of each other's length share one of two overlapping classes.
    length = F.log("words") / math.log(LENGTHS)
    classes = F.explode(F.array(F.floor(length) * 2, F.floor(length + 0.5) * 2 + 1))
    buckets = met.where(F.col("words") >= LONG_WORDS).select("line", "key", "words", classes.alias("class")).select("line", "words", F.xxhash64("key", "class").alias("bucket"))
    bands = buckets.groupBy("line").agg(F.max("words").alias("words"), F.collect_set("bucket").alias("bands"))
    nodes = work.store(marked.join(bands, "line"), "nodes")
    work.remove("described")
    rows = nodes.select("node", "words", "marks", F.explode("bands").alias("bucket"))
    # Groups of the same lines are one group; two hashes over its nodes tell which are.
    nodes_of = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"nodes{seed}") for seed in (1, 2)]
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("size"), *nodes_of).where("n > 1")
    sizes = sizes.groupBy("n", "size", "nodes1", "nodes2").agg(F.min("bucket").alias("bucket")).select("bucket", "n", "size")
    members = work.store(rows.join(checked_broadcast(work.store(sizes, "sizes")), "bucket"), "members")
    zero = F.lit(0)
    grouped = members.where(F.col("n") <= SMALL).groupBy("bucket", "size").agg(F.collect_list(F.struct("node", "words", "marks")).alias("lines"))
    likely = grouped.select("bucket", "size", from_values(F.col("lines"), "nodes array<long>", lambda: likely_near).getField("nodes").alias("nodes"))
    small = united(likely).select("bucket", zero.alias("low"), zero.alias("high"), F.lit(BOTH).alias("role"), "node")
    large = members.where(F.col("n") > SMALL)
    led = _near_leaders(large, said, work)
    # The lines left are compared with all earlier ones, a block of the ones with a block of the others.
    left = large.join(checked_broadcast(led), "node", "left_anti")
    asked = work.store(left.groupBy("bucket").agg(F.ceil(F.sum("words") / BLOCK_WORDS).cast("int").alias("asking")), "asked")
    own, blocks = lambda n: F.pmod(F.xxhash64("node"), n).cast("int"), F.ceil(F.col("size") / BLOCK_WORDS).cast("int")
    each = lambda n: F.explode(F.sequence(zero, n - 1))
    asking = left.join(checked_broadcast(asked), "bucket").select("bucket", each(blocks).alias("low"), own(F.col("asking")).alias("high"), F.lit(ASKED).alias("role"), "node")
    known = large.join(checked_broadcast(asked), "bucket").select("bucket", own(blocks).alias("low"), each(F.col("asking")).alias("high"), F.lit(KNOWN).alias("role"), "node")
    by = ["bucket", "low", "high"]
    compared = checked_broadcast(work.store(small.union(asking).union(known), "compared"))
    groups = said.select("node", "said").join(compared, "node").repartition(*by).sortWithinPartitions(*by, "node", "role")
    near = work.store(groups.mapInPandas(_later_copies, "node long").union(led).distinct(), "later")
    return nodes.join(checked_broadcast(near), "node").select("line")


def _met(docs: DataFrame, seen: np.ndarray, work: Workspace) -> DataFrame:
    """Lines (their hashes) with the keys that they share with other lines.  All near copies are among them."""
    keys = work.store(docs.mapInArrow(lambda batches: _keyed(batches, seen), "key long, line long, words int"), "keys")
    shared = keys.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("key")
    met = work.store(keys.join(checked_broadcast(work.store(shared, "shared")), "key", "left_semi").distinct(), "met")
    work.remove("keys", "shared")
    return met


def _near_copies(firsts: DataFrame, docs: DataFrame, keyed: DataFrame, work: Workspace) -> DataFrame:
    """Lines (their hashes) that are near an earlier line, of those with a place in ``firsts``."""
    # Numbers in the order of the lines.
    ordered = work.store(firsts.select("line", "first").orderBy("first").withColumn("node", F.monotonically_increasing_id()), "ordered")
    # Each text is split once, however many of its lines are looked at.
    split = docs.select("_id", "_copy", F.posexplode(F.split("_text", "\n")).alias("no", "said"))
    there = F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_copy") == F.col("first._copy")) & (F.col("no") == F.col("first.no"))
    said = work.store(split.join(checked_broadcast(ordered), there).select("line", "first", "node", "said"), "said")
    # Only rows with equal ids and equal texts say a line twice; without them, no text has to be moved.
    if said.count() > ordered.count():
        said = work.store(said.dropDuplicates(["line"]), "said_once")
    schema = f"line long, first {said.schema['first'].dataType.simpleString()}, node long, v array<struct<key: long, kind: int>>, marks binary"
    around = work.store(said.select("line", "first", "node", "said").mapInArrow(_described, schema), "described")
    recurring = around.select(F.explode("v.key").alias("key")).groupBy("key").count().where("count > 1").select("key")
    met = work.store(around.select("line", "first", F.inline("v")).join(checked_broadcast(work.store(recurring, "recurring")), "key"), "variants")
    # Lines with a gap meet others with that gap.  A whole line meets those that are longer by a word, and they meet only it.
    self = F.struct("first", "line")
    groups = met.groupBy("key").agg(F.min(F.when(F.col("kind") != WHOLE, self)).alias("others"), F.min(F.when(F.col("kind") == WHOLE, self)).alias("whole"))
    partner = F.when(F.col("kind") == SHORTENED, F.col("whole")).otherwise(F.col("others"))
    pairs = met.join(groups, "key").select("line", "first", partner.alias("partner")).where("partner.first < first").select("line", F.col("partner.line").alias("earlier")).distinct()
    pairs = work.store(pairs, "pairs")
    # Most lines are in no pair; their texts stay where they are.
    earlier = said.select(F.col("line").alias("earlier"), F.col("said").alias("b")).join(checked_broadcast(pairs.select("earlier").distinct()), "earlier", "left_semi")
    texts = said.select("line", F.col("said").alias("a")).join(checked_broadcast(pairs), "line").join(earlier, "earlier")
    checked = texts.select("line", from_values(F.struct("a", "b"), "near boolean", lambda: within_one_edit).getField("near").alias("near"))
    short = work.store(checked.where("near").select("line"), "near")
    work.remove("recurring", "variants", "pairs")
    marked = around.where("marks is not null").select("line", "node", "marks")
    return short.union(_near_long_copies(said, marked, keyed, work)).distinct()


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", result: str = "removed_lines") -> DataFrame:
    """``docs`` without lines that an earlier line repeats, and the number of lines removed in ``result``.

    Earlier means a lower ``key`` (null first), then an earlier line of the same text.  Lines are split
    at newlines and compared without case and punctuation.  Lines of ``NEAR_WORDS`` words are removed if
    they equal an earlier one, also with one word added, left out or changed, or one in ``WORDS_PER_EDIT``
    words of a long line.  Shorter lines are removed if they equal a line of an earlier document.  Lines
    without words stay.  Every row comes back once, with an empty text if nothing is
    left.  Null and empty texts stay.  Rows with equal key and equal text are one document: both keep
    the same lines.  A column already named ``result`` is replaced.
    """
    named = docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text")).withColumn("_copy", F.xxhash64("_text"))
    work = Workspace(docs.sparkSession, "lines")
    schema = f"_id {named.schema['_id'].dataType.simpleString()}, _copy long, no int, line long, short boolean, seen array<long>"
    table = work.store(named.select("_id", "_copy", "_text").mapInArrow(_split, schema), "lines")
    lines = table.where("line is not null").drop("seen")
    counts = table.where("line is null").select(F.posexplode("seen").alias("counter", "times")).groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    seen = np.zeros(COUNTERS, np.int64)
    seen[counts["counter"].to_numpy()] = counts["times"].to_numpy()
    met = _met(named.select("_text"), seen, work)
    suspects = work.store(met.select("line").distinct(), "suspects")
    # Most lines occur once and are like no other; only the others are looked at again.
    often = lines.groupBy("line").count().where("count > 1").select("line")
    some = work.store(often.union(suspects).distinct(), "some")
    place = F.struct("_id", "_copy", "no")
    placed = work.store(lines.select("line", "short", place.alias("place")).join(checked_broadcast(some), "line"), "placed")
    work.remove("lines", "some")
    firsts = work.store(placed.groupBy("line").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")), "firsts")
    near = _near_copies(firsts.join(checked_broadcast(suspects), "line"), named, met, work).withColumn("near", F.lit(True))
    repeated = work.store(firsts.join(near, "line", "left").where("times > 1 or near").select("line", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated")
    document = lambda at: F.struct(f"{at}._id", f"{at}._copy")
    gone = work.store(
        placed.join(checked_broadcast(repeated), "line")
        .where(F.col("near") | F.when(F.col("short"), document("place") != document("first")).otherwise(F.col("place") != F.col("first")))
        .groupBy("place._id", "place._copy").agg(F.collect_set("place.no").alias("_gone")),
        "gone",
    )
    work.remove("near", "said", "said_once", "nodes", "sizes", "members", "leaders", "led_by", "leading", "ordered", "compared", "led", "asked", "later", "met", "suspects", "placed", "firsts", "repeated")
    # Packed into one column, the rows may have columns of any name.
    rows = docs.drop(result).select(F.struct("*").alias("_row"), docs[key].alias("_key"), docs[text].cast("string").alias("_text"))
    kept = F.filter(F.split("_text", "\n"), lambda line, no: ~F.array_contains(F.col("_gone"), no))
    left = F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, F.col("_key").eqNullSafe(F.col("_id")) & (F.xxhash64("_text") == F.col("_copy")), "left").select(
        F.col("_row").withField(text, left).alias("_row"), F.coalesce(F.size("_gone"), F.lit(0)).alias("_count")
    ).select("_row.*", F.col("_count").alias(result))
