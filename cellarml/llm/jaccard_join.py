"""Near-duplicate documents: all links between texts whose word runs have a Jaccard similarity of 0.8.

Texts with the same words are one node.  MinHash values in bands bring together nodes that may be
similar.  Such a pair's values are then compared a few at a time: after each step the posterior
probability that the similarity reaches the threshold follows from the matches so far, and the pair is
dropped once that is negligible.  The word runs of the rest are compared exactly.

Buckets of any size are compared completely, in blocks of bounded size that are dealt over the
cluster.  Links are never written pair by pair: a block returns, for each node, how many links it has
and one node that it hangs together with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts
from cellarml.llm.components import connected_components
from cellarml.llm.words import Words, letters_and_digits
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.tables import saved

#: Words in a run, and the least similarity of a link.
RUN, SIMILARITY = 5, 0.8
#: MinHash bands and values in each: two texts at the threshold share no band with a chance of 5 in 100,000.
BANDS, ROWS = 25, 5
#: A pair is dropped once the chance that it reaches the threshold is below this.
TOLERANCE = 1e-6
#: Nodes of a bucket that are compared at once, with as many others.
BLOCK = 256
#: Buckets up to this size are compared once if several bands have the same one.
SMALL = 32

_FACTORS = np.random.default_rng(20).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _runs(texts: Sequence[str | None]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The texts' words, the hashes of their word runs, and where each text's runs begin.

    A text of fewer words than a run, but not none, is one run.
    """
    words = Words([None if t is None else t.lower() for t in texts], letters_and_digits())
    at, hashes = words.runs(RUN)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < RUN))
    if len(short):
        own = [words.run_hashes(words.first[[i]], int(counts[i]))[0] for i in short]
        at, hashes = np.concatenate([at, words.first[short]]), np.concatenate([hashes, np.array(own, np.uint64)])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    return words, hashes, np.searchsorted(at, words.first)


def _min_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of texts that all have runs."""
    out = np.empty((len(first) - 1, BANDS * ROWS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        np.minimum.reduceat(hashes * factor, first[:-1], out=out[:, i])
    return out


def band_keys(texts: Sequence[str | None]) -> list[tuple[bytes | None, list[int] | None]]:
    """For each text, a digest of its words and the keys of its bands; nothing for a text without words."""
    words, hashes, first = _runs(texts)
    some = np.flatnonzero(np.diff(first))
    out: list[tuple[bytes | None, list[int] | None]] = [(None, None)] * len(texts)
    if len(some):
        values = _min_hashes(hashes, np.append(first[some], len(hashes))).reshape(len(some), BANDS, ROWS)
        keys = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            keys = (keys ^ values[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        for i, key in zip(some, keys.view(np.int64).tolist(), strict=True):
            said = words.hashes[words.first[i] : words.first[i + 1]]
            out[i] = hashlib.blake2b(said.tobytes(), digest_size=16).digest(), key
    return out


def features(texts: Sequence[str | None]) -> list[tuple[bytes, bytes]]:
    """For each text that has words, its MinHash values (32 bits each) and the set of its word runs."""
    _, hashes, first = _runs(texts)
    values = (_min_hashes(hashes, first) >> np.uint64(32)).astype(np.uint32)
    return [(v.tobytes(), np.unique(hashes[a:b]).tobytes()) for v, a, b in zip(values, first, first[1:], strict=False)]


@cache
def least_matches(similarity: float, tolerance: float) -> tuple[int, ...]:
    """After each band, the matches that leave a pair a chance above ``tolerance`` to reach ``similarity``.

    With all similarities equally likely beforehand, the chance after ``m`` matches of ``n`` is that of at
    most ``m`` successes in ``n + 1`` trials.
    """
    out = []
    for n in range(ROWS, BANDS * ROWS + 1, ROWS):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within a block of a bucket, or between two blocks (``side`` 0 and 1).

    A pair is looked at in the first band that it shares only, so no link counts twice.
    """
    n, band = len(group), int(group["band"].iloc[0])
    values = np.frombuffer(b"".join(group["hashes"]), np.uint32).reshape(n, -1)
    runs = [np.frombuffer(r, np.uint64) for r in group["runs"]]
    sizes = np.array([len(r) for r in runs])
    codes = np.split(np.unique(np.concatenate(runs), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    seen = np.zeros(sum(sizes), bool)
    side, copies = group["side"].to_numpy(), group["copies"].to_numpy()
    across = side.any()
    links, root = np.zeros(n, np.int64), np.arange(n)
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if across:
            others = others[side[i + 1 :] != side[i]]
        others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(least_matches(similarity, TOLERANCE)):
            if not len(others):
                break
            at = slice(step * ROWS, (step + 1) * ROWS)
            same = (values[others, at] == values[i, at]).sum(axis=1)
            matches += same
            alive = (matches >= least) & ((same < ROWS) | (step >= band))
            others, matches = others[alive], matches[alive]
        if not len(others):
            continue
        seen[codes[i]] = True
        shared = np.array([np.count_nonzero(seen[codes[j]]) for j in others])
        seen[codes[i]] = False
        others = others[shared >= similarity * (sizes[i] + sizes[others] - shared) - 1e-9]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        if len(others):
            joined = np.unique(root[np.append(others, i)])
            root[np.isin(root, joined)] = joined[0]
    found = links > 0
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes[found], "with": nodes[root[found]], "links": links[found]})


def each_group(batches: Iterator[pd.DataFrame], compare: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares rows that come group by group, a group's rows possibly in several batches."""
    group = ["bucket", "low", "high"]
    rest: list[pd.DataFrame] = []
    for batch in batches:
        ends = np.flatnonzero((batch[group].to_numpy()[1:] != batch[group].to_numpy()[:-1]).any(axis=1)) + 1
        parts = [batch.iloc[a:b] for a, b in zip([0, *ends], [*ends, len(batch)], strict=True)]
        if rest and len(batch) and (rest[-1][group].iloc[-1] != batch[group].iloc[0]).any():
            yield compare(pd.concat(rest, ignore_index=True))
            rest = []
        for part in parts[:-1]:
            yield compare(pd.concat([*rest, part], ignore_index=True))
            rest = []
        rest.append(parts[-1])
    if rest:
        yield compare(pd.concat(rest, ignore_index=True))


def compared_groups(nodes: DataFrame) -> DataFrame:
    """Groups of nodes that share a band: ``bucket``, ``low``, ``high`` name the group, with ``band``, ``side`` and ``node``."""
    rows = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(rows.join(shared, "bucket"))
    zero = F.lit(0)
    small = (
        members.where(F.col("n") <= SMALL).groupBy("bucket").agg(F.min("band").alias("band"), F.sort_array(F.collect_list("node")).alias("nodes"))
        .groupBy("nodes").agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select("first.bucket", zero.alias("low"), zero.alias("high"), "first.band", zero.alias("side"), F.explode("nodes").alias("node"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("node"), blocks).cast("int"), F.col("other")
    large = (
        members.where(F.col("n") > SMALL).select("bucket", "band", "node", own.alias("own"), F.explode(F.sequence(zero, blocks - 1)).alias("other"))
        .select("bucket", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "band", (F.col("own") > other).cast("int").alias("side"), "node")
    )
    return small.union(large)


def link_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Documents are linked if their sets of word runs are at least ``similarity`` alike; words count without
    case and punctuation.  ``class_id`` is the lowest key among all documents that hang together by
    links, ``n_links`` the number of other documents linked to this one, copies included.  Whole texts
    are compared.  A text without words, or null, is linked to nothing and a class of its own.  Rows may
    repeat a key: they are documents of their own, and copies if their texts are equal.  A class whose
    keys are all null has none.
    """
    named = docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    marks = from_texts(F.col("_text"), "copy binary, bands array<long>", lambda: band_keys)
    marked = saved(named.select("_id", "_hash", marks.alias("m")).select("_id", "_hash", "m.*"))
    nodes = saved(
        marked.where(F.col("copy").isNotNull()).groupBy("copy")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("least"), F.min(F.struct("_id", "_hash")).alias("one"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = saved(compared_groups(nodes))
    compared = groups.select("node").distinct().join(nodes.select("node", "copies", "one"), "node")
    details = from_texts(F.col("_text"), "hashes binary, runs binary", lambda: features)
    texts = named.join(checked_broadcast(saved(compared)), F.col("_id").eqNullSafe(F.col("one._id")) & F.col("_hash").eqNullSafe(F.col("one._hash")))
    detailed = texts.dropDuplicates(["node"]).select("node", "copies", details.alias("d")).select("node", "copies", "d.*")
    by = ["bucket", "low", "high"]
    found = saved(
        groups.join(detailed, "node").repartition(*by).sortWithinPartitions(*by)
        .mapInPandas(lambda batches: each_group(batches, lambda group: _links(group, similarity)), "node long, with long, links long")
    )
    component = connected_components(found.select(F.col("node").alias("a"), F.col("with").alias("b")))
    linked = nodes.select("copy", "copies", "least", "node").join(component, "node", "left").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    classes = linked.groupBy("component").agg(F.min("least").alias("class_id"))
    return marked.join(linked.join(classes, "component"), "copy", "left").select(
        F.col("_id").alias(key), F.when(F.col("copy").isNull(), F.col("_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
    )
