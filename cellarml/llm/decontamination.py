"""Finding benchmark passages inside training documents.

A document is contaminated where it repeats a window of consecutive benchmark words.  Comparing all
windows is costly, so both sides are winnowed: of every few neighbouring word runs only the one with
the smallest hash is kept as a fingerprint.  Equal windows keep equal runs, so each shared window
shows up as at least one shared fingerprint.  Only around shared fingerprints are whole windows
compared.  Benchmark passages shorter than a window are compared at every position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts
from cellarml.llm.words import Words, chunks, letters_and_digits
from cellarml.sources.tables import saved

#: Words in a window and in a fingerprinted run.
WINDOW, RUN = 10, 5
#: Words of benchmark text that are compared at once; the index of so many is sent to every executor.
BLOCK_WORDS = 2_000_000

HITS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def fingerprints(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the runs that are smallest among the ``window - run + 1`` runs of some window."""
    at, hashes = words.runs(run)
    spread = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    spread[at] = hashes
    width = window - run + 1
    lowest = spread[: len(words.hashes)].copy()
    for i in range(1, width):
        np.minimum(lowest, spread[i : i + len(lowest)], out=lowest)
    chosen = np.zeros(len(at), bool)
    for i in range(width):
        inside = at >= i
        chosen[inside] |= hashes[inside] == lowest[at[inside] - i]
    return at[chosen], hashes[chosen]


class Index:
    """Windows of a block of benchmark passages by hash, with the ids of their passages."""

    def __init__(self, ids: Sequence[str | None], texts: Sequence[str | None]) -> None:
        self.ids = list(ids)
        prints, whole = [np.zeros(0, np.uint64)], defaultdict(list)
        for begin, end in chunks(len(t or "") for t in texts):
            words = Words(texts[begin:end], letters_and_digits())
            counts = np.diff(words.first)
            prints.append(fingerprints(words, WINDOW, RUN)[1])
            for n in {min(WINDOW, int(c)) for c in counts} - {0}:
                at, hashes = words.runs(n)
                item = np.searchsorted(words.first, at, side="right") - 1
                exact = counts[item] >= n if n == WINDOW else counts[item] == n
                whole[n].append((hashes[exact], item[exact] + begin))
        self.prints = np.unique(np.concatenate(prints))
        self.windows = {}
        for n, parts in whole.items():
            hashes, item = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.windows[n] = hashes[order], item[order]

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Starts of windows in ``words`` that are in the index, their length, and their range of entries."""
        for n, (hashes, _) in self.windows.items():
            if n == WINDOW:
                at, prints = fingerprints(words, WINDOW, RUN)
                at = at[_among(prints, self.prints)]
                at = np.unique((at[:, None] - np.arange(WINDOW - RUN + 1)).ravel())
                at = at[at >= 0]
                at = at[words.left()[at] >= WINDOW]
                own = words.run_hashes(at, WINDOW)
            else:
                at, own = words.runs(n)
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            found = low < high
            yield at[found], n, low[found], high[found]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def search(index: Index, texts: Sequence[str | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its number of words, the word spans that repeat passages, and those passages' ids."""
    words = Words(texts, letters_and_digits())
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set[str]] = defaultdict(set)
    for at, n, low, high in index.hits(words):
        entries = index.windows[n][1]
        for text, start, a, b in zip(np.searchsorted(words.first, at, side="right") - 1, at, low, high, strict=True):
            begin = int(start - words.first[text])
            spans[text].append((begin, begin + n))
            items[text].update(index.ids[i] for i in entries[a:b] if index.ids[i] is not None)
    return [(int(n), united(spans[i]) if i in spans else [], sorted(items[i]) if i in items else []) for i, n in enumerate(np.diff(words.first))]


def united(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ordered spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[Index]:
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "") // 2 + 1  # no text has more words than that
        if size > block_words:
            yield Index(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Index(ids, texts)


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", result: str = "benchmark_hits", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add the column ``result`` to ``docs``: ``n_words``, ``spans`` and ``items`` of benchmark passages found.

    Spans count words from 0, ``last`` is excluded, and no two spans touch.  ``items`` holds the
    ordered ids, as text, of all passages that have a window in the document.  Texts and passages of
    any length are compared whole.  A null text or passage has no words; a passage without an id
    still marks words; repeated rows are each marked.  A column already named ``result`` is replaced.

    The benchmark is taken in blocks of bounded size.  One block is the usual case and needs no
    shuffle; each further one is another pass over the documents, whose hits join the earlier ones.
    """
    session = docs.sparkSession
    passages = benchmark.select(F.col(item).cast("string"), F.col(item_text).cast("string"))
    marked = None
    for index in _blocks(passages, block_words):
        shared = session.sparkContext.broadcast(index)

        def prepare(shared=shared) -> Callable[[Sequence[str | None]], list]:
            return lambda texts: search(shared.value, texts)

        found = from_texts(F.col(text), HITS, prepare)
        if marked is None:
            marked = docs.withColumn(result, found)
        else:
            both = F.udf(_joined, HITS)
            marked = saved(marked).withColumn(result, both(F.col(result), found))
    if marked is None:
        marked = mark_benchmark_passages(docs, session.createDataFrame([(None, None)], f"{item} string, {item_text} string"), text, item, item_text, result)
    return marked


def _joined(a: Row, b: Row) -> tuple[int, list[tuple[int, int]], list[str]]:
    return a.n_words, united([(s.first, s.last) for s in (*a.spans, *b.spans)]), sorted({*a["items"], *b["items"]})
