"""Finding license notices in documents, also reworded or cut ones.

Notices are winnowed into fingerprints, which an inverted index maps to their places in the notices.
A document's own fingerprints then name the few notices and places that are worth a closer look.
There the document is aligned with the notice word by word, within a band around the place, which
tells how much of the notice is matched and where it stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts
from cellarml.llm.decontamination import fingerprints
from cellarml.llm.license_texts import NOTICES
from cellarml.llm.words import Words, letters_and_digits

#: Any five words that a document shares with a notice have a common fingerprint of three words.
WINDOW, RUN = 5, 3
#: Words by which a document may run ahead of or behind a notice.
BAND = 8

MATCHES = "matches array<struct<license: string, coverage: double, matched: int, first: int, last: int, start: int, end: int>>"


class Match(NamedTuple):
    """``matched`` words of a notice, ``coverage`` of it, in words ``first`` to ``last`` (excluded)."""

    license: str
    coverage: float
    matched: int
    first: int
    last: int


class NoticeIndex:
    """Fingerprints of all notices with their places."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self.names = [name for name, texts in notices.items() for _ in texts]
        words = Words([t for texts in notices.values() for t in texts], letters_and_digits())
        self.hashes = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, print_ in zip(*fingerprints(words, WINDOW, RUN), strict=True):
            notice = int(np.searchsorted(words.first, at, side="right")) - 1
            self.places[int(print_)].append((notice, int(at - words.first[notice])))
        self.prints = np.array(sorted(self.places), np.uint64)

    def scan(self, text: np.ndarray, hits: Sequence[tuple[int, int]], least: float) -> list[Match]:
        """Matches in a text (its word hashes), given its fingerprints ``hits`` (word, hash) that are in the index."""
        begins: dict[int, set[int]] = defaultdict(set)
        for at, print_ in hits:
            for notice, place in self.places[print_]:
                begins[notice].add(at - place)
        found = []
        for notice, places in begins.items():
            last = None
            for begin in sorted(places):
                if last is None or begin > last + BAND // 2:
                    last = begin
                    matched, a, b = align(self.hashes[notice], text, begin, BAND)
                    if matched >= least * len(self.hashes[notice]):
                        found.append(Match(self.names[notice], matched / len(self.hashes[notice]), matched, a, b))
        # Where notices overlap, the one that explains most words stands; of equal ones, the better covered.
        chosen: list[Match] = []
        for match in sorted(found, key=lambda m: (-m.matched, -m.coverage, m)):
            if all(match.last <= other.first or other.last <= match.first for other in chosen):
                chosen.append(match)
        return sorted(chosen, key=lambda m: m.first)


def align(notice: np.ndarray, text: np.ndarray, begin: int, band: int) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order in ``text``, and the words of ``text`` they span.

    Word ``i`` of the notice may stand ``band`` words before or after word ``begin + i`` of the text.
    Of alignments with as many matches, the one that starts nearest to ``begin`` wins.
    """

    def rank(state: tuple[int, int, int]) -> tuple[int, int, int]:
        return state[0], -abs(state[1] - begin), -state[2]

    width = 2 * band + 1
    # Best (matches, first matched word, last matched word) that ends at or before each place of the band.
    row: list[tuple[int, int, int]] = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(notice.tolist()):
        new = []
        left = (0, 0, 0)
        for k in range(width):
            at = begin + i + k - band
            best = max(row[k + 1], left, key=rank)  # leaves out this word of the notice, or of the text
            if 0 <= at < len(text) and int(text[at]) == word:
                matches, first, _ = row[k]
                best = max(best, (matches + 1, first if matches else at, at + 1), key=rank)
            new.append(best)
            left = best
        row = [*new, new[-1]]
    return max(row, key=rank)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, text: str = "text", result: str = "license_matches", least: float = 0.8
) -> DataFrame:
    """Add the column ``result``: the license notices found in each text, in its order.

    A match covers ``least`` of a notice at least.  It has the ``license``, the ``coverage``, the number
    of words ``matched``, their span in words (``first`` to ``last``) and in characters (``start`` to
    ``end``), counted from 0 with the end excluded.  Matches don't overlap.  Words are compared without
    case and punctuation.  Whole texts are read.  Null and empty texts have no match; every row comes
    back once; a column already named ``result`` is replaced.  ``notices`` go to every executor: they
    are standard texts, a few MB for all known licenses.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))

    def prepare() -> Callable[[Sequence[str | None]], list[tuple[list[tuple]]]]:
        return lambda texts: _scan_texts(shared.value, texts, least)

    return docs.withColumn(result, from_texts(F.col(text), MATCHES, prepare).getField("matches"))


def _scan_texts(index: NoticeIndex, texts: Sequence[str | None], least: float) -> list[tuple[list[tuple]]]:
    words = Words(texts, letters_and_digits())
    at, prints = fingerprints(words, WINDOW, RUN)
    known = np.isin(prints, index.prints)
    hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for place, print_ in zip(at[known].tolist(), prints[known].tolist(), strict=True):
        owner = int(np.searchsorted(words.first, place, side="right")) - 1
        hits[owner].append((place - int(words.first[owner]), print_))
    out: list[tuple[list[tuple]]] = [([],) for _ in texts]
    for i, own in hits.items():
        begin, end = words.first[i], words.first[i + 1]
        raw = (texts[i] or "").encode("utf-8", "surrogatepass")
        for match in index.scan(words.hashes[begin:end], own, least):
            a, b = words.start[begin + match.first] - words.offset[i], words.end[begin + match.last - 1] - words.offset[i]
            out[i][0].append((*match, len(raw[:a].decode("utf-8", "surrogatepass")), len(raw[:b].decode("utf-8", "surrogatepass"))))
    return out
