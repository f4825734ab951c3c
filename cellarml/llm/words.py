"""Splitting texts into words and hashing words and word runs, many texts at a time.

Texts are joined into one byte buffer, so that numpy handles all words of a chunk at once.  A word
is a run of bytes that a 256-entry table maps to something other than 0; the table also folds bytes
(such as upper to lower case) before they are hashed.  Hashes are 64 bits wide and depend only on
the folded word, never on its position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np

#: Bytes of text that are hashed at once; it bounds the working memory of a task.  A longer text is taken alone.
CHUNK_BYTES = 500_000

_STEP = 0x9E3779B97F4A7C15
_RUN_STEP = 0xD6E8FEB86659FD93


def letters_and_digits() -> np.ndarray:
    """Words of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80 or char.isalnum():
            table[byte] = ord(char.lower()) if byte < 0x80 else byte
    return table


def letters() -> np.ndarray:
    """Words of ASCII letters and all non-ASCII characters; A-Z count as a-z."""
    table = letters_and_digits()
    table[ord("0") : ord("9") + 1] = 0
    return table


def between_spaces() -> np.ndarray:
    """Words between ASCII white space, as they are written."""
    table = np.arange(256, dtype=np.uint8)
    table[list(b"\0 \t\n\r\x0b\x0c")] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
_BYTE_VALUES[0] = 0
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64; those for a usual chunk are kept."""
    if base in _powers and len(_powers[base][0]) >= n:
        return _powers[base]
    size = max(n, CHUNK_BYTES + 1)
    made = []
    for factor in (base, pow(base, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if size == CHUNK_BYTES + 1:
        _powers[base] = made[0], made[1]
    return made[0], made[1]


class Words:
    """The words of several texts.

    ``hashes``, ``start`` and ``end`` have one entry per word (byte positions in ``data``, the folded
    texts); words ``first[i]`` to ``first[i + 1]`` belong to text ``i``, which begins at byte ``offset[i]``.
    A null text has no words.
    With ``longest``, longer words are taken as several words of so many bytes.
    """

    def __init__(self, texts: Sequence[str | None], table: np.ndarray, longest: int | None = None) -> None:
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer((b"\n".join(raw) + b"\n").translate(table.tobytes()), np.uint8)
        inside = np.zeros(len(self.data) + 1, bool)
        np.not_equal(self.data, 0, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        if longest is not None and len(edges) and (parts := -(-(self.end - self.start) // longest)).max() > 1:
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            self.start = np.repeat(self.start, parts) + part * longest
            self.end = np.minimum(np.repeat(self.end, parts), self.start + longest)
        power, inverse = _powers_up_to(len(self.data), _STEP)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = sums[1:]
        np.take(_BYTE_VALUES, self.data, out=values, mode="clip")
        values *= power[: len(values)]
        np.cumsum(values, out=values)
        self.hashes = mix((sums[self.end] - sums[self.start]) * inverse[self.start])
        bounds = np.zeros(len(raw) + 1, np.int64)
        np.cumsum([len(r) + 1 for r in raw], out=bounds[1:])
        self.offset = bounds[:-1]
        self.first = np.searchsorted(self.start, bounds)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first word and hash of every run of ``n`` words that lies in one text."""
        at = np.flatnonzero(self.left() >= n)
        return at, self.run_hashes(at, n)

    def run_hashes(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the runs of ``n`` words that start at the words ``at``."""
        return mix(self.sums(at, at + n) + np.uint64(n))

    @cached_property
    def _totals(self) -> np.ndarray:
        totals = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers_up_to(len(self.hashes), _RUN_STEP)[0][: len(self.hashes)], out=totals[1:])
        return totals

    def sums(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Values of the runs ``begin`` to ``end`` (excluded) that add up: see ``after``."""
        return (self._totals[end] - self._totals[begin]) * _powers_up_to(len(self.hashes) + 1, _RUN_STEP)[1][begin]


def after(sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What runs with ``sums`` add to the sum of a text if they follow ``words`` words there."""
    return sums * _powers_up_to(int(words.max(initial=0)) + 1, _RUN_STEP)[0][words]


def chunks(sizes: Iterable[int], limit: int = CHUNK_BYTES // 2) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that have about ``limit`` bytes together, or one text each."""
    begin = end = total = 0
    for size in sizes:
        if end > begin and total + size > limit:
            yield begin, end
            begin, total = end, 0
        end += 1
        total += size + 1
    if end > begin:
        yield begin, end
