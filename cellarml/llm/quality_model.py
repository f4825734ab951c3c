"""Quality scores from how well texts compress with good and with bad examples at hand.

A zstandard dictionary holds the strings that a set of texts has in common.  One is built from good
and one from bad examples; a text takes fewer bytes with the dictionary of its own kind.  A logistic
curve, fitted on examples that neither dictionary has seen, turns the normalised size difference into
a probability.  It also sees the compression ratio, as endless repetition compresses well with either.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts

DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries built from bad (0) and good (1) examples, and the weights of the measures."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def measures(self) -> Callable[[Sequence[str | None]], np.ndarray]:
        bad, good = (_compressor(d) for d in self.dictionaries)

        def measure(texts: Sequence[str | None]) -> np.ndarray:
            out = np.ones((len(texts), 4))
            for row, text in zip(out, texts, strict=True):
                raw = (text or "").encode("utf-8", "surrogatepass")
                with_bad, with_good = len(bad.compress(raw)), len(good.compress(raw))
                row[1] = (with_good - with_bad) / max(with_good, with_bad)
                row[2] = min(with_good, with_bad) / (len(raw) + 20)
                row[3] = 1 / np.sqrt(len(raw) + 20)
            return out

        return measure

    def scorer(self) -> Callable[[Sequence[str | None]], list[tuple[float]]]:
        measure = self.measures()
        return lambda texts: [(float(s),) for s in _logistic(measure(texts) @ self.weights)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=ready, write_checksum=False, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: all of them serve as the dictionary
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, with a slight pull towards 0 for all but the constant."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x, pull, weights = x / scale, np.diag([1e-6, *[1e-2] * (x.shape[1] - 1)]), np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ weights)
        weights = weights + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
    return weights / scale


def fit_compression_model(labelled: DataFrame, text: str = "text", label: str = "quality") -> CompressionModel:
    """Fit on ``labelled``, a sample small enough for one machine, with labels 0 (bad) and 1 (good).

    Half of the texts, by their checksum, build the dictionaries, the rest fit the curve.  Where one
    kind is missing there, every text gets the share of good examples as its score.
    """
    rows = [((t or "").encode("utf-8", "surrogatepass"), int(y)) for t, y in labelled.where(F.col(label).isin(0, 1)).select(text, label).toLocalIterator()]
    first = [zlib.crc32(t) % 2 == 0 for t, _ in rows]
    groups = [sorted(t for (t, y), f in zip(rows, first, strict=True) if f and y == kind and t) for kind in (0, 1)]
    rest = [(t.decode("utf-8", "surrogatepass"), y) for (t, y), f in zip(rows, first, strict=True) if not f]
    y = np.array([y for _, y in rest], float)
    if not all(groups) or not 0 < y.sum() < len(y):
        share = (sum(y for _, y in rows) + 1) / (len(rows) + 2)
        return CompressionModel((b"", b""), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    model = CompressionModel((_dictionary(groups[0]), _dictionary(groups[1])), np.zeros(4))
    return CompressionModel(model.dictionaries, _fit_logistic(model.measures()([t for t, _ in rest]), y))


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", result: str = "quality_score") -> DataFrame:
    """Add the double column ``result``, 0 to 1: how likely the text is a good one.

    Whole texts are scored, and nothing but the text.  A null text counts as empty; empty texts get
    the score that the curve gives to no text.  Every row comes back once; a column already named
    ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(result, from_texts(F.col(text), "score double", lambda: shared.value.scorer()).getField("score"))
