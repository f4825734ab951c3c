"""Language identification by word pieces, summed over all ways to cut a text into pieces.

Each language has a probability for every piece of a fixed public vocabulary.  The probability of a
word is the sum over all its segmentations into pieces of the product of their probabilities, which
a forward pass over the word adds up.  A tokenizer's single segmentation is one term of that sum, so
the score doesn't hang on how one tokenizer happens to cut words of a language it was not made for.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts
from cellarml.llm.words import Words, letters

#: Longest pieces that are used, and longest runs of letters scored as one word, in bytes.
PIECE_BYTES, WORD_BYTES = 12, 48
#: Count added to every piece of every language.
SMOOTHING = 0.1
#: Probability of a byte that no piece covers.
UNKNOWN = 1e-6
#: Words whose scores a task keeps for later texts.
KEPT_WORDS = 400_000

_LETTER = regex.compile(r"\p{L}")
_STEP = 0x100000001B3
#: Each byte's share of a probability is raised by this factor, and lowered again at the end, so that long words don't underflow.
_LIFT = 20.0


def _hashed(piece: bytes) -> int:
    """Hash of a piece; byte 0 stands for the start of a word."""
    value = 0
    for byte in piece:
        value = (value * _STEP + byte + 1) % 2**64
    return value


class PieceModel:
    """Probabilities of word pieces for each language."""

    def __init__(self, languages: list[str], pieces: list[bytes], counts: np.ndarray) -> None:
        self.languages = languages
        hashes = np.array([_hashed(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        smooth = counts + SMOOTHING
        self.hashes = hashes[order]
        self.chance = (smooth / smooth.sum(axis=0))[order] * _LIFT ** np.array([len(pieces[i]) for i in order])[:, None]
        self.longest = max(map(len, pieces), default=1)
        self.maybe = np.zeros(2**22, bool)
        self.maybe[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log probability of each word ``data[start:end]`` in each language."""
        order = np.argsort(start - end, kind="stable")  # the longest first: those that go on are always the first rows
        size = (end - start)[order] + 1
        n, steps = len(order), int(size[0]) if len(order) else 0
        forward = np.zeros((steps + 1, n, len(self.languages)))
        forward[0] = 1
        prefix = np.zeros((steps + 1, n), np.uint64)
        power = [np.uint64(pow(_STEP, i, 2**64)) for i in range(self.longest + 1)]
        out = np.zeros((n, len(self.languages)))
        for at in range(1, steps + 1):
            live = int(np.searchsorted(-size, -at, side="right"))
            byte = data[start[order[:live]] + at - 2].astype(np.uint64) if at > 1 else np.zeros(live, np.uint64)
            prefix[at, :live] = prefix[at - 1, :live] * np.uint64(_STEP) + byte + np.uint64(1)
            total = forward[at - 1, :live] * (UNKNOWN * _LIFT)
            for length in range(1, min(at, self.longest) + 1):
                own = prefix[at, :live] - prefix[at - length, :live] * power[length]
                rows = np.flatnonzero(self.maybe[self._slot(own)])
                if len(rows):
                    piece = np.minimum(np.searchsorted(self.hashes, own[rows]), len(self.hashes) - 1)
                    real = self.hashes[piece] == own[rows]
                    rows, piece = rows[real], piece[real]
                    total[rows] += forward[at - length, rows] * self.chance[piece]
            forward[at, :live] = total
            done = int(np.searchsorted(-size, -at))
            out[order[done:live]] = np.log(total[done:]) - at * np.log(_LIFT)
        return out


def _letter_words(texts: Sequence[str | None]) -> Words:
    return Words([None if t is None else t.lower() for t in texts], letters(), WORD_BYTES)


class _Scorer:
    """Scores texts and remembers the scores of words."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.known = np.zeros(0, np.uint64)
        self.scores = np.zeros((0, len(model.languages)))

    def __call__(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        words = _letter_words(texts)
        hashes, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if len(self.known) + new.sum() > KEPT_WORDS:
            self.known, self.scores = self.known[:0], self.scores[:0]
            at, new = np.zeros_like(at), np.ones_like(new)
        made = self.model.word_scores(words.data, words.start[sample[new]], words.end[sample[new]])
        self.known = np.insert(self.known, at[new], hashes[new])
        self.scores = np.insert(self.scores, at[new], made, axis=0)
        scores = self.scores[np.searchsorted(self.known, hashes)][which]
        totals = np.zeros((len(words.hashes) + 1, scores.shape[1]))
        np.cumsum(scores, axis=0, out=totals[1:])
        totals = totals[words.first[1:]] - totals[words.first[:-1]]
        out = []
        for text, total in zip(texts, totals, strict=True):
            if not text or not len(total) or not _LETTER.search(text):
                out.append(("und", 0.0))
            else:
                best = int(np.argmax(total))
                out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def fit_pieces(labelled: DataFrame, vocabulary: str | None = None, text: str = "text", lang: str = "lang") -> PieceModel:
    """Piece probabilities of every language in ``labelled``, a sample small enough for one machine.

    ``vocabulary`` is a sentencepiece model file, by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names.  Only this process reads it.
    """
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows: Iterator = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text).toLocalIterator()
    counts: dict[str, np.ndarray] = {}
    for language, sample in rows:
        own = counts.setdefault(language, np.zeros(tokenizer.vocab_size()))
        words = regex.findall(r"\p{L}+", sample.lower())
        own += np.bincount(np.array(tokenizer.encode(" ".join(words)), int), minlength=len(own))
    usable = {}
    for i in range(tokenizer.vocab_size()):
        piece = tokenizer.id_to_piece(i)
        raw = piece.replace("▁", "\0", 1).encode() if piece.startswith("▁") else piece.encode()
        if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i)) and len(raw) <= PIECE_BYTES and "▁" not in piece[1:]:
            usable[i] = raw
    languages = sorted(counts)
    table = np.zeros((tokenizer.vocab_size(), len(languages)))
    for column, language in zip(table.T, languages, strict=True):
        column[:] = counts[language]
    return PieceModel(languages, list(usable.values()), table[list(usable)])


def identify_language(docs: DataFrame, model: PieceModel, text: str = "text", result: str = "language") -> DataFrame:
    """Add the column ``result`` to ``docs``: ``lang``, and ``score``, its posterior probability.

    Only the text is used, the whole of it.  A text that is null or has no letter, and any text when
    the model knows no language, is ``und`` with score 0.  Letter runs over ``WORD_BYTES`` bytes are
    scored in parts.  Equal scores go to the language that comes first by name.  Every row comes back
    once; a column already named ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[Sequence[str | None]], list[tuple[str, float]]]:
        return _Scorer(shared.value)

    return docs.withColumn(result, from_texts(F.col(text), "lang string, score double", prepare))
