"""The texts here are made up: syllables of two invented languages, and junk."""

import random

from cellarml.llm.domain_mixing import fit_domains, mix_to_targets
from cellarml.llm.language_id import fit_pieces, identify_language
from cellarml.llm.quality_model import fit_compression_model, score_quality

SYLLABLES = {"en": ["the", "ing", "and", "tion", "with", "er"], "de": ["der", "ung", "und", "schaft", "mit", "ein"]}


def said(kind, seed, n=60):
    random.seed(seed)
    return " ".join("".join(random.choices(SYLLABLES[kind], k=random.randint(1, 3))) for _ in range(n))


def junk(seed):
    random.seed(seed)
    return " ".join(random.choice(["buy###", "win$$$", "now%%%", "free***"]) + str(random.randint(0, 99)) for _ in range(60))


def test_language_on_held_out_texts(spark):
    labelled = spark.createDataFrame([(said(k, i), k) for k in SYLLABLES for i in range(30)] + [("x", None), (None, "en")], "text string, lang string")
    model = fit_pieces(labelled)
    rows = [(k, said(k, i, n)) for k in SYLLABLES for i in range(1000, 1030) for n in (5, 50)] + [("und", t) for t in (None, "", "12 ?!")]
    docs = spark.createDataFrame([*rows, ("de", "UNDEINMIT" * 10_000)], "language string, text string")
    got = identify_language(docs, model, result="found").collect()
    assert all(r.found.lang == r.language and 0 <= r.found.score <= 1 for r in got)
    nothing = fit_pieces(labelled.limit(0))
    assert {r.language.lang for r in identify_language(docs.select("text"), nothing).collect()} == {"und"}


def test_word_scores_sum_over_all_segmentations():
    import numpy as np

    from cellarml.llm.language_id import SMOOTHING, UNKNOWN, PieceModel
    from cellarml.llm.words import Words, letters

    pieces = [b"\0", b"\0a", b"a", b"b", b"ab", b"ba"]
    counts = np.array([[3.0], [2], [5], [4], [1], [6]])
    chance = dict(zip(pieces, (counts + SMOOTHING)[:, 0] / (counts + SMOOTHING).sum()))

    def total(rest):
        if not rest:
            return 1.0
        return UNKNOWN * total(rest[1:]) + sum(p * total(rest[len(x) :]) for x, p in chance.items() if rest.startswith(x))

    words = Words(["abba c ab", "a"], letters())
    got = PieceModel(["x"], pieces, counts).word_scores(words.data, words.start, words.end)[:, 0]
    assert np.allclose(got, np.log([total(b"\0" + w) for w in (b"abba", b"c", b"ab", b"a")]))


def test_quality_on_held_out_texts(spark):
    rows = [(said("en", i), 1) for i in range(150)] + [(junk(i), 0) for i in range(60)]
    model = fit_compression_model(spark.createDataFrame(rows, "text string, quality int"))
    docs = spark.createDataFrame([(said("en", i), 1) for i in range(500, 530)] + [(junk(i), 0) for i in range(500, 530)] + [("", None), (None, None)], "text string, good int")
    scores = [(r.good, r.quality_score) for r in score_quality(docs, model).collect()]
    assert all(0 <= s <= 1 for _, s in scores) and scores[-1][1] == scores[-2][1]
    assert sum((s >= 0.3) == good for good, s in scores[:-2]) >= 57


def test_quality_without_examples_of_one_kind(spark):
    docs = spark.createDataFrame([("some text", 1)], "text string, quality int")
    for labelled in (docs, docs.limit(0)):
        (row,) = score_quality(docs, fit_compression_model(labelled)).collect()
        assert 0 < row.quality_score < 1


def test_mixing_meets_targets(spark):
    rows = [(said("en", i), "en") for i in range(60)] + [(said("de", i), "de") for i in range(20)] + [(said("en", i, 20) + " scum", "rude") for i in range(30)]
    docs = spark.createDataFrame([*rows, (None, None)], "text string, _chances string")
    model = fit_domains(docs, domain="_chances")
    mixed = mix_to_targets(docs, model, {"en": 2, "de": 2, "rude": 0, "fr": 5})
    assert mixed.columns == ["text", "_chances", "mixing"]
    got = [(r.text, r._chances, r.mixing) for r in mixed.collect()]
    assert len(got) == 111 and all(m.rate >= 0 for _, _, m in got)
    total = sum(m.tokens for _, _, m in got)
    share = {d: sum(m.tokens * m.rate * m.domains[d] for _, _, m in got) / total for d in model.domains}
    assert abs(share["en"] - 0.5) < 1e-3 and abs(share["de"] - 0.5) < 1e-3 and share["rude"] < 1e-3


def test_mixing_without_labels(spark):
    docs = spark.createDataFrame([("a", "x"), ("b", None)], "text string, domain string")
    assert [r.mixing.rate for r in mix_to_targets(docs, fit_domains(docs.limit(0)), {"x": 1}).collect()] == [1.0, 1.0]
    assert [r.mixing.rate for r in mix_to_targets(docs, fit_domains(docs), {"x": 1}).collect()] == [1.0, 1.0]
    assert mix_to_targets(docs.limit(0), fit_domains(docs), {"x": 1}).count() == 0
