import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cellarml.llm.words import Words, after, between_spaces, chunks, letters_and_digits

TEXTS = st.lists(st.none() | st.text(alphabet="abAB01é .,\n\t", max_size=30), min_size=1, max_size=6)


@given(TEXTS)
def test_words_match_a_pattern(texts):
    words = Words(texts, letters_and_digits())
    expected = [re.findall("[0-9a-zé]+", (t or "").lower()) for t in texts]
    assert np.diff(words.first).tolist() == [len(e) for e in expected]
    said = [w for e in expected for w in e]
    for i, a in enumerate(said):
        for j, b in enumerate(said[:i]):
            assert (a == b) == (words.hashes[i] == words.hashes[j])


@given(TEXTS)
def test_words_between_spaces_keep_their_case(texts):
    words = Words(texts, between_spaces())
    assert len(words.hashes) == sum(len((t or "").encode().split()) for t in texts)


def test_equal_runs_have_equal_hashes_anywhere():
    words = Words(["a b c d", None, "x a b c", "a b"], letters_and_digits())
    at, hashes = words.runs(3)
    assert at.tolist() == [0, 1, 4, 5]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3


def test_sums_add_up():
    words = Words(["a b c d e"], letters_and_digits())
    part = lambda a, b: words.sums(np.array([a]), np.array([b]))
    assert part(0, 2) + after(part(2, 5), np.array([2])) == part(0, 5)


def test_long_words_are_cut():
    words = Words(["a" * 10 + " bc"], letters_and_digits(), longest=4)
    assert (words.end - words.start).tolist() == [4, 4, 2, 2]


def test_chunks_cover_all_texts_once():
    parts = list(chunks([5, 0, 50, 0, 1], limit=10))
    assert [i for a, b in parts for i in range(a, b)] == list(range(5)) and len(parts) > 1
    assert list(chunks([])) == []
