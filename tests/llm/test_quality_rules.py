import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from cellarml.llm.quality_rules import count_text, judge


@given(st.text(alphabet="ab# \n\té\x0b", max_size=60))
def test_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    assert count_text(text) == (len(words), sum(map(len, words)), text.count("#"), again, len(repeated), len(lines))


def prose(i, mark=""):
    return " ".join(f"w{(i * 37 + j * j) % 1000}{mark}" for j in range(80))


def test_thresholds_follow_the_source(spark):
    rows = [(i, prose(i), "en", "news") for i in range(300)] + [(i, prose(i, "#"), "en", "code") for i in range(300, 600)]
    rows += [(600, prose(1, "##"), "en", "news"), (601, prose(2, "###"), "en", "code"), (602, prose(3, "##"), "en", "rare"), (603, prose(4), None, None)]
    rows += [(604, "too short", "en", "news"), (605, None, None, "news"), (606, "", "en", None), (607, "a b c " * 40, "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    lost = {r.doc_id: (r.rules.base_failed, r.rules.failed) for r in judge(docs).where("not rules.kept").collect()}
    assert lost.pop(607)[0]
    assert lost.keys() - {602} == {600, 601, 604, 605, 606}
    assert lost[600] == lost[601] == (False, ["symbols_per_word"]) and lost[604][0] and lost[605][0]


def test_columns_of_any_name_and_repeated_rows(spark):
    docs = spark.createDataFrame([("x", None, "s", 1, 2)] * 2, "text string, lang string, source string, _row int, rules int")
    judged = judge(docs)
    assert judged.columns == ["text", "lang", "source", "_row", "rules"] and judged.count() == 2
    assert judge(docs.limit(0)).count() == 0
