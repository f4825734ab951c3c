"""The conversations here are made up for the tests."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cellarml.llm.chat_format import MarkedTemplate, format_conversations, format_report, render_samples

TEMPLATE = MarkedTemplate()
CONTROL = st.lists(st.sampled_from([*TEMPLATE.control, "<", "[", "\\", "|im_end|>", "a", "\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(CONTROL, CONTROL), max_size=5))
def test_turns_are_read_back(turns):
    formatted = TEMPLATE(turns)
    assert TEMPLATE.turns(formatted) == turns
    assert formatted.count(TEMPLATE.start) == formatted.count(TEMPLATE.end) == len(turns)
    assert "[INST]" not in formatted and "</s>" not in formatted


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), CONTROL), max_size=5))
def test_learned_spans_hold_the_assistant_texts(turns):
    (sample,) = render_samples(turns, TEMPLATE)
    learned = [TEMPLATE.unescape(sample["text"][s["start"] : s["end"]]) for s in sample["loss"]]
    assert learned == [text for role, text in turns if role == "assistant"]
    assert "".join(sample["text"][s["start"] : s["end"]] for s in sample["turns"]) == sample["text"]


def test_template_that_rewrites_history():
    def forgetful(turns):  # shows the thoughts in brackets of the last turn only
        return "".join(f"{r}:{t if i == len(turns) - 1 else t.split(')')[-1]}\n" for i, (r, t) in enumerate(turns))

    turns = [("user", "q"), ("assistant", "(hm)a"), ("user", "r"), ("assistant", "(so)b")]
    samples = render_samples(turns, forgetful)
    assert [s["text"] for s in samples] == ["user:q\nassistant:(hm)a\n", "user:q\nassistant:a\nuser:r\nassistant:(so)b\n"]
    assert [s["text"][x["start"] : x["end"]] for s in samples for x in s["loss"]] == ["(hm)a", "(so)b"]


def test_report(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (None, None, "assistant", "x"), (None, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].n_turns == 2 and got[1].turns_sha256 == digest("user\na\nassistant\nb\n") and got[1].loss_sha256 == digest("b")
    assert got[2].turns_sha256 == digest("\n\n") and got[2].loss_chars == 0
    assert got[None].n_turns == 2 and got[None].loss_sha256 == digest("xx")
    assert format_report(turns.limit(0)).count() == 0


def test_long_conversations_are_formatted_in_parts(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(25)], "conv_id long, turn long, role string, text string")
    parts = format_conversations(turns, TEMPLATE, turns_at_once=10).orderBy("part").collect()
    assert [len(p.samples[0].turns) for p in parts] == [10, 10, 5]


def test_turns_without_numbers_are_formatted_in_parts(spark):
    rows = [(None, None, "assistant", f"{i:03}") for i in range(125)] + [(1, 7, "assistant", "x")] * 15
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = format_conversations(turns, TEMPLATE, turns_at_once=50).orderBy("conv_id", "part").collect()
    assert [(p.conv_id, p.part, len(p.samples[0].turns)) for p in parts] == [(None, 0, 50), (None, 1, 50), (None, 2, 25), (1, 0, 15)]
    got = {r.conv_id: r for r in format_report(turns).collect()}
    assert got[None].n_turns == 125 and got[None].loss_sha256 == hashlib.sha256("".join(f"{i:03}" for i in range(125)).encode()).hexdigest()
    assert got[1].n_turns == 15 and got[1].loss_chars == 15
