"""Formatting conversations for training, with the exact place of every turn.

A chat template is treated as a black box that renders a list of turns as text.  Rendering the turns
one more at a time and comparing each output with the one before shows where the new turn stands.  If
an output doesn't begin with the one before, the template has rewritten history (some drop earlier
reasoning, say); the earlier text then ends a training sample of its own, so that every turn is
learned in the form in which the model will have seen it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]  # role and text
SPANS = "array<struct<start: int, end: int>>"
SAMPLES = f"array<struct<text: string, turns: {SPANS}, loss: {SPANS}>>"
#: A character that stands in for a turn's text to find where the template puts it.
MARK = "\ue000"
#: Turns that the report formats at once.  Its template writes every turn by itself, so few turns only save time.
REPORT_TURNS = 50


class MarkedTemplate:
    """Marks turns with control strings and keeps texts from imitating them.

    A control string inside a role or text gets a backslash after its first character (one more, if
    it has some there), which ``unescape`` takes away again.
    """

    start, middle, end = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
    #: All strings that common tokenizers read as control tokens; none has a first character inside another.
    control = (start, middle, end, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __init__(self) -> None:
        bodies = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in self.control)
        self._plain, self._escaped = re.compile(f"({bodies})"), re.compile(f"({bodies})\\\\")
        marks = map(re.escape, (self.start, self.middle, self.end))
        self._turn = re.compile("{}(.*?){}(.*?){}\n".format(*marks), re.DOTALL)

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(f"{self.start}{self.escape(role)}{self.middle}{self.escape(text)}{self.end}\n" for role, text in turns)

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def turns(self, formatted: str) -> list[Turn]:
        """The turns that a formatted text was made from."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self._turn.findall(formatted)]


def render_samples(turns: Sequence[Turn], render: Callable[[Sequence[Turn]], str], learned: str = "assistant") -> list[dict]:
    """Training samples of one conversation: texts, the span of each new turn, and the spans to learn.

    There is one sample unless the template rewrites history.  The texts of turns with the role
    ``learned`` are to be learned, each once.
    """
    samples: list[dict] = []
    before = render([])
    current = {"text": before, "turns": [], "loss": []}
    for i, (role, text) in enumerate(turns):
        after = render(turns[: i + 1])
        if not after.startswith(before):
            if current["loss"]:
                samples.append(current)
            current = {"text": after, "turns": [], "loss": []}
            same = next((k for k, (a, b) in enumerate(zip(before, after, strict=False)) if a != b), min(len(before), len(after)))
        else:
            same = len(before)
        current["text"] = after
        current["turns"].append({"start": same, "end": len(after)})
        if role == learned:
            marked = render([*turns[:i], (role, MARK)])
            at = marked.rfind(MARK)
            if at >= 0:
                current["loss"].append({"start": at, "end": len(after) - (len(marked) - at - 1)})
        before = after
    return [*samples, current]


def format_conversations(
    turns: DataFrame, render: Callable[[Sequence[Turn]], str], conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
    turns_at_once: int = 1000,
) -> DataFrame:
    """One row for each conversation, or each ``turns_at_once`` turns of a longer one.

    Columns: ``conversation``, ``part`` (0 for the first turns) and ``samples``, the formatted texts with
    the spans of their turns and of the text to learn, in characters from 0.  Rows count by ``order``, a
    missing one first; rows equal in it count by role and text, and repeated rows are turns of their
    own.  A null role or text is empty.  A conversation id may be null.  Other columns are left out.
    The parts of a conversation follow each other in one partition; only one part is held at a time.
    """
    rows = turns.select(
        F.col(conversation).alias("id"), F.col(order).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    made = StructType([rows.schema["id"], *StructType.fromDDL(f"part long, samples {SAMPLES}")])

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, out, size = to_arrow_schema(made), [], 0
        for key, part, said in _parts(batches, turns_at_once):
            out.append({"id": key, "part": part, "samples": render_samples(said, render)})
            size += len(said)
            if size >= turns_at_once:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(format_all, made).withColumnRenamed("id", conversation)


def _parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[object, int, list[Turn]]]:
    """Id, number and turns of each part, of ordered rows."""
    key, part, said = None, 0, []
    for batch in batches:
        for row in batch.to_pylist():
            if said and (row["id"] != key or len(said) == most):
                yield key, part, said
                part, said = part + 1 if row["id"] == key else 0, []
            key = row["id"]
            said.append((row["role"], row["text"]))
    if said:
        yield key, part, said


def format_report(turns: DataFrame, template: MarkedTemplate | None = None) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted texts alone.

    They show that formatting loses nothing: the turns' digest covers role and text of every turn, the
    other one the text to learn, both without the template's marks and escapes.
    """
    template = template or MarkedTemplate()
    parts = format_conversations(turns, template, turns_at_once=REPORT_TURNS)
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    made = StructType([parts.schema["conv_id"], *StructType.fromDDL(fields)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, digest = to_arrow_schema(made), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if digest:
                        out.append(digest.row())
                    digest = _Digest(row["conv_id"])
                digest.add(row["samples"], template)
            yield pa.RecordBatch.from_pylist(out, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row()], schema)

    return parts.mapInArrow(read, made)


class _Digest:
    """Running counts and hashes of one conversation."""

    def __init__(self, conversation: object) -> None:
        self.conversation, self.turns, self.learned, self.formatted = conversation, 0, 0, 0
        self.said_hash, self.learned_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, samples: Sequence[dict], template: MarkedTemplate) -> None:
        for sample in samples:
            text = sample["text"]
            self.formatted += len(text)
            for role, said in template.turns(text):
                self.turns += 1
                self.said_hash.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
            for span in sample["loss"]:
                learned = template.unescape(text[span["start"] : span["end"]])
                self.learned += len(learned)
                self.learned_hash.update(learned.encode("utf-8", "surrogatepass"))

    def row(self) -> dict:
        return {
            "conv_id": self.conversation, "n_turns": self.turns, "turns_sha256": self.said_hash.hexdigest(), "loss_chars": self.learned,
            "loss_sha256": self.learned_hash.hexdigest(), "formatted_chars": self.formatted,
        }
