"""Label dictionaries: grades ranked by frequency become class indices, and back.

A dictionary is fitted once (on training rows) and then applied unchanged, so a model and
its scores always agree on what an index means.  Values are the grade as the text of a
double (``6.0``, ``10.0``), ranked by descending row count and then by that text ascending.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import grade_text, literal_map
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.tables import saved

# A label dictionary is collected to the driver to be applied as a literal map; this bounds it.
MAX_LABELS = 10000


def label_frame(rows: DataFrame, target: str) -> DataFrame:
    """The dictionary as a table ``(value, label, n)``; null grades are ignored.

    The ranking window runs over the already aggregated distinct grades only.
    """
    counts = (
        rows.where(F.col(target).isNotNull())
        .select(grade_text(target).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "value",
        (F.row_number().over(rank) - 1).cast("double").alias("label"),
        F.col("n").cast("bigint").alias("n"),
    )


@dataclass(frozen=True)
class LabelDictionary:
    """Fitted dictionary: ``values[i]`` is the grade text of class index ``i``."""

    values: tuple[str, ...]
    counts: tuple[int, ...] = ()

    @classmethod
    def fit(cls, rows: DataFrame, target: str, max_labels: int = MAX_LABELS) -> "LabelDictionary":
        """Fit on ``rows`` and bring the (bounded) dictionary to the driver."""
        frame = label_frame(rows, target)
        got = frame.orderBy("label").limit(max_labels + 1).collect()
        if len(got) > max_labels:
            raise ValueError(f"more than {max_labels} distinct values in {target!r}; not a class label")
        return cls(tuple(r["value"] for r in got), tuple(int(r["n"]) for r in got))

    def __len__(self) -> int:
        return len(self.values)

    def index_of(self, value: Column) -> Column:
        """Class index (double) of a grade text; null for a null or unseen grade.

        When a grade appears at two indices the lowest wins.
        """
        mapping = literal_map(
            {v: float(i) for i, v in reversed(list(enumerate(self.values))) if v is not None}, "string", "double"
        )
        return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.try_element_at(mapping, value))

    def label_of(self, target: Column | str) -> Column:
        """Class index of a numeric grade column."""
        c = F.col(target) if isinstance(target, str) else target
        return self.index_of(grade_text(c))

    def decode(self, index: Column | str) -> Column:
        """Grade text of a class index; null when the index has no entry (never fails)."""
        c = F.col(index) if isinstance(index, str) else index
        mapping = literal_map(
            {float(i): v for i, v in enumerate(self.values) if v is not None}, "double", "string"
        )
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.try_element_at(mapping, c.cast("double")))


def with_labels(rows: DataFrame, dictionary: DataFrame, target: str) -> DataFrame:
    """Append ``label``, the class index of ``target`` in the table ``dictionary`` (see :func:`label_frame`).

    The dictionary is joined, so it may have any size.  A null or unseen grade has a null label.
    """
    entries = checked_broadcast(saved(dictionary.select(F.col("value").alias("_value"), "label")))
    return rows.join(entries, grade_text(target) == F.col("_value"), "left").drop("_value")


def rank_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two dictionaries ``(value, label, n)`` grade by grade.

    ``shifted`` is true when a grade has a different index on the two sides, false when the
    same, and null when it is missing from one side.
    """
    b = before.select("value", F.col("label").alias("train_label"), F.col("n").alias("train_n"))
    a = after.select("value", F.col("label").alias("test_label"), F.col("n").alias("test_n"))
    joined = b.join(a, "value", "full_outer")
    shifted = F.when(
        F.col("train_label").isNotNull() & F.col("test_label").isNotNull(),
        F.col("train_label") != F.col("test_label"),
    )
    return joined.select("value", "train_label", "train_n", "test_label", "test_n", shifted.alias("shifted"))
