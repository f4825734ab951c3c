"""Rule-based quality filtering with thresholds that adapt to each language and source.

Fixed cutoffs judge every source by one standard: they reject whole forums and let junk of clean
sources pass.  Here every measure's usual range is read from quantile sketches of its own language
and source.  The sketches are small and mergeable, so any number of documents is summarised in one
aggregation, and sources with few documents are judged by the merged sketch of their language.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts
from cellarml.operators.joins import checked_broadcast
from cellarml.sources.tables import saved

SYMBOLS = "#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

#: Each measure: what it divides by what, and how far from the median is never unusual.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.3),
    "chars_per_word": ("word_chars", "n_words", 3.0),
    "dup_lines_per_line": ("n_dup_lines", "n_lines", 0.4),
    "repeats_per_word": ("n_repeat_words", "n_words", 0.35),
}


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``; all 0 for a null text.

    Words stand between ASCII white space.  A repeated line has a word and equals an earlier line;
    a repeated word lies in a run of three words that the text has more than once.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(triples)) < len(triples):
        times, reached = Counter(triples), 0
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += i + 3 - max(i, reached)
                reached = i + 3
    return (
        len(words),
        len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r"),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def _counted(text: Column) -> Column:
    return from_texts(text, COUNTS, lambda: lambda texts: [count_text(t) for t in texts])


def _base_failed(counts: Column) -> Column:
    """Texts under 50 words, or with more than half of their words in repeated runs."""
    return (counts.n_words < 50) | (100 * counts.n_repeat_words > 50 * counts.n_words)


def usual_ranges(docs: DataFrame, text: str, groups: tuple[str, str], min_docs: int, width: float) -> DataFrame:
    """For every pair of ``groups`` (a language and a source, say), the highest usual value of each measure.

    The limit is the median plus ``width`` times the distance from the lowest tenth to the median, so
    that it stays put while less than half of a group is junk.  Groups under ``min_docs`` documents
    take the limits of all their language's sketches merged.
    """
    outer, inner = groups
    counts = F.col("_counts")
    values = {m: F.try_divide(counts[a], counts[b]).cast("double") for m, (a, b, _) in MEASURES.items()}
    measured = (
        docs.select(F.col(outer).alias("_outer"), F.col(inner).alias("_inner"), _counted(F.col(text)).alias("_counts"))
        .where(~_base_failed(counts))
        .select("_outer", "_inner", *(v.alias(m) for m, v in values.items()))
    )
    sketches = saved(measured.groupBy("_outer", "_inner").agg(F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))
    merged = sketches.groupBy(F.col("_outer").alias("_key")).agg(*(F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES))

    def limits(m: str, least: float) -> Column:
        sketch = F.when(F.col("_n") >= min_docs, F.col(m)).otherwise(F.col(f"_{m}"))
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5))
        return (middle + F.greatest(width * (middle - low), F.lit(least))).alias(m)

    return sketches.join(merged, F.col("_outer").eqNullSafe(F.col("_key"))).select(
        "_outer", "_inner", F.struct(*(limits(m, least) for m, (_, _, least) in MEASURES.items())).alias("_limits")
    )


def judge(
    docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"), result: str = "rules", min_docs: int = 100, width: float = 5.0
) -> DataFrame:
    """Add the column ``result`` to ``docs``: the counts of ``COUNTS``, ``base_failed``, ``failed`` and ``kept``.

    ``failed`` lists the measures that lie above the usual range of the row's language and source.
    A document is kept if it passes the fixed base rules and ``failed`` is empty.  Every row comes
    back once, repeated rows too.  Null and empty texts have no words and fail the base rules; a
    null language or source is a group of its own.  A column already named ``result`` is replaced.
    """
    ranges = checked_broadcast(saved(usual_ranges(docs, text, groups, min_docs, width)))
    counts, limits = F.col("_counts"), F.col("_limits")
    outer, inner = (F.col("_row")[g] for g in groups)
    failed = F.array_compact(F.array(*(
        F.when(F.try_divide(counts[a], counts[b]) > limits[m], F.lit(m)) for m, (a, b, _) in MEASURES.items()
    )))
    base = _base_failed(counts)
    verdict = counts.withField("base_failed", base).withField("failed", failed).withField("kept", ~base & (F.size(failed) == 0))
    # Packed into one column, the rows may have columns of any name.
    rows = docs.drop(result).select(F.struct("*").alias("_row"), _counted(docs[text]).alias("_counts"))
    return rows.join(ranges, outer.eqNullSafe(F.col("_outer")) & inner.eqNullSafe(F.col("_inner")), "left").select("_row.*", verdict.alias(result))
