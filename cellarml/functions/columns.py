"""Column expressions used across jobs.

Everything here builds Catalyst expressions, so the work runs inside whole-stage code
generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of buckets of the keyed split; part boundaries are whole buckets.
SPLIT_BUCKETS = 10000


def present(col: Column | str) -> Column:
    """True when a double value is neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def all_present(cols: Sequence[str]) -> Column:
    """True when every listed double column is neither null nor NaN."""
    cond = None
    for name in cols:
        term = present(name)
        cond = term if cond is None else cond & term
    return cond


def grade_text(col: Column | str) -> Column:
    """A grade as the text of a double, such as ``6.0``, ``10.0`` or ``NaN``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("string")


def feature_array(cols: Sequence[str]) -> Column:
    """Pack measurement columns into one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def split_bucket(key: Column | str, seed: int) -> Column:
    """Repeatable bucket in ``[0, 10000)`` of a key, independent of partitioning and row order.

    The bucket is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer, modulo 10000.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS).cast("int")


def part_bounds(weights: Sequence[float]) -> list[int]:
    """Upper bucket bound of each part for normalised weights, as consecutive bucket ranges."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"split weights must be non-negative with a positive sum: {weights}")
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w
        bounds.append(int(round(acc / total * SPLIT_BUCKETS)))
    bounds[-1] = SPLIT_BUCKETS
    return bounds


def split_name(bucket: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Name of the part whose bucket range holds ``bucket``."""
    if len(weights) != len(names):
        raise ValueError("one part name is needed per weight")
    bounds = part_bounds(weights)
    expr = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        expr = F.when(bucket < bound, F.lit(name)) if expr is None else expr.when(bucket < bound, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def argmax_index(margins: Column) -> Column:
    """Index of the largest element of an array of margins, the lowest index on ties, as a double."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("double")


def literal_map(pairs: dict, key_type: str, value_type: str) -> Column:
    """A map literal built from a small, already bounded driver-side dictionary."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    items = []
    for k, v in pairs.items():
        items.append(F.lit(k).cast(key_type))
        items.append(F.lit(v).cast(value_type))
    return F.create_map(*items)
