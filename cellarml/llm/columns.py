"""Adding a column that is computed from another in Python, a batch of values at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellarml.llm.words import chunks


def from_values(column: Column, fields: str, prepare: Callable[[], Callable[[Sequence[Any]], list[Any]]]) -> Column:
    """A struct column with ``fields`` (such as ``"a long, b string"``) computed from ``column``.

    ``prepare`` runs once in each task and returns the function from a list of values to a list of
    tuples or dictionaries.  Only ``column`` is sent to Python.
    """
    return _computed(column, fields, prepare, lambda batch: [(0, len(batch))])


def from_texts(text: Column, fields: str, prepare: Callable[[], Callable[[Sequence[str | None]], list[Any]]]) -> Column:
    """The same for a text column; the function gets whole texts in lists of bounded total size."""
    return _computed(text.cast("string"), fields, prepare, lambda batch: chunks(pc.fill_null(pc.binary_length(batch), 0).to_pylist()))


def _computed(column: Column, fields: str, prepare: Callable, parts: Callable[[pa.Array], Iterable[tuple[int, int]]]) -> Column:
    made = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute, arrow = prepare(), to_arrow_type(made)
        for batch in batches:
            for begin, end in parts(batch):
                yield pa.array(compute(batch[begin:end].to_pylist()), arrow)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not deterministic for the planner only: a filter on the result then doesn't compute it twice.
    return F.arrow_udf(run, made).asNondeterministic()(column)
