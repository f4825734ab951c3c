"""Vectors of whole numbers, whose dot products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are smaller than this, so that squared distances in up to 8,000 dimensions fit in 64 bits.
LIMIT = 2**24


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as an ``array<int>``.

    Null unless the vector has ``size`` components, all of them there and finite.  A result of ``LIMIT`` or more is an error.
    """
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    checked = F.transform(scaled, lambda x: F.when(F.abs(x) < LIMIT, x).otherwise(F.raise_error(F.lit("a vector component is too large"))).cast("int"))
    return F.when(usable, checked)


def matrix(vectors: pa.ListArray, dtype: type = np.int64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def rows(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(ends, values.reshape(-1))
