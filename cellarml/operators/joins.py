"""Join helpers for small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped whole to every executor.
BROADCAST_ROWS = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the table is returned unmarked and Spark plans a shuffle join
    (sort-merge, with adaptive skew handling) instead.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
