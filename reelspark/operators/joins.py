"""Join helpers that keep the broadcast decision behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor. Id sets and small dictionaries
# stay far below it; anything larger goes through a shuffle join, where adaptive execution
# splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def maybe_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when its row count is within ``max_rows``, else ``small`` unchanged.

    The count is one cheap job over an already-reduced table (ids, dictionaries, top-k lists).
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction (for example one row per hash
    bucket of a fixed-width feature space, or per category of a low-cardinality column)."""
    return F.broadcast(small)
