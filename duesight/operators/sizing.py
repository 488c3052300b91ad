"""Broadcast a join side only after its size has been checked.

A broadcast copies a table into every executor. It is only safe for a table
whose size does not grow with the data (agents, branches, a short key list),
and only after checking. ``bounded_broadcast`` counts at most ``max_rows + 1``
rows; within the bound the side is broadcast, beyond it the plain DataFrame
is returned and Spark plans a shuffle join (which adaptive execution may
still turn into a broadcast from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
