"""Keep the latest version of each key.

Feeds deliver several versions of a record and sometimes replay whole loads.
The current record is the version with the greatest ordering columns (the
load stamp, then the source's change time); remaining ties are identical
replays, so any one of them is right.

``row_number() == 1`` over a window partitioned by the key is planned by
Spark with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a key holding a third of all rows
costs one row per map task on the wire, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[str | Column],
) -> DataFrame:
    """One row per key: the greatest ``order_desc`` (NULLs lowest)."""
    order = [
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_desc
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
