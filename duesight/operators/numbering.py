"""Number the rows of each group in order, without letting one hot group stall a task.

A plain ``row_number()`` window sends every row of a group to one task and
sorts it there. When one group holds a large share of the data (calls without
a loan id, a dialer queue's calls) that task does a large share of the job.

``sequence_within`` counts group sizes first (a partial aggregation, so the
shuffle carries one row per group and map task). Ordinary groups take the
plain window. Rows of hot groups are split further by a coarse bucket of the
ordering (for example the hour of the call): each (group, bucket) slice is
numbered on its own and shifted by the number of the group's rows in earlier
buckets, which a tiny window over per-bucket counts supplies. The result is
exactly the plain row number. Without a hot group the plain window is the whole
plan, so the rows are computed and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.operators.sizing import bounded_broadcast

DEFAULT_HOT_ROWS = 2_000_000


def sequence_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    bucket: Column,
    out: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    counted: DataFrame | None = None,
    ranged: bool = False,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` value in ``order``.

    ``bucket`` must be a non-decreasing function of ``order`` (rows of a lower
    bucket always sort first) and never NULL. NULL group values form one group.
    ``counted`` may give rows that are cheaper to count than ``df`` and hold at
    least as many of every group; they only decide which groups are hot. With
    ``ranged`` each task's rows cover their own range of ``group`` (and of ``order``
    within hot groups), as a clustered write needs them: no shuffle has to follow.
    """
    g = F.col(group)
    sizes = (df if counted is None else counted).groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > hot_rows).select(
        F.col(group).alias("_hot_key"), F.lit(True).alias("_hot")
    )
    if hot.isEmpty():
        df = df.repartitionByRange(g) if ranged else df
        return df.withColumn(out, F.row_number().over(Window.partitionBy(g).orderBy(*order)))
    # At most rows / hot_rows groups can be hot, so this side has a proven bound;
    # the helper still checks it before broadcasting.
    hot_b = bounded_broadcast(hot, max_rows=100_000)
    tagged = df.join(hot_b, g.eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    tagged = tagged.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))

    cold = tagged.filter(~F.col("_hot")).drop("_hot")
    cold = cold.withColumn(out, F.row_number().over(Window.partitionBy(g).orderBy(*order)))

    warm = tagged.filter(F.col("_hot")).drop("_hot").withColumn("_bucket", bucket)
    local = warm.withColumn(
        "_local", F.row_number().over(Window.partitionBy(g, F.col("_bucket")).orderBy(*order))
    )
    counts = warm.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    prior = Window.partitionBy(g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_o_key"),
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_c").over(prior), F.lit(0)).alias("_offset"),
    )
    numbered = local.join(
        offsets, g.eqNullSafe(F.col("_o_key")) & (F.col("_bucket") == F.col("_o_bucket")), "inner"
    ).drop("_o_key", "_o_bucket")
    numbered = numbered.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_local", "_offset", "_bucket"
    )
    both = cold.withColumn(out, F.col(out).cast("int")).unionByName(numbered)
    return both.repartitionByRange(g, *order) if ranged else both
