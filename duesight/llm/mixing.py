"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read, unused
from duesight.operators.sizing import bounded_broadcast

# Means above this are drawn as a sum of equal parts, which is again Poisson.
PART = 16.0
TERMS = 96


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """Mean repetitions per source so that the mixture has as many rows as ``docs``.

    Without ``weights``, a source's target share follows its row count to
    ``power``, which lifts small sources. With them, sources left out get 0.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        counts = counts.withColumn("w", F.pow(F.col("n").cast("double"), F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()) or [("", 0.0)], "named string, w double")
        counts = counts.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["w"])
    counts = keep(counts, "source_counts")
    total = counts.agg(F.sum("n").alias("rows"), F.sum("w").alias("all"))
    return counts.crossJoin(F.broadcast(total)).select(  # one row of totals
        F.col("source").alias("_source"),
        F.coalesce(F.try_divide(F.col("w") * F.col("rows"), F.col("all") * F.col("n")), F.lit(0.0)).alias("_rate"),
    )


def poisson_steps(rate):
    """The cumulative distribution of a Poisson mean, as an array."""
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("c"), F.array(F.exp(-rate)).alias("all"))

    def step(s, k):
        p = s["p"] * rate / k
        return F.struct(p.alias("p"), (s["c"] + p).alias("c"), F.concat(s["all"], F.array(s["c"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda s: s["all"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17, power: float = 0.5) -> DataFrame:
    """Documents repeated towards the target weights and shuffled globally.

    A hash of seed, doc_id and text gives each document its uniform numbers, so a
    rerun repeats the same draw; equal rows draw the same number. Returns the columns of ``docs``. A null source is
    a source of its own; an empty table stays empty.
    """
    columns = docs.columns
    name, parts, steps, count, copy, key = unused(docs, "name", "parts", "steps", "count", "copy", "key")
    rates = repetition_rates(docs, weights, power)
    rates = rates.withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col("_rate") / PART)).cast("int"))
    rates = keep(rates.withColumn("_steps", poisson_steps(F.col("_rate") / F.col("_parts"))), "source_rates")
    rates = rates.select(F.col("_source").alias(name), F.col("_parts").alias(parts), F.col("_steps").alias(steps))

    def draw(part):
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"), part), 11) * F.lit(2.0**-53)
        return F.size(F.filter(F.col(steps), lambda c: c <= uniform))

    drawn = docs.join(bounded_broadcast(rates, 50_000), F.col("source").eqNullSafe(F.col(name)))
    drawn = drawn.withColumn(count, F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), lambda s, part: s + draw(part)))
    copies = drawn.filter(F.col(count) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(count))))
    copies = copies.withColumn(key, F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col(copy), F.col("text")))
    return copies.repartition(key).sortWithinPartitions(key).select(*(F.col(f"`{c}`") for c in columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    return mix_sources(read(spark, tables_dir, "documents"))
