"""Row rules: evaluate many checks over a table in one pass and list the rows that break them.

A rule is a name, a severity and a boolean ``Column`` that is true on a row
that breaks it. ``flag_rows`` evaluates all rules of a table in one
projection, keeps the names of the broken ones per row as an array and
explodes it, so a table is scanned once however many rules it has, and no
row leaves the executors except as a flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARNING = "warning"
INFO = "info"


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    broken: Column


def flag_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, broken rule): the ``keep`` columns plus ``rule`` and ``severity``."""
    if not rules:
        schema = df.select(*keep).schema.simpleString()[len("struct<"):-1]
        return df.sparkSession.createDataFrame([], f"{schema},rule:string,severity:string")
    hits = F.filter(
        F.array(
            *[
                F.when(F.coalesce(r.broken, F.lit(False)), F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity")))
                for r in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(*keep, hits.alias("_hits"))
        .filter(F.size("_hits") > 0)
        .select(*keep, F.explode("_hits").alias("_h"))
        .select(*keep, F.col("_h.rule").alias("rule"), F.col("_h.severity").alias("severity"))
    )


def repeated_key_flag(df: DataFrame, scope: Sequence[str], key: str, out: str) -> DataFrame:
    """Add ``out``: the row's non-NULL ``key`` occurs at least twice within ``scope``.

    Counts are a partial aggregation (one row per key and map task crosses the
    shuffle); only keys that repeat are joined back, and adaptive execution
    splits a skewed join partition if one key is very frequent.
    """
    cols = [*scope, key]
    repeated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(True).alias(out))
    )
    cond = None
    for c in cols:
        e = F.col(c) == F.col(f"_r_{c}")
        cond = e if cond is None else cond & e
    joined = df.join(repeated, cond, "left").drop(*[f"_r_{c}" for c in cols])
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))
