"""Loan history: every loan as periods during which nothing about it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.operators.latest import latest_version
from duesight.plans.silver import VERSION_ORDER, loan_fields, row_text
from duesight.sources import store
from duesight.sources.tables import read_feed

TRACKED = [
    "borrower_id", "lender_id", "principal_amount", "emi_amount", "tenure_months",
    "loan_status", "due_date", "disbursement_date", "total_paid",
]


def loan_history(loan_feed: DataFrame) -> DataFrame:
    """One row per loan and period with equal values; periods neither overlap nor leave gaps.

    At any time, the periods then valid hold what silver loans would have shown.
    A loan has at most one version per load, so its window grows with the number
    of loads and not with replayed rows.
    """
    versions = latest_version(loan_feed, ["loan_id", "_etl_loaded_at"], [*VERSION_ORDER, row_text(loan_feed)])
    facts = loan_fields(versions).select("loan_id", F.col("_etl_loaded_at").alias("valid_from"), *TRACKED)
    in_time = Window.partitionBy("loan_id").orderBy("valid_from")
    before = F.lag(F.struct(*TRACKED)).over(in_time)
    changed = facts.withColumn("changed", ~F.struct(*TRACKED).eqNullSafe(before)).filter("changed")
    valid_to = F.lead("valid_from").over(in_time)
    return changed.withColumn("valid_to", valid_to).select(
        "loan_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED
    )


def loans_at(history: DataFrame, time) -> DataFrame:
    """The loan book as it stood at ``time`` (a timestamp)."""
    then = F.lit(time)
    return history.filter((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))


def loan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of every loan, clustered by loan, and return it."""
    history = loan_history(read_feed(spark, tables_dir, "loans"))
    keys = ["loan_id", "valid_from"]
    ordered = history.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return store.table(spark, store.source_tag(tables_dir), "silver", "loan_history").write_and_read(ordered)
