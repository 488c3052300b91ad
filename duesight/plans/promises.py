"""Promises to pay, found in call transcripts and checked against later payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import utc_date
from duesight.plans.gold import calls_with_branch
from duesight.plans.silver import DEFAULT_AS_OF_DATE, call_fields, latest_feed_version, loans_clean, payments_clean
from duesight.sources import store
from duesight.sources.tables import read_feed, read_table

PROMISES = "promised to pay|agreed to pay|will be deposited"
DEFAULT_DAYS = 7


def promised(calls: DataFrame) -> DataFrame:
    """The last promise of each call with a start time: its amount (NULL if none is named) and due date.

    A sentence ends at a full stop before white space, so '1,500.50' is one amount.
    """
    sentences = F.split(F.lower("transcript"), r"\.(?=\s|$)")
    last = F.try_element_at(F.filter(sentences, lambda s: s.rlike(PROMISES)), F.lit(-1))
    amount = F.regexp_replace(F.regexp_extract("sentence", r"rupees[^0-9]*([0-9][0-9,]*(?:\.[0-9]+)?)", 1), ",", "")
    due = (
        F.when(F.contains("sentence", F.lit("tomorrow")), F.date_add("call_date", 1))
        .when(F.contains("sentence", F.lit("end of the week")), F.next_day(F.date_sub("call_date", 1), "SUN"))
        .otherwise(F.date_add("call_date", DEFAULT_DAYS))
    )
    found = calls.withColumns({"call_date": utc_date("call_start_time"), "sentence": last})
    return found.filter("call_date is not null and sentence is not null").select(
        "call_id", "loan_id", "agent_id", "call_date", amount.try_cast("decimal(25,2)").alias("amount"), due.alias("due_date")
    )


def with_kept(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Whether successful payments on the loan from call to due date reach the amount promised.

    A promise runs a week at most, so it meets the loan's payments day by day and
    never every payment of the loan.
    """
    paid = payments.filter("payment_status = 'SUCCESS'").groupBy("loan_id", F.col("payment_date").alias("day"))
    paid = paid.agg(F.sum(F.col("amount").cast("decimal(25,2)")).alias("paid"))
    days = promises.select("call_id", "loan_id", F.explode(F.sequence("call_date", "due_date")).alias("day"))
    sums = days.join(paid, ["loan_id", "day"]).groupBy("call_id").agg(F.sum("paid").alias("paid"))
    enough = (F.col("paid") > 0) & (F.col("paid") >= F.coalesce("amount", F.lit(0)))
    return promises.join(sums, "call_id", "left").withColumn("kept", F.coalesce(enough, F.lit(False))).drop("paid")


def kept_shares(promises: DataFrame, agents: DataFrame, as_of_date: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Per branch and agent: promises made, due and kept, with the kept share of the agent and of the branch."""
    made = calls_with_branch(promises, agents).withColumns({
        "agent_id": F.coalesce("agent_id", F.lit("unknown")), "is_due": F.col("due_date") <= F.lit(as_of_date),
    })
    counts = [F.count_if("is_due").alias("due"), F.count_if(F.col("is_due") & F.col("kept")).alias("kept")]
    share = F.try_divide(F.lit(100.0) * F.col("kept"), F.col("due"))
    by_agent = made.groupBy("branch_id", "agent_id").agg(F.count(F.lit(1)).alias("promises"), *counts).withColumn("kept_pct", share)
    by_branch = by_agent.groupBy("branch_id").agg(F.sum("due").alias("due"), F.sum("kept").alias("kept"))
    return by_agent.join(by_branch.select("branch_id", share.alias("branch_kept_pct")), "branch_id")


def promise_to_pay_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per promise and return how well they are kept per branch and agent."""
    calls = call_fields(latest_feed_version(read_feed(spark, tables_dir, "calls"), "call_id", free_text=("transcript",)))
    payments = payments_clean(read_feed(spark, tables_dir, "payments"), loans_clean(read_feed(spark, tables_dir, "loans")))
    table = store.table(spark, store.source_tag(tables_dir), "gold", "promises_to_pay")
    return kept_shares(table.write_and_read(with_kept(promised(calls), payments)), read_table(spark, tables_dir, "agents"))
