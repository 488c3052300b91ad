"""Tomorrow's calls: every loan due for follow-up, given to one agent, most overdue first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.operators.numbering import sequence_within
from duesight.operators.sizing import bounded_broadcast
from duesight.plans.analytics import followup_due_loans
from duesight.plans.silver import DEFAULT_AS_OF, build_silver
from duesight.sources import store
from duesight.sources.tables import read_table

# Loans without an agent are numbered in so many parts at a time.
PARTS = 4096


def last_agents(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """The agent of each loan's latest call by a listed agent (calls without a time come first)."""
    listed = calls.join(bounded_broadcast(agents.select("agent_id").distinct()), "agent_id", "left_semi")
    latest = F.max_by("agent_id", F.struct("call_start_time", "call_id")).alias("known_agent")
    return listed.filter("loan_id is not null").groupBy("loan_id").agg(latest)


def share_out(loans: DataFrame, agents: DataFrame) -> DataFrame:
    """Give each loan (rows with loan_id) to an agent, so that the agents' shares differ by one loan at most.

    Loans are numbered within parts of a hash of their id; with the number of
    loans in the parts before, that is a gapless number over all loans, and
    consecutive numbers go to consecutive agents.
    """
    parts = loans.select("loan_id", F.pmod(F.xxhash64("loan_id"), F.lit(PARTS)).alias("part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part.
    skip = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("skip"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("loan_id")) - 1 + F.col("skip")
    team = agents.select("agent_id").distinct().agg(F.sort_array(F.collect_list("agent_id")).alias("team"))
    numbered = parts.join(F.broadcast(skip), "part").withColumn("place", place)
    # The team is one row: the agent dimension does not grow with the loans.
    shared = numbered.join(F.broadcast(team)).filter(F.size("team") > 0)
    return shared.select("loan_id", F.get("team", (F.col("place") % F.size("team")).cast("int")).alias("agent_id"))


def next_day_calls(loans: DataFrame, calls: DataFrame, agents: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each loan due for follow-up with its agent: who called last, else an equal share for everyone.

    Without any agent, loans nobody has called stay without one.
    """
    due = followup_due_loans(loans, calls, as_of).select("loan_id").join(loans.select("loan_id", "dpd_days", "overdue_amount"), "loan_id")
    known = due.join(last_agents(calls, agents), "loan_id", "left")
    shared = share_out(known.filter("known_agent is null"), agents)
    return known.join(shared, "loan_id", "left").withColumn("agent_id", F.coalesce("known_agent", "agent_id"))


def ranked_calls(planned: DataFrame) -> DataFrame:
    """Number each agent's loans from the most overdue on."""
    order = [F.desc_nulls_last("dpd_days"), F.desc_nulls_last("overdue_amount"), F.col("loan_id")]
    ranked = sequence_within(planned, "agent_id", order, -F.coalesce("dpd_days", F.lit(-1)), "call_rank")
    return ranked.select("loan_id", "agent_id", F.col("call_rank").cast("bigint").alias("call_rank"), "known_agent", "dpd_days", "overdue_amount")


def next_day_call_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the call plan for the day after the feeds' last one and return it."""
    silver = build_silver(spark, tables_dir)
    planned = next_day_calls(silver["loans_clean"], silver["calls_analyzed"], read_table(spark, tables_dir, "agents"))
    source = store.source_tag(tables_dir)
    # Numbering reads the loans several times: they are assigned once.
    planned = store.table(spark, source, "call_plan", "assigned").write_and_read(planned)
    return store.table(spark, source, "call_plan", "ranked").write_and_read(ranked_calls(planned))
