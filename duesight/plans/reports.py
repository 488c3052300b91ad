"""Dashboard requests, each a function returning a DataFrame.

Every request's id filter is optional, so one function serves a single
lender, agent or branch, or all of them in one job. Orderings always end with
the row's key, so top-k results are deterministic. Top-k cuts use a
distributed ``orderBy().limit()`` (Spark plans it as a per-task top-k
followed by a merge) and number the k survivors afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.functions import is_blank, ratio_pct, strip, utc_date
from duesight.plans import gold
from duesight.plans.silver import DEFAULT_AS_OF_DATE, build_silver
from duesight.sources.tables import read_feed, read_table

TOTALS_SUM = "decimal(35,2)"


def ranked_top(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k; only k rows are ever ranked."""
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows, bounded by the caller's k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def portfolio_totals(lender_mart: DataFrame, lender_id: str | None = None) -> DataFrame:
    """Lender totals: principal, loans, NPA ratio, unweighted mean efficiency, today's collections."""
    m = lender_mart
    if lender_id is not None:
        m = m.filter(F.col("lender_id") == F.lit(lender_id))
    agg = m.groupBy("lender_id").agg(
        F.sum("total_principal_disbursed").cast(TOTALS_SUM).alias("total_disbursed"),
        F.sum("total_loans_count").cast("bigint").alias("total_loans"),
        F.sum("npa_amount").cast(TOTALS_SUM).alias("npa_amount"),
        F.avg("collection_efficiency_pct").alias("collection_efficiency"),
        F.sum("total_collected_today").cast(TOTALS_SUM).alias("collected_today"),
    )
    if lender_id is not None:
        # A requested lender without rows still gets a row of zeros.
        wanted = m.sparkSession.createDataFrame([(lender_id,)], "lender_id string")
        agg = wanted.join(agg, "lender_id", "left")
    zero = F.lit(0).cast(TOTALS_SUM)
    return agg.select(
        "lender_id",
        F.coalesce("total_disbursed", zero).alias("total_disbursed"),
        F.coalesce("total_loans", F.lit(0).cast("bigint")).alias("total_loans"),
        F.coalesce("npa_amount", zero).alias("npa_amount"),
        F.when(F.coalesce("total_disbursed", zero) > 0, ratio_pct("npa_amount", "total_disbursed"))
        .otherwise(F.lit(0.0))
        .alias("npa_ratio"),
        F.coalesce("collection_efficiency", F.lit(0.0)).alias("collection_efficiency"),
        F.coalesce("collected_today", zero).alias("collected_today"),
    )


def bucket_principal_map(lender_mart: DataFrame, min_principal: float | None = None) -> DataFrame:
    """Per lender, principal per aging bucket as a map, optionally only buckets at or above a threshold."""
    m = lender_mart
    if min_principal is not None:
        m = m.filter(F.col("total_principal_disbursed") >= F.lit(min_principal))
    # At most one entry per aging bucket per lender.
    entries = F.collect_list(F.struct("loan_aging_bucket", "total_principal_disbursed"))
    return m.groupBy("lender_id").agg(F.map_from_entries(entries).alias("principal_by_bucket"))


def npa_alerts(loans: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` loans in the NPA bucket with most days past due."""
    npa = loans.filter(F.col("loan_aging_bucket") == "NPA").select(
        "loan_id", "borrower_id", "dpd_days", "overdue_amount", "loan_aging_bucket", "due_date"
    )
    top = ranked_top(npa, [F.col("dpd_days").desc(), F.col("loan_id").asc()], k)
    return top.select(
        "rank", "loan_id", "borrower_id", "dpd_days", "overdue_amount", "loan_aging_bucket", "due_date"
    )


def agent_worklist(
    agent_mart: DataFrame, agent_id: str | None = None, status_filter: str | None = None
) -> DataFrame:
    """One agent's worklist rows (all agents by default), optionally by last call status, any case."""
    w = agent_mart
    if agent_id is not None:
        w = w.filter(F.col("agent_id") == F.lit(agent_id))
    if status_filter is not None:
        w = w.filter(F.upper("last_call_status") == F.lit(status_filter.upper()))
    return w


def worklist_totals(worklist: DataFrame) -> DataFrame:
    """Per agent: worklist loans and those due for follow-up."""
    return worklist.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("followup_due")).alias("followups_due")
    )


def branch_day_summary(
    branch_mart: DataFrame,
    agents: DataFrame,
    branch_ids: Sequence[str] | None = None,
    day: dt.date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """The branch day card for each requested branch; zeros where the mart has no row."""
    spark = branch_mart.sparkSession
    if branch_ids is None:
        wanted = (
            agents.filter(~is_blank("branch_id"))
            .select(strip("branch_id").alias("branch_id"))
            .distinct()
        )
    else:
        wanted = spark.createDataFrame([(b,) for b in branch_ids], "branch_id string")
    rows = branch_mart.filter(F.col("report_date") == F.lit(day))
    zero = F.lit(0).cast("decimal(25,2)")
    return wanted.join(rows, "branch_id", "left").select(
        "branch_id",
        F.lit(day).alias("report_date"),
        F.coalesce("agents_active_today", F.lit(0).cast("bigint")).alias("agents_active_today"),
        F.coalesce("total_calls_made", F.lit(0).cast("bigint")).alias("calls_made"),
        F.coalesce("calls_successful", F.lit(0).cast("bigint")).alias("calls_successful"),
        F.coalesce("collection_today", zero).alias("collection_today"),
        F.coalesce("collection_target", zero).alias("collection_target"),
        F.coalesce("target_achievement_pct", F.lit(0.0)).alias("target_pct"),
        F.coalesce("avg_call_duration", F.lit(0.0)).alias("avg_call_duration"),
        F.coalesce("followups_pending", F.lit(0).cast("bigint")).alias("followups_pending"),
    )


def top_branch_agents(
    calls: DataFrame, agents: DataFrame, day: dt.date = DEFAULT_AS_OF_DATE, k: int = 5
) -> DataFrame:
    """The top ``k`` agents of each branch on a day, by successful calls, then calls made."""
    dim = gold.agent_dimension(agents)
    day_calls = calls.filter(utc_date("call_start_time") == F.lit(day)).join(dim, "agent_id")
    per_agent = day_calls.groupBy("branch_id", "agent_id", "name").agg(
        F.count(F.lit(1)).alias("calls_made"),
        F.count_if(F.col("call_success_flag")).alias("calls_successful"),
        F.bround(F.avg("call_duration_sec"), 2).alias("avg_duration"),
    )
    w = Window.partitionBy("branch_id").orderBy(
        F.col("calls_successful").desc(), F.col("calls_made").desc(), F.col("agent_id").asc()
    )
    return (
        per_agent.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("branch_id", "rank", "agent_id", "name", "calls_made", "calls_successful", "avg_duration")
    )


def agent_totals(hr_mart: DataFrame) -> DataFrame:
    """Per agent over all dates: calls, unweighted mean daily success rate, talk time, collections."""
    return hr_mart.groupBy("agent_id").agg(
        F.sum("total_calls").cast("bigint").alias("total_calls"),
        F.avg("call_success_rate").alias("success_rate"),
        F.sum("total_talk_time_min").alias("talk_time"),
        F.sum("amount_collected").cast(TOTALS_SUM).alias("collections"),
    )


def hr_leaderboard(hr_mart: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` agents with most calls over all dates."""
    top = ranked_top(agent_totals(hr_mart), [F.col("total_calls").desc(), F.col("agent_id").asc()], k)
    return top.select("rank", "agent_id", "total_calls", "success_rate", "talk_time", "collections")


def hr_totals(hr_mart: DataFrame) -> DataFrame:
    """Workforce totals over every agent, before any top-k cut."""
    return agent_totals(hr_mart).agg(
        F.count(F.lit(1)).alias("total_agents"),
        F.coalesce(F.sum("total_calls"), F.lit(0)).cast("bigint").alias("total_calls"),
        F.avg("success_rate").alias("avg_success_rate"),
        F.coalesce(F.sum("collections"), F.lit(0)).cast(TOTALS_SUM).alias("total_collections"),
    )


def approx_distinct_contacts(calls: DataFrame, agents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct agents and loans per branch and day (HyperLogLog++ sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per
    group and task however many calls a branch makes.
    """
    c = gold.calls_with_branch(calls.filter(F.col("call_start_time").isNotNull()), agents)
    return c.groupBy("branch_id", utc_date("call_start_time").alias("call_date")).agg(
        F.approx_count_distinct("agent_id", rsd).alias("active_agents"),
        F.approx_count_distinct("loan_id", rsd).alias("contacted_loans"),
    )


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of each mart, one row per mart."""
    parts = [
        m.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, m in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------- jobs


def _silver(spark: SparkSession, tables_dir: str):
    return build_silver(spark, tables_dir)


def _lender_mart(spark, tables_dir):
    s = _silver(spark, tables_dir)
    return gold.lender_portfolio_summary(s["loans_clean"], s["payments_clean"])


def _agent_mart(spark, tables_dir):
    s = _silver(spark, tables_dir)
    agents = read_table(spark, tables_dir, "agents")
    crm = read_feed(spark, tables_dir, "crm")
    return gold.agent_assigned_loans(s["loans_clean"], s["calls_analyzed"], agents, crm)


def _hr_mart(spark, tables_dir):
    s = _silver(spark, tables_dir)
    return gold.hr_agent_performance_daily(s["loans_clean"], s["calls_analyzed"], s["payments_clean"])


def portfolio_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_totals(_lender_mart(spark, tables_dir))


def bucket_principal_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucket_principal_map(_lender_mart(spark, tables_dir))


def npa_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return npa_alerts(_silver(spark, tables_dir)["loans_clean"])


def agent_worklist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_worklist(_agent_mart(spark, tables_dir))


def worklist_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worklist_totals(agent_worklist(_agent_mart(spark, tables_dir)))


def branch_day_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_day_summary(gold.current_branch_mart(spark, tables_dir), read_table(spark, tables_dir, "agents"))


def top_branch_agents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _silver(spark, tables_dir)
    return top_branch_agents(s["calls_analyzed"], read_table(spark, tables_dir, "agents"))


def hr_leaderboard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr_leaderboard(_hr_mart(spark, tables_dir))


def hr_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr_totals(_hr_mart(spark, tables_dir))


def approx_distinct_contacts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _silver(spark, tables_dir)
    return approx_distinct_contacts(s["calls_analyzed"], read_table(spark, tables_dir, "agents"))


def mart_row_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _silver(spark, tables_dir)
    marts = gold.build_marts(
        s, read_table(spark, tables_dir, "agents"), read_feed(spark, tables_dir, "crm")
    )
    return mart_row_counts(marts)
