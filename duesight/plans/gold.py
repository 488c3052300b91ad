"""Gold marts: the aggregates behind the lender, agent, branch and HR dashboards.

Every mart aggregates before it joins: payments are summed per loan (or per
loan and day) before they meet loans or calls, so no measure is multiplied by
the number of rows on the other side of a join. Each mart is a
``DataFrame -> DataFrame`` function over silver frames; the ``*_job``
functions read the feeds, build silver and publish the mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import followup_due, is_blank, ratio_pct, strip, utc_date
from duesight.operators.latest import latest_version
from duesight.operators.sizing import bounded_broadcast
from duesight.plans.silver import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE, build_silver, latest_feed_version, mart_inputs
from duesight.sources import store
from duesight.sources.tables import read_feed, read_table

MONEY_SUM = "decimal(25,2)"
UNKNOWN = "unknown"
UNASSIGNED = "unassigned"

LENDER_COLUMNS = [
    "lender_id", "loan_aging_bucket", "total_loans_count", "total_principal_disbursed",
    "npa_count", "npa_amount", "total_collected_today", "collection_efficiency_pct",
]
AGENT_COLUMNS = [
    "agent_id", "loan_id", "borrower_name", "dpd_days", "overdue_amount", "loan_aging_bucket",
    "last_call_at", "last_call_status", "last_call_duration", "followup_due", "calls_today",
]
BRANCH_COLUMNS = [
    "branch_id", "report_date", "agents_active_today", "total_calls_made", "calls_successful",
    "collection_today", "collection_target", "target_achievement_pct", "avg_call_duration",
    "followups_pending",
]
HR_COLUMNS = [
    "agent_id", "report_date", "total_calls", "calls_completed", "call_success_rate",
    "total_talk_time_min", "avg_call_duration_sec", "amount_collected", "loans_resolved",
]


def zero_money():
    return F.lit(0).cast(MONEY_SUM)


def money_sum(c) -> F.Column:
    """Sum of a money column as decimal(25,2), 0 when nothing is summed."""
    return F.coalesce(F.sum(c).cast(MONEY_SUM), zero_money())


# ---------------------------------------------------------------- lender mart


def collected_on(payments: DataFrame, day: dt.date | None) -> DataFrame:
    """Amount per loan of payments dated ``day`` (all dates when None), any status."""
    p = payments.filter(F.col("loan_id").isNotNull())
    if day is not None:
        p = p.filter(F.col("payment_date") == F.lit(day))
    return p.groupBy("loan_id").agg(money_sum("amount").alias("collected"))


def lender_portfolio_summary(
    loans: DataFrame, payments: DataFrame, as_of_date: dt.date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Per lender and aging bucket: loans, principal, NPA loans and amount, today's collections.

    Payments are summed per loan first, so a loan counts once however many
    payments it has.
    """
    per_loan = loans.join(collected_on(payments, as_of_date), "loan_id", "left")
    return (
        per_loan.groupBy(
            F.coalesce("lender_id", F.lit(UNKNOWN)).alias("lender_id"), "loan_aging_bucket"
        )
        .agg(
            F.count(F.lit(1)).alias("total_loans_count"),
            money_sum("principal_amount").alias("total_principal_disbursed"),
            F.count_if(F.col("npa_flag")).alias("npa_count"),
            money_sum(F.when(F.col("npa_flag"), F.col("principal_amount"))).alias("npa_amount"),
            money_sum("collected").alias("total_collected_today"),
            F.sum(F.coalesce("total_paid", F.lit(0))).alias("_paid"),
            F.sum("principal_amount").alias("_principal"),
        )
        .withColumn("collection_efficiency_pct", ratio_pct("_paid", "_principal"))
        .select(*LENDER_COLUMNS)
    )


def lender_portfolio_as_written(
    loans: DataFrame, payments: DataFrame, as_of_date: dt.date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """The lender mart as first deployed: payments joined before aggregating.

    Kept to reconcile with reports produced that way: a loan with three
    payments counts three times, and every row is filed under lender 'unknown'.
    """
    p = payments.select("loan_id", "amount", "payment_date").filter(F.col("loan_id").isNotNull())
    joined = loans.join(p, "loan_id", "left")
    today = F.when(F.col("payment_date") == F.lit(as_of_date), F.col("amount"))
    return (
        joined.groupBy("loan_aging_bucket")
        .agg(
            F.count(F.lit(1)).alias("total_loans_count"),
            money_sum("principal_amount").alias("total_principal_disbursed"),
            F.count_if(F.col("npa_flag")).alias("npa_count"),
            money_sum(F.when(F.col("npa_flag"), F.col("principal_amount"))).alias("npa_amount"),
            money_sum(today).alias("total_collected_today"),
            F.sum(F.coalesce("total_paid", F.lit(0))).alias("_paid"),
            F.sum(F.coalesce("principal_amount", F.lit(0))).alias("_principal"),
        )
        .withColumn("lender_id", F.lit(UNKNOWN))
        .withColumn("collection_efficiency_pct", ratio_pct("_paid", "_principal"))
        .select(*LENDER_COLUMNS)
    )


def lender_bucket_breakdown(lender_mart: DataFrame) -> DataFrame:
    """Per lender, its buckets as a sorted array of (bucket, loans, principal)."""
    item = F.struct(
        F.col("loan_aging_bucket").alias("bucket"),
        F.col("total_loans_count").alias("loans"),
        F.col("total_principal_disbursed").alias("principal"),
    )
    # At most one element per aging bucket, so the collected array is tiny.
    return lender_mart.groupBy("lender_id").agg(F.sort_array(F.collect_list(item)).alias("buckets"))


# ------------------------------------------------------------ agent worklist


def latest_customer_names(crm_feed: DataFrame) -> DataFrame:
    """Name and risk category of each customer's latest CRM record."""
    latest = latest_version(
        crm_feed, ["customer_id"], ["last_updated", "_etl_loaded_at", "updated_at", "batch_id", "crm_id"]
    )
    return latest.select("customer_id", "name", "risk_category")


def agent_dimension(agents: DataFrame) -> DataFrame:
    """Agents with a trimmed branch; blank branch is 'unknown'. Size-checked for broadcast."""
    branch = F.when(is_blank("branch_id"), F.lit(UNKNOWN)).otherwise(strip("branch_id"))
    return bounded_broadcast(agents.select("agent_id", "name", branch.alias("branch_id")))


def _last_call() -> list:
    """Aggregates describing a group's calls: latest call, last start, today's calls."""
    latest = F.max(
        F.struct(
            F.col("call_start_time").isNotNull().alias("has_start"),
            F.col("call_start_time"),
            F.col("call_id"),
            F.col("call_status"),
            F.col("call_duration_sec"),
        )
    )
    return [
        F.max("call_start_time").alias("last_call_at"),
        latest.alias("_latest"),
        F.count_if(F.col("_today")).alias("calls_today"),
        F.count(F.lit(1)).alias("calls_total"),
    ]


def worklist(
    loans: DataFrame,
    calls: DataFrame,
    crm_names: DataFrame | None,
    call_keys: list[str],
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Shared parts of the worklist marts: loans with names, and calls reduced per ``call_keys``."""
    d = as_of.date()
    c = calls.withColumn("_today", F.coalesce(utc_date("call_start_time") == F.lit(d), F.lit(False)))
    per_pair = c.groupBy(*call_keys).agg(*_last_call())
    base = loans.select(
        "loan_id", "borrower_id", "loan_status", "dpd_days", "overdue_amount", "loan_aging_bucket"
    )
    if crm_names is not None:
        names = crm_names.select(F.col("customer_id").alias("borrower_id"), F.col("name"))
        base = base.join(names, "borrower_id", "left")
    else:
        base = base.withColumn("name", F.lit(None).cast("string"))
    return base, per_pair


def agent_assigned_loans(
    loans: DataFrame,
    calls: DataFrame,
    agents: DataFrame,
    crm_feed: DataFrame | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Each loan with each agent who called it: last call, follow-up due, today's calls.

    A call's agent is its agent id when that agent is known, else
    'unassigned'; a loan nobody called gets one 'unassigned' row.
    """
    known = agent_dimension(agents).select("agent_id", F.lit(True).alias("_known"))
    c = calls.join(loans.select("loan_id"), "loan_id", "left_semi").join(known, "agent_id", "left")
    c = c.withColumn(
        "agent_id", F.when(F.col("_known"), F.col("agent_id")).otherwise(F.lit(UNASSIGNED))
    )
    names = latest_customer_names(crm_feed) if crm_feed is not None else None
    base, per_pair = worklist(loans, c, names, ["loan_id", "agent_id"], as_of)
    joined = base.join(per_pair, "loan_id", "left")
    return _worklist_columns(joined, as_of).select(*AGENT_COLUMNS)


def _worklist_columns(joined: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (
        joined.withColumn("agent_id", F.coalesce("agent_id", F.lit(UNASSIGNED)))
        .withColumn("borrower_name", F.coalesce("name", "borrower_id"))
        .withColumn("last_call_status", F.when(F.col("_latest").isNull(), F.lit("")).otherwise(F.col("_latest.call_status")))
        .withColumn(
            "last_call_duration",
            F.coalesce(F.col("_latest.call_duration_sec"), F.lit(0)).cast("bigint"),
        )
        .withColumn("calls_today", F.coalesce("calls_today", F.lit(0)).cast("bigint"))
        .withColumn("followup_due", followup_due("loan_status", "last_call_at", as_of))
    )


def borrower_matched_worklist(
    loans: DataFrame,
    calls: DataFrame,
    crm_feed: DataFrame | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Worklist without agents, crediting a call to every loan of the called customer.

    For call feeds that carry the customer but not the loan. Calls are first
    reduced per customer, then joined to that customer's loans, so a
    customer's calls are never paired with each loan one by one.
    """
    c = calls.filter(F.col("customer_id").isNotNull())
    names = latest_customer_names(crm_feed) if crm_feed is not None else None
    base, per_customer = worklist(loans, c, names, ["customer_id"], as_of)
    joined = base.join(
        per_customer.withColumnRenamed("customer_id", "borrower_id"), "borrower_id", "left"
    ).withColumn("agent_id", F.lit(None).cast("string"))
    cols = [c for c in AGENT_COLUMNS if c != "agent_id"]
    return _worklist_columns(joined, as_of).select(*cols)


# --------------------------------------------------------------- branch mart


def calls_with_branch(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Calls with their agent's branch; blank, NULL or unknown agents give 'unknown'."""
    dim = agent_dimension(agents).select("agent_id", F.col("branch_id").alias("_branch"))
    return calls.join(dim, "agent_id", "left").withColumn(
        "branch_id", F.coalesce("_branch", F.lit(UNKNOWN))
    ).drop("_branch")


def manager_branch_summary(
    loans: DataFrame,
    calls: DataFrame,
    payments: DataFrame,
    agents: DataFrame,
    as_of_date: dt.date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Per branch with a call on the report day: activity, collections and pending follow-ups.

    Collections count today's payments (any status) on the distinct known
    loans the branch ever called. Follow-ups pending are the branch's calls
    started before yesterday on loans that are still active.
    """
    d = F.lit(as_of_date)
    c = calls_with_branch(calls, agents).withColumn("_day", utc_date("call_start_time"))
    status = loans.select("loan_id", "loan_status")
    today = (
        c.filter(F.col("_day") == d)
        .groupBy("branch_id")
        .agg(
            F.count_distinct("agent_id").alias("agents_active_today"),
            F.count(F.lit(1)).alias("total_calls_made"),
            F.count_if(F.col("call_success_flag")).alias("calls_successful"),
            F.avg("call_duration_sec").alias("avg_call_duration"),
        )
    )
    pending = (
        c.filter(F.col("_day") < F.date_sub(d, 1))
        .join(status.filter(F.col("loan_status") == "ACTIVE"), "loan_id", "left_semi")
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("followups_pending"))
    )
    called = (
        c.select("branch_id", "loan_id")
        .join(loans.select("loan_id"), "loan_id", "left_semi")
        .distinct()
    )
    collected = (
        called.join(collected_on(payments, as_of_date), "loan_id")
        .groupBy("branch_id")
        .agg(money_sum("collected").alias("collection_today"))
    )
    return (
        today.join(pending, "branch_id", "left")
        .join(collected, "branch_id", "left")
        .select(
            "branch_id",
            d.alias("report_date"),
            "agents_active_today",
            "total_calls_made",
            "calls_successful",
            F.coalesce("collection_today", zero_money()).alias("collection_today"),
            zero_money().alias("collection_target"),
            F.lit(0.0).alias("target_achievement_pct"),
            "avg_call_duration",
            F.coalesce("followups_pending", F.lit(0)).cast("bigint").alias("followups_pending"),
        )
    )


# ------------------------------------------------------------------- HR mart


def hr_agent_performance_daily(
    loans: DataFrame, calls: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per agent and call day: calls, completions, talk time, collections, resolved loans.

    Collections are that day's payments (any status) on the distinct loans
    the agent called that day; payments are summed per loan and day first.
    """
    c = calls.filter(F.col("agent_id").isNotNull() & F.col("call_start_time").isNotNull())
    c = c.withColumn("report_date", utc_date("call_start_time"))
    closed = loans.filter(F.col("loan_status") == "CLOSED").select(
        "loan_id", F.lit(True).alias("_closed")
    )
    c = c.join(closed, "loan_id", "left")
    activity = c.groupBy("agent_id", "report_date").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("call_status") == "COMPLETED").alias("calls_completed"),
        (F.sum("call_duration_sec") / 60.0).alias("total_talk_time_min"),
        F.avg(F.when(F.col("call_duration_sec") > 0, F.col("call_duration_sec"))).alias(
            "avg_call_duration_sec"
        ),
        F.count_if(F.coalesce("_closed", F.lit(False))).alias("loans_resolved"),
    )
    day_payments = (
        payments.filter(F.col("loan_id").isNotNull() & F.col("payment_date").isNotNull())
        .groupBy("loan_id", F.col("payment_date").alias("report_date"))
        .agg(money_sum("amount").alias("collected"))
    )
    collected = (
        c.filter(F.col("loan_id").isNotNull())
        .select("agent_id", "report_date", "loan_id")
        .distinct()
        .join(day_payments, ["loan_id", "report_date"])
        .groupBy("agent_id", "report_date")
        .agg(money_sum("collected").alias("amount_collected"))
    )
    return (
        activity.join(collected, ["agent_id", "report_date"], "left")
        .withColumn("amount_collected", F.coalesce("amount_collected", zero_money()))
        .withColumn("call_success_rate", ratio_pct("calls_completed", "total_calls"))
        .select(*HR_COLUMNS)
    )


def hr_activity(calls: DataFrame) -> DataFrame:
    """The additive part of the HR mart: calls, completions and talk time per agent-day."""
    c = calls.filter(F.col("agent_id").isNotNull() & F.col("call_start_time").isNotNull())
    return c.groupBy("agent_id", utc_date("call_start_time").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("call_status") == "COMPLETED").alias("calls_completed"),
        (F.sum("call_duration_sec") / 60.0).alias("total_talk_time_min"),
    )


# ----------------------------------------------------------------------- jobs

MARTS = (
    "lender_portfolio_summary",
    "agent_assigned_loans",
    "manager_branch_summary",
    "hr_agent_performance_daily",
)


def build_marts(
    silver: dict[str, DataFrame],
    agents: DataFrame,
    crm_feed: DataFrame | None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """The four marts over silver frames (lazy)."""
    loans, calls, payments = silver["loans_clean"], silver["calls_analyzed"], silver["payments_clean"]
    d = as_of.date()
    return {
        "lender_portfolio_summary": lender_portfolio_summary(loans, payments, d),
        "agent_assigned_loans": agent_assigned_loans(loans, calls, agents, crm_feed, as_of),
        "manager_branch_summary": manager_branch_summary(loans, calls, payments, agents, d),
        "hr_agent_performance_daily": hr_agent_performance_daily(loans, calls, payments),
    }


def mart_table(spark: SparkSession, tables_dir: str, name: str) -> store.VersionedTable:
    """Where a mart of the feeds in ``tables_dir`` is published."""
    return store.table(spark, store.source_tag(tables_dir), "gold", name)


def publish_mart(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Publish a mart; dated marts keep the dates the new rows do not cover.

    The lender and agent marts are replaced whole. The branch and HR marts
    are partitioned by report date and keep earlier dates: the new version is
    the new rows plus the old rows of other dates.
    """
    t = mart_table(spark, tables_dir, name)
    if name in ("manager_branch_summary", "hr_agent_performance_daily"):
        return t.write_keeping_other(df, "report_date").select(*df.columns)
    return t.write_and_read(df).select(*df.columns)


def _inputs(spark: SparkSession, tables_dir: str):
    silver = build_silver(spark, tables_dir)
    agents = read_table(spark, tables_dir, "agents")
    crm = read_feed(spark, tables_dir, "crm")
    return silver, agents, crm


def lender_portfolio_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _inputs(spark, tables_dir)
    mart = lender_portfolio_summary(silver["loans_clean"], silver["payments_clean"])
    return publish_mart(spark, tables_dir, "lender_portfolio_summary", mart)


def agent_assigned_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, agents, crm = _inputs(spark, tables_dir)
    mart = agent_assigned_loans(silver["loans_clean"], silver["calls_analyzed"], agents, crm)
    return publish_mart(spark, tables_dir, "agent_assigned_loans", mart)


def current_branch_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch mart over the feeds as they are now (not published)."""
    silver, agents = mart_inputs(spark, tables_dir), read_table(spark, tables_dir, "agents")
    return manager_branch_summary(silver["loans_clean"], silver["calls_analyzed"], silver["payments_clean"], agents)


def manager_branch_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_mart(spark, tables_dir, "manager_branch_summary", current_branch_mart(spark, tables_dir))


def hr_agent_performance_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _inputs(spark, tables_dir)
    mart = hr_agent_performance_daily(
        silver["loans_clean"], silver["calls_analyzed"], silver["payments_clean"]
    )
    return publish_mart(spark, tables_dir, "hr_agent_performance_daily", mart)


def lender_portfolio_as_written_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _inputs(spark, tables_dir)
    return lender_portfolio_as_written(silver["loans_clean"], silver["payments_clean"])


def lender_bucket_breakdown_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _inputs(spark, tables_dir)
    mart = lender_portfolio_summary(silver["loans_clean"], silver["payments_clean"])
    return lender_bucket_breakdown(mart)


def borrower_matched_worklist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, crm = _inputs(spark, tables_dir)
    calls = calls_with_customer(spark, tables_dir, silver["calls_analyzed"])
    return borrower_matched_worklist(silver["loans_clean"], calls, crm)


def calls_with_customer(spark: SparkSession, tables_dir: str, calls: DataFrame) -> DataFrame:
    """Silver calls with the customer id of the same latest version of the call."""
    feed = read_feed(spark, tables_dir, "calls")
    latest = latest_feed_version(feed, "call_id").select(
        "call_id", F.when(~is_blank("customer_id"), F.col("customer_id")).alias("customer_id")
    )
    return calls.join(latest, "call_id", "left")
