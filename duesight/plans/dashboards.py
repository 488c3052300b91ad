"""Ready answers for every dashboard request, from marts that are published once.

Silver is built from the feeds a single time, then the marts, then the answers;
each step reads only what the one before has written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from duesight.plans import gold, reports
from duesight.plans.silver import build_silver
from duesight.sources import store
from duesight.sources.tables import read_feed, read_table

JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}
SILVER = ("loans_clean", "calls_analyzed", "payments_clean")


def publish_served_marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Publish everything the dashboards ask for: the four marts, the alerts and each branch's top agents."""

    def publish(name: str, df: DataFrame) -> DataFrame:
        return store.table(spark, store.source_tag(tables_dir), "served", name).write_and_read(df)

    built = build_silver(spark, tables_dir)
    loans, agents = publish("loans_clean", built["loans_clean"]), read_table(spark, tables_dir, "agents")
    silver = {"loans_clean": loans} | {name: publish(name, built[name]) for name in SILVER[1:]}
    marts = gold.build_marts(silver, agents, read_feed(spark, tables_dir, "crm"))
    marts["branch_cards"] = reports.branch_day_summary(publish("manager_branch_summary", marts.pop("manager_branch_summary")), agents)
    marts |= {"npa_alerts": reports.npa_alerts(loans), "top_branch_agents": reports.top_branch_agents(silver["calls_analyzed"], agents)}
    return {name: publish(name, df) for name, df in marts.items()}


def _filled(df: DataFrame) -> DataFrame:
    """NULL numbers become 0; other values stay."""
    return df.fillna(0, [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def _ranked(df: DataFrame, *fields: str) -> F.Column:
    """The rows of a group as a list in the order of their rank."""
    return F.transform(F.sort_array(F.collect_list(F.struct("rank", F.struct(*fields).alias("row")))), lambda x: x.row)


def dashboard_answers(marts: dict[str, DataFrame]) -> DataFrame:
    """One JSON object for each request the dashboards can make: (endpoint, id, response)."""

    def answers(endpoint: str, df: DataFrame, key: str | None, *fields: str) -> DataFrame:
        who = F.lit("") if key is None else F.col(key)
        return df.select(F.lit(endpoint).alias("endpoint"), who.alias("id"), F.to_json(F.struct(*fields), JSON_OPTIONS).alias("response"))

    lender_mart = _filled(marts["lender_portfolio_summary"])
    buckets = reports.bucket_principal_map(lender_mart).withColumnRenamed("principal_by_bucket", "bucket_breakdown")
    lenders = _filled(reports.portfolio_totals(lender_mart)).join(buckets, "lender_id")
    alerts = _filled(marts["npa_alerts"])
    alerts = alerts.agg(_ranked(alerts, *(c for c in alerts.columns if c != "rank")).alias("alerts"))
    top = _filled(marts["top_branch_agents"].withColumnRenamed("avg_duration", "avg_call_duration_sec"))
    top = top.groupBy("branch_id").agg(_ranked(top, "agent_id", "calls_made", "calls_successful", "avg_call_duration_sec").alias("top_agents"))
    cards = _filled(marts["branch_cards"]).drop("report_date", "avg_call_duration").join(top, "branch_id", "left")
    cards = cards.withColumn("top_agents", F.coalesce("top_agents", F.array().cast(top.schema["top_agents"].dataType)))
    worklists = reports.worklist_totals(marts["agent_assigned_loans"])
    leaders = _filled(reports.hr_leaderboard(marts["hr_agent_performance_daily"]))
    leaders = leaders.agg(_ranked(leaders, *(c for c in leaders.columns if c != "rank")).alias("agents"))
    return reduce(DataFrame.unionByName, [
        answers("lender/portfolio-summary", lenders, "lender_id", "lender_id", "total_disbursed", "npa_ratio", "collection_efficiency", "bucket_breakdown"),
        answers("lender/npa-alerts", alerts, None, "alerts"),
        answers("manager/branch-summary", cards, "branch_id", *(c for c in cards.columns if c != "branch_id")),
        answers("agent/assigned-loans", worklists, "agent_id", "total", "followups_due"),
        answers("hr/performance", leaders, None, "agents"),
    ])


def dashboard_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts, answer all requests from them and write the answers as JSON files."""
    answers = dashboard_answers(publish_served_marts(spark, tables_dir))
    folder = store.workspace(spark, store.source_tag(tables_dir), "exports", "dashboards", store.new_version_name())
    answers.write.json(folder)
    return spark.read.schema(answers.schema).json(folder)
