"""The DataFrame queries agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from duesight.plans import analytics, gold, quality, reports, silver
from duesight.plans.reference_sql import REFERENCE_SQL
from duesight.sources.tables import read_feed
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark


def _silver(spark, d):
    return silver.build_silver(spark, d)


FRAMES = {
    "loans_clean": lambda spark, d: _silver(spark, d)["loans_clean"],
    "payments_clean": lambda spark, d: _silver(spark, d)["payments_clean"],
    "calls_analyzed": lambda spark, d: silver.calls_analyzed(read_feed(spark, d, "calls")),
    "messages_clean": lambda spark, d: _silver(spark, d)["messages_clean"],
    "lender_portfolio_summary": lambda spark, d: gold.lender_portfolio_summary(
        _silver(spark, d)["loans_clean"], _silver(spark, d)["payments_clean"]
    ),
    "daily_collections": analytics.daily_collections_query,
    "hr_agent_performance_daily": lambda spark, d: gold.hr_agent_performance_daily(
        *(_silver(spark, d)[k] for k in ("loans_clean", "calls_analyzed", "payments_clean"))
    ),
    "npa_alerts": reports.npa_alerts_query,
    "loan_payment_history": analytics.loan_payment_history_query,
    "bounce_rate_by_method": analytics.bounce_rate_by_method_query,
    "contact_hour_compliance": analytics.contact_hour_compliance_query,
    "followup_due_loans": analytics.followup_due_loans_query,
    "composite_key_surplus": quality.composite_key_surplus,
    "tts_delivery_summary": lambda spark, d: analytics.tts_delivery_summary(read_feed(spark, d, "tts")),
    "message_delivery_funnel": analytics.message_delivery_funnel_query,
    "top_branch_agents": reports.top_branch_agents_query,
    "hr_leaderboard": reports.hr_leaderboard_query,
    "hr_totals": reports.hr_totals_query,
    "portfolio_totals": reports.portfolio_totals_query,
    "blank_required_values": quality.blank_required_values,
    "non_positive_amounts": quality.non_positive_amounts,
    "range_violations": quality.range_violations,
    "date_window_violations": quality.date_window_violations,
    "loan_status_domain": quality.loan_status_domain,
    "completed_call_transcript": quality.completed_call_transcript,
    "missing_phone_warnings": quality.missing_phone_warnings,
    "orphan_call_loans": quality.orphan_call_loans,
    "numeric_coercibility": quality.numeric_coercibility,
    "npa_by_risk_category": analytics.npa_by_risk_category_query,
    "orphan_payments": analytics.orphan_payments_query,
    "duplicate_transaction_ids": analytics.duplicate_transaction_ids_query,
    "customer_contact_counts": analytics.customer_contact_counts_query,
    "manager_branch_summary": lambda spark, d: gold.manager_branch_summary(
        *(_silver(spark, d)[k] for k in ("loans_clean", "calls_analyzed", "payments_clean")),
        spark.read.parquet(f"{d}/agents.parquet"),
    ),
    "agent_assigned_loans": lambda spark, d: gold.agent_assigned_loans(
        _silver(spark, d)["loans_clean"],
        _silver(spark, d)["calls_analyzed"],
        spark.read.parquet(f"{d}/agents.parquet"),
        read_feed(spark, d, "crm"),
    ),
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(which)
    df = FRAMES[name](spark, tables_dir)
    columns = df.columns
    con = duck(tables_dir)
    assert_same(rows_of_spark(df, columns), rows_of_duck(con, REFERENCE_SQL[name], columns))
