"""Customer profiles, dashboard answers and payment scores."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from duesight.plans import customers, dashboards, gold, likelihood, reports
from duesight.plans.silver import build_silver, loans_clean
from duesight.sources import store
from duesight.sources.tables import read_feed, read_table
from tests.compare import norm


def day(month, d):
    return dt.date(2026, month, d)


def test_profile_counts_each_loan_once(spark):
    crm_schema = "customer_id string, name string, phone_number string, risk_category string, last_updated timestamp, _etl_loaded_at timestamp, updated_at timestamp"
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    crm = [("C1", "Old", "+1", "low", t, t, t), ("C1", "New", " ", " HIGH ", t + dt.timedelta(1), t, t), (" ", "x", "x", "x", t, t, t)]
    loans = [("L1", "C1", "ACTIVE", 40, False, Decimal(100)), ("L2", "C1", "CLOSED", 0, True, Decimal(900)), ("L3", "C2", None, 5, False, Decimal(-7)), ("L4", None, "NPA", 9, True, Decimal(1))]
    paid = [("L1", "SUCCESS", Decimal(10), day(2, 1), False), ("L1", "SUCCESS", Decimal(20), day(3, 1), False), ("L1", "BOUNCED", Decimal(5), day(3, 2), True), ("L2", "SUCCESS", Decimal(3), day(1, 1), False)]
    contacts = [("C1", day(3, 2), 2), ("C1", day(3, 1), 5), ("C3", day(4, 2), 1)]
    found = customers.customer_profiles(
        spark.createDataFrame(crm, crm_schema),
        spark.createDataFrame(loans, "loan_id string, borrower_id string, loan_status string, dpd_days int, npa_flag boolean, overdue_amount decimal(15,2)"),
        spark.createDataFrame(paid, "loan_id string, payment_status string, amount decimal(15,2), payment_date date, bounce_flag boolean"),
        spark.createDataFrame(contacts, "customer_id string, contact_date date, contacts long"),
    )
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "C1": ("New", None, "high", 2, 1, Decimal(100), 40, True, Decimal(33), day(3, 1), 1, 2, day(3, 2)),
        "C2": (None, None, None, 1, 1, Decimal(-7), 5, False, Decimal(0), None, 0, 0, None),
        "C3": (None, None, None, 0, 0, Decimal(0), 0, False, Decimal(0), None, 0, 0, None),
    }


def test_profiles_cover_all_loans_and_payments(spark, sf01):
    profiles = customers.customer_360(spark, sf01)
    silver = build_silver(spark, sf01)
    owned = silver["loans_clean"].filter("borrower_id is not null")
    paid = silver["payments_clean"].filter("payment_status = 'SUCCESS'").join(owned, "loan_id", "left_semi")
    assert profiles.agg(F.sum("loans")).first()[0] == owned.count()
    assert profiles.agg(F.sum("amount_paid")).first()[0] == paid.agg(F.sum("amount")).first()[0]
    assert profiles.count() == profiles.select("customer_id").distinct().count()


def test_every_dashboard_answer_comes_from_its_report(spark, sf01, monkeypatch):
    marts = dashboards.publish_served_marts(spark, sf01)
    monkeypatch.setattr(dashboards, "build_silver", None)  # no answer may go back to the feeds
    answers = {(r.endpoint, r.id): json.loads(r.response) for r in dashboards.dashboard_answers(marts).collect()}
    silver, agents = build_silver(spark, sf01), read_table(spark, sf01, "agents")
    lender_mart = gold.lender_portfolio_summary(silver["loans_clean"], silver["payments_clean"])
    plain = lambda r, drop=(): {k: float(v) if isinstance(v, Decimal) else norm(v) for k, v in r.asDict().items() if k not in drop}
    close = lambda a, b: {k: norm(v) for k, v in a.items()} == {k: norm(v) for k, v in b.items()}

    totals = {r.lender_id: plain(r, ("total_loans", "npa_amount", "collected_today")) for r in reports.portfolio_totals(lender_mart).collect()}
    for r in reports.bucket_principal_map(lender_mart).collect():
        answer = answers["lender/portfolio-summary", r.lender_id]
        assert answer.pop("bucket_breakdown") == {k: float(v) for k, v in r.principal_by_bucket.items()}
        assert close(answer, totals[r.lender_id])
    alerts = [plain(r, ("rank",)) for r in reports.npa_alerts(silver["loans_clean"]).orderBy("rank").collect()]
    assert alerts and all(map(close, answers["lender/npa-alerts", ""]["alerts"], alerts))
    branches = {r.branch_id for r in reports.branch_day_summary(marts["branch_cards"].limit(0).withColumnsRenamed({"calls_made": "total_calls_made", "target_pct": "target_achievement_pct"}), agents).collect()}
    cards = {key: a for (endpoint, key), a in answers.items() if endpoint == "manager/branch-summary"}
    assert set(cards) == branches and all("avg_call_duration" not in a for a in cards.values())
    top = {}
    for r in reports.top_branch_agents(silver["calls_analyzed"], agents).orderBy("rank").collect():
        top.setdefault(r.branch_id, []).append(r.agent_id)
    assert all([x["agent_id"] for x in a["top_agents"]] == top.get(key, []) for key, a in cards.items())
    leaders = answers["hr/performance", ""]["agents"]
    assert len(leaders) == 50 and leaders == sorted(leaders, key=lambda x: (-x["total_calls"], x["agent_id"] or ""))
    assert sum(endpoint == "agent/assigned-loans" for endpoint, _ in answers) == marts["agent_assigned_loans"].select("agent_id").distinct().count()


def test_payment_scores_order_loans_and_ignore_later_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    scored = likelihood.payment_likelihood(spark, folder)
    loans = read_feed(spark, folder, "loans")
    then = loans_clean(loans.filter(F.col("_etl_loaded_at") <= F.lit(likelihood.CUT_OFF)), likelihood.CUT_OFF.date())
    assert scored.count() == then.filter("coalesce(loan_status, '') <> 'CLOSED'").count()
    assert scored.filter("score is null or score < 0 or score > 1").isEmpty()
    source = store.source_tag(folder)
    quality = store.table(spark, source, "reports", "payment_likelihood").read().first()
    assert quality.right_order >= 0.55 and quality.loans == scored.count()
    models = store.workspace(spark, source, "models", "payment_likelihood")
    (version,) = [n for n in store.list_names(spark, models) if not n.endswith("-examples")]
    assert PipelineModel.load(f"{models}/{version}").stages

    feeds = {n: read_feed(spark, folder, n) for n in ("loans", "payments", "calls", "messages")}
    cut = {n: f.filter(F.col("_etl_loaded_at") <= F.lit(likelihood.CUT_OFF)) for n, f in feeds.items()}
    alone = likelihood.score_loans(cut, likelihood.CUT_OFF, str(tmp_path / "model"))
    both = alone.withColumnRenamed("score", "alone").join(scored, "loan_id")
    assert both.count() == scored.count() and both.filter("abs(score - alone) > 1e-6").isEmpty()


def test_right_order_share_counts_ties_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, False)]  # pairs won: 3 + 1.5 of 6
    assert likelihood.right_order_share(spark.createDataFrame(rows, "score double, paid boolean")).first().right_order == 0.75
