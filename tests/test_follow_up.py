"""Tomorrow's calls and promises to pay, on made-up loans and calls."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from duesight.plans import call_plan, promises
from duesight.plans.analytics import followup_due_loans
from duesight.plans.silver import DEFAULT_AS_OF, build_silver
from duesight.sources.tables import read_table

LOANS = "loan_id string, borrower_id string, loan_status string, dpd_days int, loan_aging_bucket string, overdue_amount decimal(15,2)"
CALLS = "call_id string, loan_id string, agent_id string, call_start_time timestamp"


def utc(day, hour=12):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def check_plan(plan, due, agents):
    assert sorted(r.loan_id for r in plan) == sorted(due)
    shared = Counter({a: 0 for a in agents}) + Counter()
    counts = {a: 0 for a in agents} | dict(shared + Counter(r.agent_id for r in plan if r.known_agent is None))
    assert max(counts.values()) - min(counts.values()) <= 1
    for agent in {r.agent_id for r in plan}:
        own = sorted((r for r in plan if r.agent_id == agent), key=lambda r: (-r.dpd_days, -r.overdue_amount, r.loan_id))
        assert [r.call_rank for r in own] == list(range(1, len(own) + 1))


def test_calls_go_to_the_last_known_agent_or_are_shared_out(spark):
    rng = random.Random(4)
    loans = [(f"L{i:03}", "C", "ACTIVE" if i % 5 else "CLOSED", rng.choice([0, 5, 40]), "x", Decimal(rng.randint(-5, 9))) for i in range(300)]
    calls = [(f"K{i:03}", f"L{rng.randrange(60):03}", rng.choice(["A1", "A2", "A9", None]), rng.choice([None, utc(rng.randint(1, 29))])) for i in range(200)]
    agents = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "agent_id string")
    plan = call_plan.ranked_calls(call_plan.next_day_calls(spark.createDataFrame(loans, LOANS), spark.createDataFrame(calls, CALLS), agents)).collect()
    check_plan(plan, [x[0] for x in loans if x[2] == "ACTIVE"], ["A1", "A2", "A3"])
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    for r in plan:
        own = [c for c in calls if c[1] == r.loan_id and c[2] in ("A1", "A2", "A3")]
        assert r.known_agent == (max(own, key=lambda c: (c[3] or early, c[0]))[2] if own else None)


def test_call_plan_covers_every_due_loan(spark, sf01):
    plan = call_plan.next_day_call_plan(spark, sf01).collect()
    silver = build_silver(spark, sf01)
    due = followup_due_loans(silver["loans_clean"], silver["calls_analyzed"], DEFAULT_AS_OF)
    check_plan(plan, [r.loan_id for r in due.select("loan_id").collect()], [r.agent_id for r in read_table(spark, sf01, "agents").collect()])


def test_promises_are_read_from_the_last_fitting_sentence(spark):
    texts = {
        "a": "Promised to pay rupees 900. He AGREED to pay rupees 1,500.50 tomorrow. Bye.",
        "b": "The cheque will be deposited by the end of the week",
        "c": "Agreed to pay soon, 3 times asked; in rupees about 70, then 80.",
        "d": "Will call again. Tomorrow.",
        "e": "promised to pay tomorrow",
        "f": None,
    }
    calls = [(k, "L", "A", None if k == "e" else utc(18, 23), text) for k, text in texts.items()]  # 18 March 2026 is a Wednesday
    found = promises.promised(spark.createDataFrame(calls, f"{CALLS}, transcript string")).collect()
    expected = {("a", Decimal("1500.50"), 19), ("b", None, 22), ("c", Decimal("70.00"), 25)}
    assert {(r.call_id, r.amount, r.due_date.day) for r in found} == expected


def test_kept_promises_by_hand(spark):
    day = lambda d: dt.date(2026, 3, d)
    made = [
        ("a", "L1", "A1", day(10), Decimal(100), day(17)),  # 60 + 40 in time: kept
        ("b", "L1", "A1", day(12), Decimal(100), day(19)),  # only 40 after the call: broken
        ("c", "L1", None, day(10), None, day(11)),  # any payment will do: kept, and counts for 'a' too
        ("d", "L2", "A1", day(10), None, day(17)),  # a failed and an empty payment: broken
        ("e", "L1", "A2", day(28), Decimal(1), dt.date(2026, 4, 4)),  # not due yet
        ("f", None, "A1", day(10), None, day(17)),  # no loan: broken
    ]
    paid = [("L1", "SUCCESS", day(10), Decimal(60)), ("L1", "SUCCESS", day(17), Decimal(40)), ("L1", "SUCCESS", day(9), Decimal(500)),
            ("L2", "FAILED", day(11), Decimal(90)), ("L2", "SUCCESS", day(11), Decimal(0)), (None, "SUCCESS", day(11), Decimal(9))]
    rows = spark.createDataFrame(made, "call_id string, loan_id string, agent_id string, call_date date, amount decimal(25,2), due_date date")
    payments = spark.createDataFrame(paid, "loan_id string, payment_status string, payment_date date, amount decimal(15,2)")
    kept = promises.with_kept(rows, payments)
    assert {r.call_id for r in kept.filter("kept").collect()} == {"a", "c"}
    agents = spark.createDataFrame([("A1", "Ann", "B1"), ("A2", "Ben", "B1")], "agent_id string, name string, branch_id string")
    shares = {(r.branch_id, r.agent_id): tuple(r)[2:] for r in promises.kept_shares(kept, agents).collect()}
    assert shares == {("B1", "A1"): (4, 4, 1, 25.0, 25.0), ("B1", "A2"): (1, 0, 0, None, 25.0), ("unknown", "unknown"): (1, 1, 1, 100.0, 100.0)}


def test_promises_of_the_bundled_feeds(spark, sf01):
    shares = promises.promise_to_pay_tracking(spark, sf01)
    total = shares.agg(F.sum("promises"), F.sum("due"), F.sum("kept")).first()
    assert total[0] > total[1] > total[2] > 0
