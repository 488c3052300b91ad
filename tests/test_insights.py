"""Vintages and credited contacts against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from duesight.plans import attribution, silver, vintages
from duesight.sources.tables import read_feed


def test_vintages_equal_the_loan_book_of_each_month_end(spark, odd):
    feed = read_feed(spark, odd, "loans")
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for end in vintages.MONTH_ENDS:
        known = feed.filter(F.col("_etl_loaded_at") < F.lit(dt.datetime.combine(end + dt.timedelta(1), dt.time(), dt.timezone.utc)))
        for r in silver.loans_clean(known, end).collect():
            day = r.disbursement_date
            group = want[day and day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1), r.lender_id or "unknown", end]
            bad = bool(r.npa_flag)
            for i, value in enumerate((1, r.principal_amount, bad, r.principal_amount * bad)):
                group[i] += value
    rows = vintages.vintage_performance_query(spark, odd).collect()
    assert {(r.vintage, r.lender_id, r.month_end): [r.loans, r.principal, r.npa_loans, r.npa_principal] for r in rows} == dict(want)
    for r in rows:
        assert (r.months_on_book is None) == (r.vintage is None)
        assert abs(r.npa_principal_pct - (100 * float(r.npa_principal) / float(r.principal) if r.principal else 0)) < 1e-9
    ages = {(r.vintage, r.month_end): r.months_on_book for r in rows}
    assert ages.get((dt.date(2025, 10, 1), dt.date(2026, 1, 31)), 3) == 3


def test_payments_go_to_the_last_contact_before_them(spark):
    rng = random.Random(5)
    time = lambda: dt.datetime(2026, 1, rng.randint(1, 28), rng.choice([0, 12, 23]), tzinfo=dt.timezone.utc)
    who = lambda: rng.choice(["C1", "C2", "C3", None])
    touch = [(who(), time(), f"{kind}{i}", kind) for kind in attribution.CHANNELS for i in range(25)]
    pays = [(f"P{i}", who(), time().date() if i % 9 else None, Decimal(i), "SUCCESS" if i % 5 else "FAILED") for i in range(80)]
    frame = lambda kind, key, at: spark.createDataFrame([x[:3] for x in touch if x[3] == kind], f"customer_id string, {at} timestamp, {key} string")
    tts = frame("reminder", "tts_id", "t").select(
        "customer_id", "tts_id", F.date_format("t", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("delivery_time"),
        F.lit("m").alias("message_text"), F.lit("en").alias("language"), F.lit("x").alias("status"), F.lit("f").alias("source_file"), F.current_timestamp().alias("ingested_at"),
    )
    found = attribution.contacts(frame("call", "call_id", "call_start_time"), frame("message", "message_id", "sent_time"), tts)
    payments = spark.createDataFrame(pays, "payment_id string, customer_id string, payment_date date, amount decimal(15,2), payment_status string")
    rows = attribution.credited_payments(payments, found).collect()
    want = {}
    for key, customer, day, _, status in pays:
        if status == "SUCCESS" and day:
            near = [t for t in touch if customer and t[0] == customer and 0 <= (day - t[1].date()).days <= 7]
            best = max(near, key=lambda t: (t[1], -attribution.CHANNELS.index(t[3]), t[2]), default=None)
            want[key] = (best[3], best[2]) if best else ("none", None)
    assert len(rows) == len(want) and {r.payment_id: (r.channel, r.contact_id) for r in rows} == want
    assert sum(r.payments for r in attribution.channel_totals(attribution.credited_payments(payments, found)).collect()) == len(want)


def test_every_successful_payment_is_listed_once(spark, odd):
    rows = attribution.payment_attribution(spark, odd)
    paid = silver.build_silver(spark, odd)["payments_clean"].filter("payment_status = 'SUCCESS' and payment_date is not null")
    assert rows.count() == rows.select("payment_id").distinct().count() == paid.count()
    assert rows.filter("channel <> 'none'").count() > 0
