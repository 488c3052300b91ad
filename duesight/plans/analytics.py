"""Collections analytics over silver: collections, bounce rates, risk, contact activity, roll rates.

Each analysis is a ``DataFrame -> DataFrame`` function plus a job of
``(spark, tables_dir)`` that reads the feeds and returns the result.
Aggregations run partial-then-final, joins meet pre-aggregated sides, and
per-customer or per-agent groupings never collect rows into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import (
    blank_as_null,
    is_blank,
    ratio_pct,
    strip,
    to_utc_timestamp,
    utc_date,
)
from duesight.functions.parse import ZONED_TS
from duesight.operators.latest import latest_version
from duesight.plans import gold
from duesight.plans.silver import (
    DEFAULT_AS_OF,
    VERSION_ORDER,
    build_silver,
    latest_feed_version,
    row_text,
    loan_fields,
    loans_clean,
    messages_clean,
    payments_clean,
)
from duesight.sources.tables import read_feed

MONEY_SUM = "decimal(25,2)"
UNKNOWN = "unknown"


def _money_sum(c):
    return F.coalesce(F.sum(c).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


# ------------------------------------------------------------- collections


def daily_collections(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per lender and payment day: payments, amount of any status, successful amount, bounces."""
    lenders = loans.select("loan_id", "lender_id")
    p = payments.filter(F.col("payment_date").isNotNull()).join(lenders, "loan_id", "left")
    return p.groupBy(
        F.coalesce("lender_id", F.lit(UNKNOWN)).alias("lender_id"), "payment_date"
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        _money_sum("amount").alias("total_amount"),
        _money_sum(F.when(F.col("payment_status") == "SUCCESS", F.col("amount"))).alias("successful_amount"),
        F.count_if(F.col("bounce_flag")).alias("bounced"),
    )


def bounce_rate_by_method(payments: DataFrame) -> DataFrame:
    """Per payment method (trimmed, upper-cased; blank is UNKNOWN): bounces and failures."""
    method = F.when(is_blank("payment_method"), F.lit("UNKNOWN")).otherwise(F.upper(strip("payment_method")))
    return (
        payments.groupBy(method.alias("payment_method"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("bounce_flag")).alias("bounced"),
            F.count_if(F.col("payment_status") == "FAILED").alias("failed"),
            _money_sum(F.when(F.col("bounce_flag"), F.col("amount"))).alias("bounced_amount"),
        )
        .withColumn("bounce_rate", ratio_pct("bounced", "payments"))
        .select("payment_method", "payments", "bounced", "failed", "bounce_rate", "bounced_amount")
    )


def loan_payment_history(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan, paid or not: payments by status, amount paid, last successful payment."""
    success = F.col("payment_status") == "SUCCESS"
    per_loan = (
        payments.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(success).alias("successful"),
            F.count_if(F.col("bounce_flag")).alias("bounced"),
            F.count_if(F.col("partial_pay_flag")).alias("partial"),
            _money_sum(F.when(success, F.col("amount"))).alias("amount_paid"),
            F.max(F.when(success, F.col("payment_date"))).alias("last_success_date"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return loans.select("loan_id", "principal_amount", "emi_amount").join(per_loan, "loan_id", "left").select(
        "loan_id",
        "principal_amount",
        "emi_amount",
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce("successful", zero).alias("successful"),
        F.coalesce("bounced", zero).alias("bounced"),
        F.coalesce("partial", zero).alias("partial"),
        F.coalesce("amount_paid", F.lit(0).cast(MONEY_SUM)).alias("amount_paid"),
        "last_success_date",
    )


def orphan_payments(payments: DataFrame, loan_feed: DataFrame) -> DataFrame:
    """Payments whose loan id is missing or names no loan of the loan feed (any version)."""
    known = loan_feed.select(F.col("loan_id").alias("_known")).distinct()
    p = payments.join(known, F.col("loan_id") == F.col("_known"), "left").filter(F.col("_known").isNull())
    return p.select(
        "payment_id",
        "loan_id",
        "customer_id",
        "amount",
        "payment_date",
        "payment_status",
        F.when(F.col("loan_id").isNull(), F.lit("missing_loan_id")).otherwise(F.lit("unknown_loan")).alias("reason"),
    )


def duplicate_transaction_ids(payments: DataFrame) -> DataFrame:
    """Gateway transaction ids carried by two or more distinct payments."""
    p = payments.select(
        "payment_id", "amount", F.when(~is_blank("transaction_id"), strip("transaction_id")).alias("transaction_id")
    ).filter(F.col("transaction_id").isNotNull())
    per_pair = p.groupBy("transaction_id", "payment_id").agg(F.sum("amount").alias("_amount"))
    counts = per_pair.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("payments"))
    shared = per_pair.join(counts.filter(F.col("payments") > 1), "transaction_id")
    # Only ids shared by several payments reach this step; each row lists that id's payments.
    return shared.groupBy("transaction_id", "payments").agg(
        F.array_sort(F.collect_list("payment_id")).alias("payment_ids"),
        F.sum("_amount").cast(MONEY_SUM).alias("total_amount"),
    )


def npa_by_risk_category(loans: DataFrame, crm_feed: DataFrame) -> DataFrame:
    """Per borrower risk category (latest CRM record; missing is 'unknown'): NPA loans and principal."""
    risk = gold.latest_customer_names(crm_feed).select(
        F.col("customer_id").alias("borrower_id"),
        F.when(~is_blank("risk_category"), F.lower(strip("risk_category"))).alias("risk_category"),
    )
    l = loans.join(risk, "borrower_id", "left").withColumn(
        "risk_category", F.coalesce("risk_category", F.lit(UNKNOWN))
    )
    return (
        l.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("npa_flag")).alias("npa_loans"),
            _money_sum("principal_amount").alias("principal"),
            _money_sum(F.when(F.col("npa_flag"), F.col("principal_amount"))).alias("npa_principal"),
        )
        .withColumn("npa_rate", ratio_pct("npa_loans", "loans"))
        .select("risk_category", "loans", "npa_loans", "npa_rate", "principal", "npa_principal")
    )


# ---------------------------------------------------------- contact activity


def message_delivery_funnel(messages: DataFrame) -> DataFrame:
    """Per channel and day: sent, delivered, read, failed, pending and sent outside business hours."""
    m = messages.filter(F.col("sent_time").isNotNull())
    channel = F.when(is_blank("channel"), F.lit("UNKNOWN")).otherwise(F.upper(strip("channel")))
    status = strip("delivery_status")
    return m.groupBy(channel.alias("channel"), utc_date("sent_time").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(status.isin("DELIVERED", "READ")).alias("delivered"),
        F.count_if(status == "READ").alias("read"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "PENDING").alias("pending"),
        F.count_if(~F.col("within_business_hours")).alias("outside_hours"),
    )


def zulu_date(c: str):
    """UTC date of a 'yyyy-MM-ddTHH:mm:ssZ' time stamp; anything else gives NULL."""
    txt = strip(c)
    ts = F.when(txt.rlike(ZONED_TS) & txt.endswith("Z"), F.try_to_timestamp(txt, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    return utc_date(ts)


def latest_reminders(tts_feed: DataFrame) -> DataFrame:
    """One row per reminder: the latest load of each tts id (repeats are reloads)."""
    return latest_version(tts_feed, ["tts_id"], ["ingested_at", "source_file", row_text(tts_feed)])


def tts_delivery_summary(tts_feed: DataFrame) -> DataFrame:
    """Per language and delivery day: reminders, delivered, failed, pending."""
    r = latest_reminders(tts_feed)
    language = F.when(is_blank("language"), F.lit(UNKNOWN)).otherwise(F.lower(strip("language")))
    status = F.lower(strip("status"))
    return r.groupBy(language.alias("language"), zulu_date("delivery_time").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("reminders"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "pending").alias("pending"),
    )


def customer_contact_counts(calls: DataFrame, messages: DataFrame, tts_feed: DataFrame) -> DataFrame:
    """Per customer and day: calls, messages, reminders and all contacts.

    The three channels are projected to (customer, day, kind) and unioned, so
    one aggregation counts them all.
    """
    c = calls.select("customer_id", utc_date("call_start_time").alias("contact_date"), F.lit(1).alias("k"))
    m = messages.select("customer_id", utc_date("sent_time").alias("contact_date"), F.lit(2).alias("k"))
    r = latest_reminders(tts_feed).select(
        "customer_id", zulu_date("delivery_time").alias("contact_date"), F.lit(3).alias("k")
    )
    allc = (
        c.unionByName(m)
        .unionByName(r)
        .filter(~is_blank("customer_id") & F.col("contact_date").isNotNull())
    )
    return allc.groupBy("customer_id", "contact_date").agg(
        F.count_if(F.col("k") == 1).alias("calls"),
        F.count_if(F.col("k") == 2).alias("messages"),
        F.count_if(F.col("k") == 3).alias("reminders"),
        F.count(F.lit(1)).alias("contacts"),
    )


def contact_hour_compliance(calls: DataFrame) -> DataFrame:
    """Per agent and day: calls, calls outside 08:00-19:59 UTC, their share and the first one."""
    c = calls.filter(F.col("call_start_time").isNotNull())
    outside = ~F.col("is_within_hours")
    return (
        c.groupBy(
            F.coalesce("agent_id", F.lit("unassigned")).alias("agent_id"),
            utc_date("call_start_time").alias("call_date"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.count_if(outside).alias("outside_hours"),
            F.min(F.when(outside, F.col("call_start_time"))).alias("first_outside_at"),
        )
        .withColumn("outside_pct", ratio_pct("outside_hours", "total_calls"))
        .select("agent_id", "call_date", "total_calls", "outside_hours", "outside_pct", "first_outside_at")
    )


def followup_due_loans(loans: DataFrame, calls: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active loans never called, or last called more than 24 hours before the clock."""
    per_loan = (
        calls.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.max("call_start_time").alias("last_call_at"), F.count(F.lit(1)).alias("calls_total"))
    )
    cutoff = F.lit(as_of) - F.expr("INTERVAL 24 HOURS")
    l = loans.filter(F.col("loan_status") == "ACTIVE").join(per_loan, "loan_id", "left")
    return l.filter(F.col("last_call_at").isNull() | (F.col("last_call_at") < cutoff)).select(
        "loan_id",
        "borrower_id",
        "dpd_days",
        "loan_aging_bucket",
        "last_call_at",
        F.coalesce("calls_total", F.lit(0).cast("bigint")).alias("calls_total"),
    )


# ------------------------------------------------------------- roll rates

QUARTER_MONTH_ENDS = (dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31))


def bucket_roll_rates(loan_feed: DataFrame, month_ends: Sequence[dt.date] = QUARTER_MONTH_ENDS) -> DataFrame:
    """How loans move between aging buckets from one month end to the next.

    Each loan version is tagged with every month end whose close it precedes
    (a short literal list, so each row becomes at most len(month_ends) rows);
    the latest version per (loan, month end) is the loan's state then, with
    days past due counted to that month end.
    """
    ends = sorted(month_ends)
    closes = F.array(
        *[
            F.struct(
                F.lit(e).alias("month_end"),
                F.lit(dt.datetime.combine(e, dt.time(23, 59, 59), dt.timezone.utc)).alias("close"),
            )
            for e in ends
        ]
    )
    eligible = F.filter(closes, lambda x: F.col("_etl_loaded_at") <= x["close"])
    tagged = loan_feed.withColumn("_end", F.explode(eligible)).withColumn("month_end", F.col("_end.month_end")).drop("_end")
    states = latest_version(tagged, ["loan_id", "month_end"], [*VERSION_ORDER, row_text(loan_feed)])
    buckets = loan_fields(states, F.col("month_end"), keep=("month_end",)).select(
        "loan_id", "month_end", "loan_aging_bucket"
    )
    if len(ends) < 2:
        raise ValueError("roll rates need at least two month ends")
    nxt = F.create_map(*[x for a, b in zip(ends, ends[1:]) for x in (F.lit(a), F.lit(b))])
    start = buckets.select(
        "loan_id",
        F.col("month_end").alias("from_month_end"),
        nxt[F.col("month_end")].alias("to_month_end"),
        F.col("loan_aging_bucket").alias("from_bucket"),
    ).filter(F.col("to_month_end").isNotNull())
    end = buckets.select(
        "loan_id", F.col("month_end").alias("to_month_end"), F.col("loan_aging_bucket").alias("to_bucket")
    )
    moves = start.join(end, ["loan_id", "to_month_end"])
    counts = moves.groupBy("from_month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    totals = counts.groupBy("from_month_end", "from_bucket").agg(F.sum("loans").alias("_from_total"))
    return counts.join(totals, ["from_month_end", "from_bucket"]).select(
        "from_month_end", "from_bucket", "to_bucket", "loans", ratio_pct("loans", "_from_total").alias("share")
    )


# ------------------------------------------------ collection effectiveness


def agent_contact_effectiveness(calls: DataFrame, payments: DataFrame, window_days: int = 3) -> DataFrame:
    """Per agent and week: calls, and calls followed by a successful payment on the same loan.

    A call counts as followed when the loan has a payment with status
    SUCCESS dated from the call's UTC day to ``window_days`` days after it.
    Each call expands to its ``window_days + 1`` candidate days and meets the
    distinct (loan, day) pairs of successful payments in an equi-join, so
    calls and payments of a busy loan are never paired one by one.
    """
    c = calls.filter(
        F.col("agent_id").isNotNull() & F.col("loan_id").isNotNull() & F.col("call_start_time").isNotNull()
    ).select("call_id", "agent_id", "loan_id", utc_date("call_start_time").alias("call_date"))
    paid_days = (
        payments.filter((F.col("payment_status") == "SUCCESS") & F.col("loan_id").isNotNull())
        .select("loan_id", F.col("payment_date").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    offsets = F.sequence(F.lit(0), F.lit(window_days))
    candidate = c.select(
        "call_id", "loan_id", F.explode(F.transform(offsets, lambda k: F.date_add("call_date", k))).alias("day")
    )
    followed = candidate.join(paid_days, ["loan_id", "day"], "left_semi").select("call_id").distinct()
    flagged = c.join(followed.withColumn("_followed", F.lit(True)), "call_id", "left")
    return (
        flagged.groupBy("agent_id", F.date_trunc("week", "call_date").cast("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.coalesce("_followed", F.lit(False))).alias("followed_by_payment"),
        )
        .withColumn("effectiveness_pct", ratio_pct("followed_by_payment", "calls"))
    )


# ------------------------------------------------------ header variants


def header_canonicalisation(call_feed: DataFrame, message_feed: DataFrame) -> DataFrame:
    """Per input row and canonical field, the value chosen among the header variants."""

    def pick(df: DataFrame, first: str, second: str | None):
        a = F.col(first) if first in df.columns else F.lit(None).cast("string")
        if second is None:
            return blank_as_null(a)
        b = F.col(second) if second in df.columns else F.lit(None).cast("string")
        return F.when(~is_blank(a), a).otherwise(blank_as_null(b))

    calls = call_feed.select(
        F.lit("calls").alias("feed"),
        F.col("call_id").alias("row_id"),
        F.lit("call_duration_sec").alias("field"),
        pick(call_feed, "call_duration_sec", "duration_seconds").alias("value"),
    )
    fields = F.array(
        F.struct(F.lit("message_body").alias("field"), pick(message_feed, "message_body", "message_text").alias("value")),
        F.struct(F.lit("sent_time").alias("field"), pick(message_feed, "sent_time", None).alias("value")),
    )
    messages = message_feed.select(
        F.lit("messages").alias("feed"), F.col("message_id").alias("row_id"), F.explode(fields).alias("f")
    ).select("feed", "row_id", F.col("f.field").alias("field"), F.col("f.value").alias("value"))
    return calls.unionByName(messages)


# ----------------------------------------------------------------------- jobs


def daily_collections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_silver(spark, tables_dir)
    return daily_collections(s["payments_clean"], s["loans_clean"])


def bounce_rate_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans = loans_clean(read_feed(spark, tables_dir, "loans"))
    p = payments_clean(read_feed(spark, tables_dir, "payments"), loans, keep=("payment_method",))
    return bounce_rate_by_method(p)


def loan_payment_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_silver(spark, tables_dir)
    return loan_payment_history(s["loans_clean"], s["payments_clean"])


def orphan_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_silver(spark, tables_dir)
    return orphan_payments(s["payments_clean"], read_feed(spark, tables_dir, "loans"))


def duplicate_transaction_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans = loans_clean(read_feed(spark, tables_dir, "loans"))
    p = payments_clean(read_feed(spark, tables_dir, "payments"), loans, keep=("transaction_id",))
    return duplicate_transaction_ids(p)


def npa_by_risk_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans = loans_clean(read_feed(spark, tables_dir, "loans"))
    return npa_by_risk_category(loans, read_feed(spark, tables_dir, "crm"))


def message_delivery_funnel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_delivery_funnel(messages_clean(read_feed(spark, tables_dir, "messages")))


def tts_delivery_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tts_delivery_summary(read_feed(spark, tables_dir, "tts"))


def customer_contact_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_feed_version(read_feed(spark, tables_dir, "calls"), "call_id")
    calls = latest.select("customer_id", to_utc_timestamp("call_start_time").alias("call_start_time"))
    messages = messages_clean(read_feed(spark, tables_dir, "messages"))
    return customer_contact_counts(calls, messages, read_feed(spark, tables_dir, "tts"))


def contact_hour_compliance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contact_hour_compliance(build_silver(spark, tables_dir)["calls_analyzed"])


def followup_due_loans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_silver(spark, tables_dir)
    return followup_due_loans(s["loans_clean"], s["calls_analyzed"])


def bucket_roll_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucket_roll_rates(read_feed(spark, tables_dir, "loans"))


def agent_contact_effectiveness_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = build_silver(spark, tables_dir)
    return agent_contact_effectiveness(s["calls_analyzed"], s["payments_clean"])


def header_canonicalisation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_canonicalisation(read_feed(spark, tables_dir, "calls"), read_feed(spark, tables_dir, "messages"))
