"""Which contact each successful payment followed: a call, a message or a reminder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import is_blank, to_utc_timestamp, utc_date
from duesight.plans.analytics import latest_reminders, zulu_date
from duesight.plans.silver import latest_feed_version, loans_clean, messages_clean, payments_clean
from duesight.sources import store
from duesight.sources.tables import read_feed

DAYS = 7
# Of contacts at the same time the first of these counts.
CHANNELS = ("call", "message", "reminder")


def contacts(calls: DataFrame, messages: DataFrame, tts_feed: DataFrame) -> DataFrame:
    """customer_id, day, at, rank (of the channel), channel and id of every contact with a customer and a time."""
    reminders = latest_reminders(tts_feed).filter(zulu_date("delivery_time").isNotNull())
    each = (
        calls.select("customer_id", F.col("call_start_time").alias("at"), F.col("call_id").alias("id")),
        messages.select("customer_id", F.col("sent_time").alias("at"), F.col("message_id").alias("id")),
        reminders.select("customer_id", to_utc_timestamp("delivery_time").alias("at"), F.col("tts_id").alias("id")),
    )
    named = [df.withColumns({"channel": F.lit(name), "rank": F.lit(-i)}) for i, (name, df) in enumerate(zip(CHANNELS, each))]
    found = reduce(DataFrame.unionByName, named).withColumn("day", utc_date("at"))
    return found.filter(~is_blank("customer_id") & F.col("day").isNotNull())


def credited_payments(payments: DataFrame, contacts: DataFrame, days: int = DAYS) -> DataFrame:
    """Every successful, dated payment with the last contact in the ``days`` before it, or channel 'none'.

    Contacts are first reduced to the last one of a customer and day, and payments to
    their customer and date, so a customer with many of both costs no more pairs than days.
    """
    paid = payments.filter("payment_status = 'SUCCESS' and payment_date is not null")
    paid = paid.select("payment_id", "customer_id", "payment_date", "amount")
    last = contacts.groupBy("customer_id", "day").agg(F.max(F.struct("at", "rank", "id", "channel")).alias("last"))
    dates = paid.select("customer_id", "payment_date").filter("customer_id is not null").distinct()
    window = dates.withColumn("day", F.explode(F.sequence(F.date_sub("payment_date", days), F.col("payment_date"))))
    before = window.join(last, ["customer_id", "day"]).groupBy("customer_id", "payment_date").agg(F.max("last").alias("last"))
    return paid.join(before, ["customer_id", "payment_date"], "left").select(
        "payment_id", "customer_id", "payment_date", "amount",
        F.coalesce("last.channel", F.lit("none")).alias("channel"), F.col("last.id").alias("contact_id"), F.col("last.at").alias("contact_time"),
    )


def channel_totals(credited: DataFrame) -> DataFrame:
    """Payments and amount per channel and month."""
    month = F.trunc("payment_date", "month").alias("month")
    return credited.groupBy("channel", month).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def payment_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the credited payments and the totals of each channel; return the payments."""
    feed = lambda name: read_feed(spark, tables_dir, name)
    calls = latest_feed_version(feed("calls"), "call_id").select("call_id", "customer_id", to_utc_timestamp("call_start_time").alias("call_start_time"))
    found = contacts(calls, messages_clean(feed("messages")), feed("tts"))
    gold = lambda name: store.table(spark, store.source_tag(tables_dir), "gold", name)
    credited = gold("payment_attribution").write_and_read(credited_payments(payments_clean(feed("payments"), loans_clean(feed("loans"))), found))
    gold("channel_collections").write(channel_totals(credited))
    return credited
