"""One profile per customer: who they are, what they owe and paid, and how often they were contacted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import blank_as_null, is_blank, strip
from duesight.operators.latest import latest_version
from duesight.plans.analytics import customer_contact_counts_query
from duesight.plans.silver import DEFAULT_AS_OF_DATE, build_silver
from duesight.sources import store
from duesight.sources.tables import read_feed

MONEY = "decimal(25,2)"
CONTACT_DAYS = 30


def contact_details(crm_feed: DataFrame) -> DataFrame:
    """Name, phone and risk from each customer's latest record; ties go by the stored columns from left to right."""
    order = ["last_updated", "_etl_loaded_at", "updated_at", F.struct(*crm_feed.columns)]
    return latest_version(crm_feed, ["customer_id"], order).select(
        "customer_id", blank_as_null("name").alias("name"), blank_as_null("phone_number").alias("phone_number"),
        F.lower(strip(blank_as_null("risk_category"))).alias("risk_category"),
    )


def loan_position(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans, arrears and payments per borrower. Payments are summed per loan first, so each loan counts once."""
    success = F.col("payment_status") == "SUCCESS"
    paid = payments.filter("loan_id is not null").groupBy("loan_id").agg(
        F.sum(F.when(success, F.col("amount").cast(MONEY))).alias("amount_paid"),
        F.max(F.when(success, F.col("payment_date"))).alias("last_success_date"),
        F.count_if("bounce_flag").alias("bounced"),
    )
    is_open = F.coalesce(F.col("loan_status") != "CLOSED", F.lit(True))
    return loans.join(paid, "loan_id", "left").groupBy(F.col("borrower_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(is_open).alias("open_loans"),
        F.sum(F.when(is_open, F.col("overdue_amount").cast(MONEY))).alias("overdue_amount"),
        F.max(F.when(is_open, F.col("dpd_days"))).alias("worst_dpd_days"), F.bool_or("npa_flag").alias("has_npa"),
        F.sum("amount_paid").alias("amount_paid"), F.max("last_success_date").alias("last_success_date"), F.sum("bounced").alias("bounced"),
    )


def contact_summary(contacts: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Contacts of the last 30 days and the date of the last one; later dates only make the customer known."""
    day, date = F.lit(as_of_date), F.col("contact_date")
    return contacts.groupBy("customer_id").agg(
        F.sum(F.when((date <= day) & (date > F.date_sub(day, CONTACT_DAYS)), F.col("contacts"))).alias("contacts_30d"),
        F.max(F.when(date <= day, date)).alias("last_contact_date"),
    )


def customer_profiles(
    crm_feed: DataFrame, loans: DataFrame, payments: DataFrame, contacts: DataFrame, as_of_date: dt.date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Every customer of any source, once. Each source holds one row per customer by then, so one grouping joins them all."""
    parts = [contact_details(crm_feed), loan_position(loans, payments), contact_summary(contacts, as_of_date)]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    whole = together.filter(~is_blank("customer_id")).groupBy("customer_id").agg(
        *(F.max(c).alias(c) for c in together.columns if c != "customer_id")
    )
    none = {"loans": 0, "open_loans": 0, "worst_dpd_days": 0, "has_npa": False, "bounced": 0, "contacts_30d": 0}
    money = {c: F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY)) for c in ("overdue_amount", "amount_paid")}
    return whole.fillna(none).withColumns(money).select(
        "customer_id", "name", "phone_number", "risk_category", "loans", "open_loans", "overdue_amount", "worst_dpd_days",
        "has_npa", "amount_paid", "last_success_date", "bounced", "contacts_30d", "last_contact_date",
    )


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile of every customer and return it."""
    silver = build_silver(spark, tables_dir)
    contacts = customer_contact_counts_query(spark, tables_dir)
    profiles = customer_profiles(read_feed(spark, tables_dir, "crm"), silver["loans_clean"], silver["payments_clean"], contacts)
    return store.table(spark, store.source_tag(tables_dir), "gold", "customer_360").write_and_read(profiles)
