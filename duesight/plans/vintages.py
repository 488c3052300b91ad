"""How loans of each disbursement quarter turn non-performing as they age."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.functions import utc_date
from duesight.operators.latest import latest_version
from duesight.plans.silver import VERSION_ORDER, loan_fields, row_text
from duesight.sources.tables import read_feed

MONTH_ENDS = (dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31))


def loans_at_month_ends(loan_feed: DataFrame, month_ends: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """Silver loans as they stood at each month end, from the versions loaded by then."""
    known = F.filter(F.array(*map(F.lit, month_ends)), lambda end: end >= utc_date("_etl_loaded_at"))
    # The first month end that knows a version; of each loan's versions between two ends only one can matter.
    versions = loan_feed.withColumn("ends", known).withColumn("first_end", F.array_min("ends")).filter("first_end is not null")
    order = [*VERSION_ORDER, row_text(loan_feed)]
    versions = latest_version(versions, ["loan_id", "first_end"], order)
    versions = versions.withColumn("month_end", F.explode("ends")).drop("ends", "first_end")
    return loan_fields(latest_version(versions, ["loan_id", "month_end"], order), F.col("month_end"), keep=("month_end",))


def vintage_performance(loans: DataFrame) -> DataFrame:
    """Loans, principal and their non-performing part per disbursement quarter, lender and month end.

    Loans without a disbursement date form a group of their own.
    """
    rows = loans.withColumns({
        "vintage": F.trunc("disbursement_date", "quarter"),
        "lender_id": F.coalesce("lender_id", F.lit("unknown")),
        "npa": F.when(F.col("npa_flag").cast("boolean"), F.col("principal_amount")),
    })
    out = rows.groupBy("vintage", "lender_id", "month_end").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal_amount").alias("principal"),
        F.count("npa").alias("npa_loans"),
        F.coalesce(F.sum("npa"), F.lit(0)).cast("decimal(25,2)").alias("npa_principal"),
    )
    months = 12 * (F.year("month_end") - F.year("vintage")) + F.month("month_end") - F.month("vintage")
    share = F.try_divide(100 * F.col("npa_principal").cast("double"), F.col("principal").cast("double"))
    return out.select(
        "vintage", "lender_id", "month_end", months.alias("months_on_book"), "loans", "principal", "npa_loans", "npa_principal",
        F.coalesce(share, F.lit(0.0)).alias("npa_principal_pct"),
    )


def vintage_performance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of lending over time, at the month ends of the first quarter of 2026."""
    return vintage_performance(loans_at_month_ends(read_feed(spark, tables_dir, "loans")))
