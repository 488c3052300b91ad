"""Business rules of collections, each a ``Column -> Column`` function.

Thresholds are arguments whose defaults are the rules the collections team
works with: aging buckets at 30/60/90 days past due, a successful call lasts
more than 30 seconds, and customers may be contacted between 08:00 and 19:59.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesight.functions.parse import col_, utc_hour

# Bucket labels, in order of increasing delinquency.
BUCKET_CURRENT = "CURRENT"
BUCKET_1_30 = "1-30 DPD"
BUCKET_31_60 = "31-60 DPD"
BUCKET_61_90 = "61-90 DPD"
BUCKET_NPA = "NPA"

# Gateway words for each normalised payment status; anything else is PENDING.
SUCCESS_WORDS = ("SUCCESS", "SUCCEEDED", "OK", "PAID")
FAILED_WORDS = ("FAILED", "FAIL", "ERROR")
BOUNCED_WORDS = ("BOUNCE", "RETURN", "NSF", "BOUNCED")

# Loan statuses a feed may send.
ALLOWED_LOAN_STATUSES = ("ACTIVE", "CLOSED", "NPA", "WRITTEN_OFF")


def days_past_due(status: str | Column, due: str | Column, as_of: dt.date | Column) -> Column:
    """0 for a closed loan or one without a due date, else days since due, never negative.

    ``as_of`` is a date or a date column (one clock per row, as in month-end snapshots).
    """
    status, due = col_(status), col_(due)
    late = F.greatest(F.datediff(F.lit(as_of), due), F.lit(0))
    return (
        F.when(F.coalesce(status == F.lit("CLOSED"), F.lit(False)) | due.isNull(), F.lit(0))
        .otherwise(late)
        .cast("int")
    )


def aging_bucket(dpd: str | Column, edges: tuple[int, int, int] = (30, 60, 90)) -> Column:
    """Aging bucket of a days-past-due value."""
    dpd = col_(dpd)
    a, b, c = edges
    return (
        F.when(dpd <= 0, F.lit(BUCKET_CURRENT))
        .when(dpd <= a, F.lit(BUCKET_1_30))
        .when(dpd <= b, F.lit(BUCKET_31_60))
        .when(dpd <= c, F.lit(BUCKET_61_90))
        .otherwise(F.lit(BUCKET_NPA))
    )


def npa_flag(dpd: str | Column, status: str | Column, limit: int = 90) -> Column:
    """Non-performing: more than ``limit`` days past due, or flagged NPA by the lender."""
    return (col_(dpd) > limit) | F.coalesce(col_(status) == F.lit("NPA"), F.lit(False))


def payment_status(raw: str | Column) -> Column:
    """Normalise a gateway word (upper-cased, untrimmed) to SUCCESS/FAILED/BOUNCED/PENDING."""
    up = F.upper(col_(raw))
    return (
        F.when(up.isin(*SUCCESS_WORDS), F.lit("SUCCESS"))
        .when(up.isin(*FAILED_WORDS), F.lit("FAILED"))
        .when(up.isin(*BOUNCED_WORDS), F.lit("BOUNCED"))
        .otherwise(F.lit("PENDING"))
    )


def partial_payment(amount: str | Column, emi: str | Column) -> Column:
    """Paid less than the instalment; missing values read as 0."""
    a = F.coalesce(col_(amount), F.lit(0))
    e = F.coalesce(col_(emi), F.lit(0))
    return (e > 0) & (a < e)


def payment_efficiency(amount: str | Column, emi: str | Column) -> Column:
    """100 x amount / instalment when the instalment is positive, else 0; not capped."""
    a = F.coalesce(col_(amount), F.lit(0)).cast("double")
    e = F.coalesce(col_(emi), F.lit(0)).cast("double")
    return F.when(e > 0, F.lit(100.0) * a / e).otherwise(F.lit(0.0))


def call_success(status: str | Column, duration: str | Column, min_seconds: int = 30) -> Column:
    """A completed call lasting strictly more than ``min_seconds``."""
    return F.coalesce(
        (col_(status) == F.lit("COMPLETED")) & (col_(duration) > min_seconds), F.lit(False)
    )


def within_contact_hours(ts: str | Column, first_hour: int = 8, last_hour: int = 19) -> Column:
    """Contact time falls in the permitted hours (UTC); NULL time gives NULL."""
    return utc_hour(ts).between(first_hour, last_hour)


def followup_due(
    status: str | Column, last_call_at: str | Column, as_of: dt.datetime, hours: int = 24
) -> Column:
    """An active loan never called, or last called more than ``hours`` before the clock."""
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    last = col_(last_call_at)
    return F.coalesce(col_(status) == F.lit("ACTIVE"), F.lit(False)) & (
        last.isNull() | (last < cutoff)
    )


def ratio_pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den as a double, 0 when the divisor is 0 or NULL."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) != 0, F.lit(100.0) * n / d).otherwise(F.lit(0.0))
