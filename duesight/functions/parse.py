"""Parsing of raw feed text into typed values.

Feeds arrive as text exactly as the source systems send them: numbers with
thousands separators, dates in several layouts, padding and empty strings.
Every helper here is a pure ``Column -> Column`` function built from Spark
built-ins, so it stays inside whole-stage code generation and never throws
on bad input (ANSI mode makes plain casts throw; we only use ``try_*``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A calendar date written as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Accepted time stamps: naive 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss'
# (read as UTC), or the T form with 'Z' or a +HH:mm / -HH:mm offset.
NAIVE_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
ZONED_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL, '' or text made only of white space."""
    c = col_(c)
    return c.isNull() | c.rlike(r"^\s*$")


def blank_as_null(c: str | Column) -> Column:
    """The value unchanged, or NULL when it is blank."""
    c = col_(c)
    return F.when(~is_blank(c), c)


def is_plain_number(c: str | Column) -> Column:
    """Trimmed text is a plain decimal number; NULL input gives False."""
    return F.coalesce(strip(c).rlike(PLAIN_NUMBER), F.lit(False))


def to_decimal(c: str | Column, precision: int = 15, scale: int = 2) -> Column:
    """Plain decimal text rounded to ``scale`` places, else NULL.

    Text that is not a plain number ('2,50,000', 'N/A', 'abc') or does not fit
    the precision gives NULL.
    """
    txt = strip(c)
    return F.when(txt.rlike(PLAIN_NUMBER), txt.try_cast(f"decimal({precision},{scale})"))


def to_double(c: str | Column) -> Column:
    """Plain decimal text as a double, else NULL."""
    txt = strip(c)
    return F.when(txt.rlike(PLAIN_NUMBER), txt.try_cast("double"))


def to_whole(c: str | Column) -> Column:
    """A whole number written plainly ('36', '36.0'), else NULL.

    '36.5' is not whole. The value is returned as a bigint.
    """
    d = to_decimal(c, 38, 10)
    return F.when(d == F.floor(d), F.floor(d).try_cast("bigint"))


def to_iso_date(c: str | Column) -> Column:
    """A valid calendar date written yyyy-MM-dd, else NULL ('2026-02-30' is NULL)."""
    txt = strip(c)
    return F.when(txt.rlike(ISO_DATE), F.try_to_date(txt, "yyyy-MM-dd"))


def to_utc_timestamp(c: str | Column) -> Column:
    """Parse an event time into an absolute instant.

    Naive times are read as UTC; 'Z' and numeric offsets are honoured. The
    result does not depend on the session time zone because naive text is
    given an explicit 'Z' before parsing. Anything else gives NULL.
    """
    txt = strip(c)
    iso = F.regexp_replace(txt, " ", "T")
    zoned = F.when(txt.rlike(NAIVE_TS), F.concat(iso, F.lit("Z"))).when(txt.rlike(ZONED_TS), txt)
    return F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(col_(ts)) / 3600), F.lit(24)).cast("int")
