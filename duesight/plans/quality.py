"""Data quality: row rules per feed, per-file validation reports, profiles and gates.

Row rules run over raw feed rows (every row counts, replays included) and
report the offending rows as (feed, source_file, record_id, rule), where
record_id is the row's key. A file with any error-rule flag is rejected
whole at ingest; warnings only mark the load partial.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.functions import (
    blank_as_null,
    is_blank,
    is_plain_number,
    strip,
    to_double,
    to_iso_date,
)
from duesight.functions.rules import ALLOWED_LOAN_STATUSES
from duesight.operators.rules import ERROR, INFO, WARNING, Rule, flag_rows, repeated_key_flag
from duesight.plans.silver import DEFAULT_AS_OF_DATE, build_silver
from duesight.sources import store
from duesight.sources.feeds import FEEDS, FeedSpec
from duesight.sources.tables import read_feed, read_table

FLAG_COLUMNS = ["feed", "source_file", "record_id", "rule"]
EARLIEST_DISBURSEMENT = dt.date(2010, 1, 1)
SAMPLE_KEYS = 25


# ------------------------------------------------------------- rule families


def required_rules(df: DataFrame, spec: FeedSpec) -> list[Rule]:
    """A required value must not be blank; a column absent under every header variant fails each row."""

    def broken(c: str):
        if c in df.columns:
            return is_blank(c)
        return F.lit(not any(v in df.columns for v in spec.aliases.get(c, ())))

    return [Rule(f"required:{c}", ERROR, broken(c)) for c in spec.required_ingest]


def with_required_columns(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """``df`` with the required columns it lacks, without values."""
    absent = [c for c in spec.required_ingest if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in absent})


def positive_rule(column: str) -> Rule:
    """Missing, unparseable ('2,50,000', 'N/A') or not above zero."""
    value = to_double(column)
    return Rule(f"positive:{column}", ERROR, ~is_plain_number(column) | (value <= 0))


def interest_rate_rule() -> Rule:
    """A given interest rate must be a number from 0 to 100; blank passes."""
    rate = to_double("interest_rate")
    bad = ~is_blank("interest_rate") & (rate.isNull() | ~rate.between(0, 100))
    return Rule("range:interest_rate", ERROR, bad)


def duration_text(df: DataFrame):
    """The call duration as sent: call_duration_sec unless blank, else duration_seconds."""
    first = F.col("call_duration_sec") if "call_duration_sec" in df.columns else F.lit(None).cast("string")
    second = F.col("duration_seconds") if "duration_seconds" in df.columns else F.lit(None).cast("string")
    return F.when(~is_blank(first), first).otherwise(second)


def duration_rule(df: DataFrame, limit: int = 7200) -> Rule:
    """A call duration must be a number from 0 to ``limit`` seconds; blank fails."""
    seconds = to_double(duration_text(df))
    return Rule("range:call_duration_sec", ERROR, seconds.isNull() | ~seconds.between(0, limit))


def disbursement_rules(as_of_date: dt.date) -> list[Rule]:
    """Disbursement date: parseable yyyy-MM-dd, not in the future, not before 2010."""
    d = to_iso_date("disbursement_date")
    return [
        Rule("date:unparseable", ERROR, d.isNull()),
        Rule("date:future", ERROR, d > F.lit(as_of_date)),
        Rule("date:too_old", ERROR, d < F.lit(EARLIEST_DISBURSEMENT)),
    ]


def status_domain_rule(allowed: tuple[str, ...] = ALLOWED_LOAN_STATUSES) -> Rule:
    """Trimmed, upper-cased loan status must be one of ``allowed``; NULL fails."""
    ok = F.coalesce(F.upper(strip("loan_status")).isin(*allowed), F.lit(False))
    return Rule("allowed:loan_status", ERROR, ~ok)


def transcript_rule() -> Rule:
    """A completed call must carry a transcript (NULL counts as missing)."""
    completed = F.coalesce(F.upper(strip("call_status")) == "COMPLETED", F.lit(False))
    return Rule("transcript_required", ERROR, completed & is_blank("transcript"))


def phone_warning() -> Rule:
    return Rule("warning:phone_number", WARNING, is_blank("phone_number"))


def with_known_loan(calls: DataFrame, loan_feed: DataFrame) -> DataFrame:
    """Add ``_unknown_loan``: a non-blank loan id (exact, untrimmed) that no loan row carries."""
    known = loan_feed.select(F.col("loan_id").alias("_known_id")).distinct()
    flagged = calls.join(known, F.col("loan_id") == F.col("_known_id"), "left")
    return flagged.withColumn(
        "_unknown_loan", ~is_blank("loan_id") & F.col("_known_id").isNull()
    ).drop("_known_id")


def with_repeated_key(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``_repeated``: the non-blank key repeats within the same source file."""
    keyed = df.withColumn("_rkey", blank_as_null(spec.key))
    return repeated_key_flag(keyed, ["source_file"], "_rkey", "_repeated").drop("_rkey")


def feed_rule_frame(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    as_of_date: dt.date = DEFAULT_AS_OF_DATE,
    df: DataFrame | None = None,
    known_loans: DataFrame | None = None,
) -> tuple[DataFrame, list[Rule]]:
    """A feed's rows with helper columns, and every rule of the feed.

    Calls must name a loan of ``known_loans`` (its column loan_id; default: the loan feed).
    """
    spec = FEEDS[feed]
    if df is None:
        df = read_feed(spark, tables_dir, feed)
    required = required_rules(df, spec)
    given, df = set(df.columns), with_required_columns(df, spec)
    df = with_repeated_key(df, spec)
    dup_severity = ERROR if feed == "loans" else INFO
    # Each rule with a column it needs.
    rules: list[tuple[str, Rule]] = []
    if feed == "loans":
        rules += [("principal_amount", positive_rule("principal_amount")), ("interest_rate", interest_rate_rule())]
        rules += [("disbursement_date", r) for r in disbursement_rules(as_of_date)]
        rules += [("loan_status", status_domain_rule()), ("phone_number", phone_warning())]
    elif feed == "payments":
        rules += [("amount", positive_rule("amount"))]
    elif feed == "calls":
        df = with_known_loan(df, read_feed(spark, tables_dir, "loans") if known_loans is None else known_loans)
        rules += [("loan_id", Rule("unknown_loan", ERROR, F.col("_unknown_loan")))]
        rules += [(c, duration_rule(df)) for c in ("call_duration_sec", "duration_seconds") if c in given][:1]
        if "transcript" in given:
            rules += [("call_status", transcript_rule())]
    rules = required + [rule for column, rule in rules if column in given]
    rules.append(Rule("unique_key", dup_severity, F.col("_repeated")))
    return df, rules


def feed_flags(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    rule_names: set[str] | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Flag rows of one feed.

    ``rule_names`` keeps only those rules (a name ending in ':' selects a
    family); ``extra`` maps output names to feed columns to carry along.
    """
    spec = FEEDS[feed]
    df, rules = feed_rule_frame(spark, tables_dir, feed)
    if rule_names is not None:
        rules = [r for r in rules if r.name in rule_names or r.name.split(":")[0] + ":" in rule_names]
    extra = extra or {}
    keep = [
        F.lit(feed).alias("feed"),
        F.col("source_file"),
        F.col(spec.key).alias("record_id"),
        *[F.col(src).alias(name) for name, src in extra.items()],
    ]
    base = df.select(*keep, *[r.broken.alias(f"_r{i}") for i, r in enumerate(rules)])
    local_rules = [Rule(r.name, r.severity, F.col(f"_r{i}")) for i, r in enumerate(rules)]
    return flag_rows(base, local_rules, ["feed", "source_file", "record_id", *extra])


# ------------------------------------------------------------- flag queries


def blank_required_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose required values are blank, over all six feeds."""
    out = None
    for feed, spec in FEEDS.items():
        names = {f"required:{c}" for c in spec.required_ingest}
        f = feed_flags(spark, tables_dir, feed, names).select(*FLAG_COLUMNS)
        out = f if out is None else out.unionByName(f)
    return out


def duplicate_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a key repeated within one file; an error for loans, info elsewhere."""
    out = None
    for feed in FEEDS:
        f = feed_flags(spark, tables_dir, feed, {"unique_key"}).select(*FLAG_COLUMNS, "severity")
        out = f if out is None else out.unionByName(f)
    return out


def non_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan principals and payment amounts that are missing, unparseable or not above zero."""
    a = feed_flags(spark, tables_dir, "loans", {"positive:principal_amount"})
    b = feed_flags(spark, tables_dir, "payments", {"positive:amount"})
    return a.select(*FLAG_COLUMNS).unionByName(b.select(*FLAG_COLUMNS))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest rates outside 0-100 and call durations outside 0-7200 seconds."""
    a = feed_flags(spark, tables_dir, "loans", {"range:interest_rate"})
    b = feed_flags(spark, tables_dir, "calls", {"range:call_duration_sec"})
    return a.select(*FLAG_COLUMNS).unionByName(b.select(*FLAG_COLUMNS))


def date_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disbursement dates that are unparseable, in the future or before 2010."""
    return feed_flags(spark, tables_dir, "loans", {"date:"}).select(*FLAG_COLUMNS)


def loan_status_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows whose status is outside the allowed set, with the text as sent."""
    f = feed_flags(spark, tables_dir, "loans", {"allowed:loan_status"}, {"value": "loan_status"})
    return f.select(*FLAG_COLUMNS, "value")


def completed_call_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed calls without a transcript."""
    return feed_flags(spark, tables_dir, "calls", {"transcript_required"}).select(*FLAG_COLUMNS)


def orphan_call_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose loan id names no loan of the loan feed."""
    f = feed_flags(spark, tables_dir, "calls", {"unknown_loan"}, {"loan_id": "loan_id"})
    return f.select(*FLAG_COLUMNS, "loan_id")


def missing_phone_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows without a phone number (a warning: the row still loads)."""
    return feed_flags(spark, tables_dir, "loans", {"warning:phone_number"}).select(*FLAG_COLUMNS)


# ------------------------------------------------------- per-file reports


def hits_column(rules: list[Rule]) -> F.Column:
    """The rules (with severity) a row breaks, as an array."""
    broken = [
        F.when(F.coalesce(r.broken, F.lit(False)), F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity")))
        for r in rules
    ]
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def rule_hits(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    df: DataFrame | None = None,
    extra_rules: Sequence[Rule] = (),
    known_loans: DataFrame | None = None,
) -> DataFrame:
    """One row per feed row: source_file, record_id and the rules it breaks.

    Repeated keys count as errors for loans only.
    ``extra_rules`` are checked besides the feed's own.
    """
    spec = FEEDS[feed]
    frame, rules = feed_rule_frame(spark, tables_dir, feed, df=df, known_loans=known_loans)
    rules = [r for r in rules if r.severity != INFO]
    hits = hits_column([*rules, *extra_rules])
    return frame.select(
        F.lit(feed).alias("feed"),
        "source_file",
        F.col(spec.key).alias("record_id"),
        hits.alias("hits"),
    )


def _samples(df: DataFrame, group: list[str]) -> DataFrame:
    """Up to 25 record ids per group, smallest first.

    ``row_number() <= 25`` is planned with a partial group limit before the
    shuffle, so each task forwards at most 25 rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col("record_id").asc_nulls_last())
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= SAMPLE_KEYS)
    return top.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "record_id"))), lambda s: s["record_id"]
        ).alias("sample_keys")
    )


def file_report(hits: DataFrame) -> DataFrame:
    """Validation report rows for every file of a feed: per broken rule and a '*' summary."""
    per_file = hits.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.exists("hits", lambda h: h["severity"] == ERROR)).alias("_error_rows"),
    )
    per_file = per_file.withColumn("valid", F.col("_error_rows") == 0)
    flags = hits.select("feed", "source_file", "record_id", F.explode("hits").alias("h")).select(
        "feed", "source_file", "record_id", F.col("h.rule").alias("rule"), F.col("h.severity").alias("severity")
    )
    rule_counts = flags.groupBy("feed", "source_file", "rule", "severity").agg(
        F.count(F.lit(1)).alias("failed_rows")
    )
    rule_rows = rule_counts.join(_samples(flags, ["feed", "source_file", "rule"]), ["feed", "source_file", "rule"])
    error_rows = hits.filter(F.exists("hits", lambda h: h["severity"] == ERROR)).select(
        "feed", "source_file", "record_id"
    )
    summary = per_file.join(_samples(error_rows, ["feed", "source_file"]), ["feed", "source_file"], "left").select(
        "feed",
        "source_file",
        F.lit("*").alias("rule"),
        F.lit("summary").alias("severity"),
        F.col("_error_rows").alias("failed_rows"),
        F.coalesce("sample_keys", F.array().cast("array<string>")).alias("sample_keys"),
    )
    rule_rows = rule_rows.select("feed", "source_file", "rule", "severity", "failed_rows", "sample_keys")
    return (
        rule_rows.unionByName(summary)
        .join(per_file.select("feed", "source_file", "total_rows", "valid"), ["feed", "source_file"])
        .select("feed", "source_file", "rule", "severity", "failed_rows", "total_rows", "valid", "sample_keys")
    )


def all_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row rule results of all six feeds, written once as a table and read back.

    The report and the log both aggregate these rows several ways; reading a
    written table avoids re-evaluating every rule for each aggregation.
    """
    out = None
    for feed in FEEDS:
        h = rule_hits(spark, tables_dir, feed)
        out = h if out is None else out.unionByName(h)
    return store.table(spark, store.source_tag(tables_dir), "reports", "row_flags", "all_feeds").write_and_read(out)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded file of every feed: rule counts, validity and up to 25 sample keys."""
    return file_report(all_rule_hits(spark, tables_dir))


def log_entries(hits: DataFrame, spec: FeedSpec | None = None) -> DataFrame:
    """One ingestion log row per file: rows, status, failing rules, rows written and warned.

    The source is the hits' ``feed`` column (or ``spec``'s name when given).
    """
    source = F.lit(spec.name) if spec is not None else F.col("feed")
    return (
        hits.withColumn("_source", source)
        .groupBy("_source", "source_file")
        .agg(
            F.count(F.lit(1)).cast("int").alias("row_count"),
            F.array_sort(
                F.array_distinct(
                    F.flatten(
                        F.collect_set(
                            F.transform(
                                F.filter("hits", lambda h: h["severity"] == ERROR), lambda h: h["rule"]
                            )
                        )
                    )
                )
            ).alias("_errors"),
            F.count_if(F.exists("hits", lambda h: h["severity"] == WARNING)).alias("rows_warned"),
            F.count_distinct("record_id").alias("_keys"),
        )
        .select(
            F.col("_source").alias("source"),
            F.col("source_file").alias("file_name"),
            "row_count",
            F.when(F.size("_errors") > 0, F.lit("failed"))
            .when(F.col("rows_warned") > 0, F.lit("partial"))
            .otherwise(F.lit("success"))
            .alias("status"),
            F.when(F.size("_errors") > 0, F.array_join("_errors", "; ")).alias("error_msg"),
            F.when(F.size("_errors") > 0, F.lit(0)).otherwise(F.col("_keys")).cast("bigint").alias("rows_written"),
            F.col("rows_warned").cast("bigint"),
        )
    )


def ingestion_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log every file of every feed, failures included, and return this run's entries."""
    entries = log_entries(all_rule_hits(spark, tables_dir)).select(F.monotonically_increasing_id().alias("id"), "*")
    path = store.workspace(spark, store.source_tag(tables_dir), "ingestion_log", "all_feeds", f"run={store.new_version_name()}")
    entries.withColumn("logged_at", F.current_timestamp()).write.parquet(path)
    return spark.read.parquet(path).drop("logged_at")


# ---------------------------------------------------------------- profiles


def null_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column: NULL count; per feed: rows and surplus rows over distinct keys."""
    out = None
    for feed, spec in FEEDS.items():
        df = read_feed(spark, tables_dir, feed)
        first = df.columns[0]
        stats = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            # distinct keys with NULL counted as one key
            (F.count_distinct(first) + F.max(F.col(first).isNull().cast("int"))).alias("_keys"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)],
        )
        stack = F.expr(
            "stack({n}, {pairs}) as (column_name, null_count)".format(
                n=len(df.columns),
                pairs=", ".join(f"'{c}', n_{i}" for i, c in enumerate(df.columns)),
            )
        )
        prof = stats.select(
            F.lit(spec.table).alias("feed"),
            stack,
            "total_rows",
            (F.col("total_rows") - F.coalesce("_keys", F.lit(0))).alias("duplicate_count"),
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def numeric_coercibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric text column: rows, blank values and values that are not plain numbers."""
    out = None
    for feed in ("loans", "payments", "calls"):
        spec = FEEDS[feed]
        df = read_feed(spark, tables_dir, feed)
        cols = [c for c in spec.numeric_columns if c in df.columns]
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(is_blank(c)).alias(f"b_{i}") for i, c in enumerate(cols)],
            *[F.count_if(~is_blank(c) & ~is_plain_number(c)).alias(f"x_{i}") for i, c in enumerate(cols)],
        )
        stack = F.expr(
            "stack({n}, {triples}) as (column_name, blank, not_coercible)".format(
                n=len(cols), triples=", ".join(f"'{c}', b_{i}, x_{i}" for i, c in enumerate(cols))
            )
        )
        part = stats.select(F.lit(spec.table).alias("feed"), stack, "rows").select(
            "feed", "column_name", "rows", "blank", "not_coercible"
        )
        out = part if out is None else out.unionByName(part)
    return out


def missing_columns(spark: SparkSession, tables_dir: str, stage: str) -> DataFrame:
    """Required columns each feed table lacks at ``stage`` ('ingest' or 'extract')."""
    rows = []
    for feed, spec in FEEDS.items():
        required = spec.required_ingest if stage == "ingest" else spec.required_extract
        if stage == "extract" and not required:
            continue
        present = set(read_feed(spark, tables_dir, feed).columns)
        rows += [(feed, stage, c) for c in required if c not in present]
    return rows


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and stage, the required columns its table lacks (a schema check, no data read)."""
    rows = missing_columns(spark, tables_dir, "ingest") + missing_columns(spark, tables_dir, "extract")
    return spark.createDataFrame(rows, "feed string, stage string, missing_column string")


def extract_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change batch of each feed: rows, required extract columns missing, verdict."""
    out = None
    for feed in ("loans", "payments", "calls", "messages", "crm"):
        spec = FEEDS[feed]
        df = read_feed(spark, tables_dir, feed)
        missing = sorted(c for c in spec.required_extract if c not in df.columns)
        part = (
            df.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(feed).alias("feed"),
                "batch_id",
                "rows",
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"),
                F.lit(not missing).alias("passed"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


# Composite keys on which repeated rows are counted, per feed table.
COMPOSITE_KEYS = {
    "loans": ("loan_id", "batch_id"),
    "payments": ("payment_id", "batch_id"),
    "calls": ("call_id", "batch_id"),
    "messages": ("message_id", "batch_id"),
    "crm": ("customer_id", "last_updated"),
}


def key_surplus(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows, distinct key combinations (NULL is a value) and surplus rows beyond the first."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus"),
    )


def composite_key_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows on each feed's composite key."""
    out = None
    for feed, keys in COMPOSITE_KEYS.items():
        part = key_surplus(read_feed(spark, tables_dir, feed), keys).select(
            F.lit(FEEDS[feed].table).alias("feed"), "rows", "distinct_keys", "surplus"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Required columns of the silver tables.
SILVER_REQUIRED = {
    "loans_clean": ("loan_id", ("loan_id", "borrower_id", "principal_amount", "disbursement_date")),
    "calls_analyzed": ("call_id", ("call_id", "loan_id", "agent_id", "call_start_time")),
    "payments_clean": ("payment_id", ("payment_id", "loan_id", "amount", "payment_date")),
}


def null_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NULL count per column, one row per column."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    stack = F.expr(
        "stack({n}, {pairs}) as (column_name, null_count)".format(
            n=len(columns), pairs=", ".join(f"'{c}', n_{i}" for i, c in enumerate(columns))
        )
    )
    return stats.select(stack)


def required_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required silver columns holding NULLs, with their counts."""
    silver = build_silver(spark, tables_dir)
    out = None
    for name, (_, cols) in SILVER_REQUIRED.items():
        part = null_counts(silver[name], cols).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("null_count") > 0)


def schema_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the silver tables' declared constraints (key, not NULL, length, precision)."""
    silver = build_silver(spark, tables_dir)

    def fits(c: str):
        return F.abs(F.col(c)) < F.lit(10**13)

    specs = {
        "loans_clean": (
            "loan_id",
            [
                ("not_null:borrower_id", F.col("borrower_id").isNull()),
                ("length:loan_status", F.length("loan_status") > 50),
                *[
                    (f"precision:{c}", ~F.coalesce(fits(c), F.lit(True)))
                    for c in ("principal_amount", "emi_amount", "total_paid", "overdue_amount")
                ],
            ],
        ),
        "calls_analyzed": (
            "call_id",
            [
                ("not_null:loan_id", F.col("loan_id").isNull()),
                ("length:call_status", F.length("call_status") > 50),
            ],
        ),
        "payments_clean": (
            "payment_id",
            [
                ("not_null:loan_id", F.col("loan_id").isNull()),
                ("length:payment_status", F.length("payment_status") > 50),
                ("precision:amount", ~F.coalesce(fits("amount"), F.lit(True))),
            ],
        ),
    }
    out = None
    for name, (key, checks) in specs.items():
        df = silver[name]
        key_groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        key_bad = key_groups.agg(
            F.coalesce(
                F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)
            ).alias("n")
        ).select(F.lit("primary_key").alias("constraint_name"), F.col("n").cast("bigint").alias("violations"))
        stats = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, (_, c) in enumerate(checks)])
        stack = F.expr(
            "stack({n}, {pairs}) as (constraint_name, violations)".format(
                n=len(checks), pairs=", ".join(f"'{nm}', c{i}" for i, (nm, _) in enumerate(checks))
            )
        )
        part = key_bad.unionByName(stats.select(stack)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("violations") > 0)


# ------------------------------------------------------ load-size variance


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load with its row count and time: earlier logged loads, then each feed file."""
    history = read_table(spark, tables_dir, "load_history")
    past = history.filter(F.col("status") != "failed").select(
        "source", "file_name", F.col("row_count").cast("bigint").alias("row_count"),
        F.col("logged_at").alias("loaded_at"), F.lit(False).alias("is_feed_file"),
    )
    out = past
    for feed, spec in FEEDS.items():
        df = read_feed(spark, tables_dir, feed)
        files = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("row_count"), F.min(spec.load_time).alias("loaded_at")
        )
        out = out.unionByName(
            files.select(
                F.lit(feed).alias("source"), F.col("source_file").alias("file_name"), "row_count",
                "loaded_at", F.lit(True).alias("is_feed_file"),
            )
        )
    return out


def row_count_variance_frame(loads: DataFrame, window: int = 7, threshold: float = 0.30) -> DataFrame:
    """Per load: mean of up to ``window`` preceding loads of its source and whether it swings."""
    w = Window.partitionBy("source").orderBy("loaded_at", "file_name").rowsBetween(-window, -1)
    return (
        loads.withColumn("previous_mean", F.avg("row_count").over(w))
        .withColumn("_prior", F.count(F.lit(1)).over(w))
        .filter(F.col("_prior") > 0)
        .withColumn(
            "warn", F.abs(F.col("row_count") - F.col("previous_mean")) > F.lit(threshold) * F.col("previous_mean")
        )
    )


def row_count_variance(spark: SparkSession, tables_dir: str, window: int = 7, threshold: float = 0.30) -> DataFrame:
    """Feed files whose row count swings more than 30% from the mean of the previous 7 loads."""
    v = row_count_variance_frame(load_counts(spark, tables_dir), window, threshold)
    return v.filter("is_feed_file").select("source", "file_name", "row_count", "previous_mean", "warn")


# ------------------------------------------------------ silver-to-gold gate

GATE_REQUIRED = {
    "loans_clean": ("loans", "loan_id", ("loan_id", "borrower_id", "principal_amount")),
    "calls_analyzed": ("calls", "call_id", ("call_id", "loan_id", "agent_id", "call_start_time")),
    "payments_clean": ("payments", "payment_id", ("payment_id", "loan_id", "amount", "payment_date")),
}


def gate_checks(silver: dict[str, DataFrame], variance: DataFrame | None) -> DataFrame:
    """One row per silver table: rows, NULLs in required columns, duplicate keys, verdict."""
    out = None
    for name, (source, key, cols) in GATE_REQUIRED.items():
        df = silver[name]
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).cast("bigint").alias("null_required"),
            F.count_distinct(key).alias("_keys"),
            F.max(F.col(key).isNull().cast("int")).alias("_nullkey"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(source).alias("_source"),
            "rows",
            "null_required",
            (F.col("rows") - F.col("_keys") - F.coalesce("_nullkey", F.lit(0))).alias("duplicate_keys"),
        )
        out = stats if out is None else out.unionByName(stats)
    if variance is not None:
        warned = variance.groupBy("source").agg(F.bool_or("warn").alias("variance_warning"))
        out = out.join(warned, out["_source"] == warned["source"], "left").drop("source")
    else:
        out = out.withColumn("variance_warning", F.lit(None).cast("boolean"))
    return out.select(
        "table_name",
        "rows",
        "null_required",
        "duplicate_keys",
        F.coalesce("variance_warning", F.lit(False)).alias("variance_warning"),
        ((F.col("rows") > 0) & (F.col("null_required") == 0) & (F.col("duplicate_keys") == 0)).alias("passed"),
    )


def silver_gold_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether gold may refresh: each silver table non-empty, required fields filled, keys unique."""
    silver = build_silver(spark, tables_dir)
    variance = row_count_variance(spark, tables_dir)
    return gate_checks(silver, variance)


def gate_passes(gate: DataFrame) -> bool:
    """True when every silver table passed (a three-row result reaches the driver)."""
    rows = gate.select("passed").collect()
    return bool(rows) and all(r["passed"] for r in rows)
