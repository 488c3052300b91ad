"""The training corpus, from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
each result to the shared workspace before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm import language, mixing, near_duplicates, packing, surrogates
from duesight.llm.tables import keep, read
from duesight.llm.tokens import default_tokenizer

# Executors that ran the earlier stages have less memory left for the words of the last.
REMEMBERED_WORDS = 300_000


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    found = language.identify_rows(docs, language.train(docs))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a key made here, so a text stays whether its id is null
    or shared with other texts. A null id counts as larger than any other.
    """
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates.duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets with surrogates."""
    return surrogates.replace_entities(docs, surrogates.surrogate_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces: their ids and their places in sequences of 4096 ids."""
    return packing.pack_documents(docs, default_tokenizer(), remembered=REMEMBERED_WORDS)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("PII", without_personal_data),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
