"""Language identification with string kernels.

Two texts are alike when they share character n-grams of one to three characters,
each counted once (a blended spectrum of presences), normalised by the numbers of
n-grams. Texts are compared with a few landmark texts (Nyström approximation), and
one ridge regression per language scores the result. Prediction is two matrix
products per batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import read
from duesight.llm.tokens import forget_words

# Labelled rows to learn from, per language, and how many of them are landmarks.
SAMPLE = 300
LANDMARKS = 32
RIDGE = 1e-2
ORDER = 3
TABLE = 1 << 18
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """Codes of the distinct n-grams of a whole text, folded into a fixed table."""
    at = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    seen = np.zeros(TABLE, bool)
    code = np.zeros(len(at), np.uint64)
    for n in range(ORDER):
        code = code[: len(at) - n] * np.uint64(0x9E3779B97F4A7C15) + at[n:] + np.uint64(n + 1)
        seen[((code ^ code >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(46)] = True
    return np.flatnonzero(seen)


@dataclass
class StringKernelModel:
    languages: list[str]
    column: np.ndarray  # n-gram code to column of ``landmarks``, -1 if no landmark has it
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, texts: list[str]) -> np.ndarray:
        presence = np.zeros((len(texts), self.landmarks.shape[1]), np.float32)
        for row, text in zip(presence, texts):
            found = ngrams(text)
            columns = self.column[found]
            row[columns[columns >= 0]] = 1 / np.sqrt(len(found))
        return presence @ self.landmarks.T

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.kernel(texts) @ self.weights


def fit(texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> StringKernelModel:
    """Learn from labelled texts; the first ``landmarks`` of each language are landmarks."""
    languages = sorted(set(labels))
    chosen = [i for lang in languages for i in [j for j, x in enumerate(labels) if x == lang][:landmarks]]
    found = [ngrams(texts[i]) for i in chosen]
    column = np.full(TABLE, -1, np.int32)
    vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    column[vocabulary] = np.arange(len(vocabulary))
    marks = np.zeros((len(chosen), len(vocabulary)), np.float32)
    for row, codes in zip(marks, found):
        row[column[codes]] = 1 / np.sqrt(len(codes))
    model = StringKernelModel(languages, column, marks, np.zeros((len(chosen), len(languages)), np.float32))
    if not languages:
        return model
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([model.kernel(texts[i : i + 256]) for i in range(0, len(texts), 256)]) @ root
    wanted = np.array([[x == lang for lang in languages] for x in labels], float)
    inner = features.T @ features + ridge * len(texts) * np.eye(features.shape[1]) * 0.01
    model.weights = (root @ np.linalg.solve(inner, features.T @ wanted)).astype(np.float32)
    return model


def training_sample(docs: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """Up to ``per_language`` different labelled texts of each language, chosen by a hash of the text."""
    known = docs.filter("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("pick"), "text")
    # Hashes are ranked without their texts, which would all meet in one task per language.
    order = Window.partitionBy("lang").orderBy("pick")
    picks = known.select("lang", "pick").distinct().withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= per_language)
    # ``per_language`` rows for each language at most.
    chosen = known.join(F.broadcast(picks.drop("nth")), ["lang", "pick"])
    return chosen.groupBy("lang", "pick").agg(F.min("text").alias("text")).orderBy("lang", "pick")


def identify_rows(docs: DataFrame, model: StringKernelModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) from every whole text.

    Texts that are null or hold no letter are ``und`` with score 0, as is all text
    when nothing was labelled. Ties go to the language that sorts first. Columns of
    these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        forget_words()
        m, parts = shared.value, []
        for first in range(0, len(texts), 256):
            part = [t or "" for t in texts.iloc[first : first + 256]]
            scores = m.scores(part) if m.languages else np.zeros((len(part), 1))
            best = scores.argmax(axis=1)
            known = [bool(m.languages) and any(map(str.isalpha, t)) for t in part]
            parts += [(m.languages[b], float(np.clip(s[b], 0, 1))) if k else (UNKNOWN, 0.0) for s, b, k in zip(scores, best, known)]
        return pd.DataFrame(parts, columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*others, predict("text").alias("_found"))
    return found.select(*others, "_found.lang_pred", "_found.score")


def held_out(doc_id):
    """A third of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, per_language: int = SAMPLE) -> StringKernelModel:
    """Fit on a bounded sample of labelled documents outside the held-out third."""
    rows = training_sample(docs.filter(~held_out(F.col("doc_id"))), per_language).select("text", "lang").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, tables_dir, "documents")
    found = identify_rows(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
