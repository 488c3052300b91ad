"""Quality rules on word counts and on how far a text compresses.

Text that repeats itself compresses far better than prose, and random strings
far worse. Ratios are compressed bytes over raw bytes, by zstandard, of the
whole text and of each fixed chunk. Short texts compress less, so each length
band has its own limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duesight.llm.tables import read

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
CHUNK_BYTES = 4096
LEVEL = 3


@dataclass(frozen=True)
class Band:
    """Allowed ratios for texts of at least ``least`` bytes (up to the next band)."""

    least: int
    low: float
    high: float


BANDS = (Band(0, 0.20, 1.30), Band(256, 0.16, 0.95), Band(1024, 0.13, 0.85), Band(4096, 0.10, 0.70), Band(16384, 0.08, 0.68))
# A chunk is judged alone; a text goes if more than this share of its chunks is outside its band.
CHUNK_SHARE = 0.5

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks long, n_chunks long"
)


def repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight found at two or more places."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    at = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    step = 1
    while step < WINDOW:  # equal codes at i and i+step make equal codes of twice the length
        pair = at[:-step] * (at.max() + 1) + at[step:]
        at = np.unique(pair, return_inverse=True)[1]
        step *= 2
    again = np.bincount(at)[at] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def band(size: int, bands: tuple[Band, ...]) -> Band:
    return max((b for b in bands if b.least <= size), key=lambda b: b.least)


def compression_rules(docs: DataFrame, bands: tuple[Band, ...] = BANDS, chunk_share: float = CHUNK_SHARE) -> DataFrame:
    """Word counts, compression ratio and verdict of every whole text.

    Null and empty texts have zero counts, no chunks, a null ratio and fail.
    Texts under 20 words, or with over 30 % repeated words, fail first.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                raw = text.encode()
                words = raw.split()
                lines = [x for x in text.split("\n") if x.strip(SPACES)]
                repeated = repeat_words(words)
                failed = len(words) < 20 or 100 * repeated > 30 * len(words)
                ratio = len(squeeze.compress(raw)) / len(raw) if raw else None
                chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)]
                outside = 0
                for chunk in chunks:
                    limits = band(len(chunk), bands)
                    part = ratio if len(chunks) == 1 else len(squeeze.compress(chunk)) / len(chunk)
                    outside += not limits.low <= part <= limits.high
                whole = band(len(raw), bands)
                fits = bool(raw) and whole.low <= ratio <= whole.high and outside <= chunk_share * len(chunks)
                rows.append((
                    doc_id, len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated, failed, not failed and fits, ratio, outside, len(chunks),
                ))
            columns = zip(*rows) if rows else [[] for _ in names]
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to every document."""
    return compression_rules(read(spark, tables_dir, "documents"))
