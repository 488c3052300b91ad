"""Token files with random access to every id.

Ids are stored as directly addressable codes. Each id is cut into chunks of
eight bits. Level 0 holds the lowest chunk of every id; a bitmap marks the ids
that go on, and level 1 holds the next chunk of those only, and so on. The
number of marks before a position, kept once per 512 bits in a rank directory,
gives the id's place on the next level, so any id is read without decoding its
neighbours.

File layout (little-endian): ``TOK1``, the number of levels, then for each level
its length, chunks, packed bitmap and rank directory. Documents lie in ascending
``doc_id`` order within a file and from file to file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read, shared_folder
from duesight.llm.tokens import default_tokenizer, encoder

MAGIC = b"TOK1"
RANK_BITS = 512
FILE_TOKENS = 4_000_000
_COUNTS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """The file content for ``ids`` (unsigned 32-bit)."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (RANK_BITS // 8), np.uint8)])
        marks = _COUNTS[bits].reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
        ranks = np.concatenate([[0], np.cumsum(marks)]).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class TokenFile:
    """Reads single ids or ranges of a packed file."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token file")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", content, 4)[0]):
            (n,) = struct.unpack_from("<Q", content, at)
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(content, np.uint8, n, at + 8)
            bits = np.frombuffer(content, np.uint8, blocks * RANK_BITS // 8, at + 8 + n)
            ranks = np.frombuffer(content, "<u4", blocks + 1, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + len(bits) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i // 8] >> (i % 8) & 1:
                break
            i = self._rank(bits, ranks, i)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """How many marks stand before position ``i``."""
        block = i // RANK_BITS
        before = int(_COUNTS[bits[block * RANK_BITS // 8 : i // 8]].sum())
        return int(ranks[block]) + before + int(_COUNTS[bits[i // 8] & (1 << i % 8) - 1])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, exclusive."""
        out, place = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            if start >= stop:
                break
            out[place] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bits[first : -(-stop // 8)], bitorder="little")[start - 8 * first :][: stop - start].astype(bool)
            if not more.any():
                break
            start = self._rank(bits, ranks, start)
            place = place[more]
            stop = start + len(place)
        return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``; returns their index.

    The index has a row per document: doc_id, file, file_no (ascending), at (its
    first id in the file), n_tokens, and start, the number of ids of all documents
    before it. Null ids sort first, null texts hold the end id only, repeated ids
    stay separate documents, and an empty table gives an empty index. A task that
    runs twice writes other file names; only files in the index count.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        part, words = TaskContext.get().partitionId(), encoder(tokenizer)
        ids: list = []
        texts: list[bytes] = []
        held = number = 0

        def flush() -> pa.RecordBatch:
            name = f"{part:07d}-{number:05d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(np.frombuffer(b"".join(texts), "<u4")))
            sizes = np.array([len(x) // 4 for x in texts], np.int64)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "file": [name] * len(ids),
                "file_no": pa.array([part * 1_000_000 + number] * len(ids), pa.int64()),
                "at": np.cumsum(sizes) - sizes, "n_tokens": sizes,
            })

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(words.encode(text.as_py()))
                held += len(texts[-1]) // 4
                if held >= file_tokens:
                    store.create_dir(root, recursive=True)
                    yield flush()
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            store.create_dir(root, recursive=True)
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    index = keep(ordered.mapInArrow(encode, "doc_id long, file string, file_no long, at long, n_tokens long"), "token_index")
    # One row per file: a file holds millions of ids, so this window stays small.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return index.join(files, "file_no").withColumn("start", F.col("first") + F.col("at")).drop("first")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Each indexed document with its ids from the files, as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        name = tokens = None
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows, found = batch.slice(first, 1000), []
                for file, at, n in zip(*(rows.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                    if file != name:
                        with store.open_input_stream(f"{root}/{file}") as source:
                            name, tokens = file, TokenFile(source.read())
                    found.append(tokens.slice(at, at + n).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(found, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # Files are dealt out whole, each read once; a file has a bounded number of ids.
    by_file = index.repartition("file").sortWithinPartitions("file", "at")
    return by_file.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    folder = shared_folder(spark, "token_files")
    index = write_token_files(read(spark, tables_dir, "documents"), folder, default_tokenizer())
    ids = read_token_files(index, folder)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
