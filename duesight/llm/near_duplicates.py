"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

The shingles' global order is cut into fragments (vertical partitioning). Each
fragment counts, on its own, how many documents hold each of its shingles and keeps
those that at least two different documents hold; a document with too few such
shingles can link with nothing and drops out. Overlaps of a pair are likewise
counted fragment by fragment and summed.

Documents with equal sets are one candidate. Sets with the same least shingle in a
part of the order are first compared with one pivot, the set with the fewest shingles
of its own: near copies resemble their original more than each other. Exact results
then come from the rarest shingles of each set (two similar sets must share one of
them). Of the lists of sets that hold such a shingle, only those that still span
several groups are looked at: each set meets one pivot a turn, and only pairs that
are still in different groups after that are compared in full. So a large group of
copies costs as many pairs as it has members, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import drop, keep, read
from duesight.llm.tokens import forget_words

WORDS = 5
PERCENT = 75
FRAGMENT_GRAMS = 4_000_000
# At least so many fragments, to keep a cluster's cores busy.
LEAST_FRAGMENTS = 32
# Sets that can link are few; their overlaps are counted in so many parts.
PARTS = 4
# Lists are compared in full once that takes at most so many pairs per member.
PAIRS_A_MEMBER = 8
HASH_BYTES = 6
MEMO_WORDS = 400_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted 48-bit hashes of the distinct word shingles of a whole text."""
    found = (text or "").encode().lower().split()
    if len(hashes) > MEMO_WORDS:
        hashes.clear()
    w = np.array(list(map(hashes.__getitem__, found)), np.uint64)
    n = max(1, len(w) - words + 1) if len(w) else 0
    h = np.full(n, min(len(w), words), np.uint64)
    for k in range(min(len(w), words)):
        h = h * np.uint64(0x9E3779B97F4A7C15) + w[k : k + n]
    h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(h >> np.uint64(64 - 8 * HASH_BYTES))


def packed(h: np.ndarray) -> bytes:
    return h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel().astype(np.int64)


def set_key(raw: bytes) -> int:
    """A signed 64-bit key of a packed set: equal sets, equal key."""
    import xxhash

    return int.from_bytes(xxhash.xxh3_64_digest(raw), "big", signed=True)


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and set_key of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        hashes = WordHashes()
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), hashes, words)
                sizes.append(len(found))
                keys.append(set_key(packed(found)))
            columns = [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, n_shingles long, set_key long")


def held_by_several(table: pa.Table) -> pa.Table:
    """One fragment's sets with the shingles that another set holds too, and how many sets hold each.

    Only the sorted shingles are held whole; all else goes batch by batch.
    """
    one = np.zeros(table.num_rows, bool)
    one[np.unique(table["set_key"].to_numpy(), return_index=True)[1]] = True
    parts = [p for p in table.filter(pa.array(one)).to_batches(max_chunksize=10_000) if p.num_rows]
    sizes = [pc.binary_length(p["grams"]).to_numpy() // HASH_BYTES for p in parts]
    grams, at = np.empty(sum(int(s.sum()) for s in sizes), np.int64), 0
    for part, size in zip(parts, sizes):
        grams[at : at + size.sum()] = unpacked(b"".join(part["grams"].to_pylist()))
        at += size.sum()
    grams.sort()
    shared, others = np.unique(grams[1:][grams[1:] == grams[:-1]], return_counts=True)
    del grams
    # An end that no shingle reaches, so that each one finds a place.
    shared, held = np.r_[shared, 2 ** (8 * HASH_BYTES)], np.r_[others + 1, 0].astype(np.int32)
    out = []
    for part, size in zip(parts, sizes):
        found = unpacked(b"".join(part["grams"].to_pylist()))
        place = np.searchsorted(shared, found)
        place = np.where(shared[place] == found, place, -1)
        left = np.add.reduceat(place >= 0, np.cumsum(size) - size, dtype=np.int64)
        place, some = place[place >= 0], pa.array(left > 0)
        offsets = pa.array(np.r_[0, np.cumsum(left[left > 0])].astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[place])) for x in (shared, held)]
        columns = [part[c].filter(some) for c in ("fragment", "set_key", "n")] + lists
        out.append(pa.RecordBatch.from_arrays(columns, ["fragment", "set_key", "n", "grams", "held"]))
    return pa.Table.from_batches(out)


def shared_shingles(docs: DataFrame, fragments: int, words: int = WORDS) -> DataFrame:
    """Per set and fragment, the shingles that another set holds too, and how many sets hold each.

    The sets are cut from the texts again: stored, they would take more room than the texts.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        hashes = WordHashes()
        edges = np.arange(1, fragments, dtype=np.uint64) * np.uint64(2 ** (8 * HASH_BYTES) // fragments)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for text in batch.column(0).slice(first, 500):
                    found = shingles(text.as_py(), hashes, words)
                    raw = packed(found)
                    key, cuts = set_key(raw), [0, *(np.searchsorted(found, edges) * HASH_BYTES).tolist(), len(raw)]
                    rows += [(f, key, len(found), raw[a:b]) for f, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                if rows:
                    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["fragment", "set_key", "n", "grams"])

    def count(table: pa.Table) -> pa.Table:
        forget_words()
        return held_by_several(table)

    parts = docs.select("text").mapInArrow(split, "fragment int, set_key long, n long, grams binary")
    return parts.groupBy("fragment").applyInArrow(count, "fragment int, set_key long, n long, grams array<long>, held array<int>")


def own_share() -> F.Column:
    """The share of a set's shingles that no other set holds."""
    return 1 - F.col("common") / F.col("n")


def with_pivots(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the pivots of its least shingles, one for each part of the order at most."""
    least = shared.select("set_key", "n", "common", "fragment", F.array_min("grams").alias("gram"))
    pivots = least.groupBy("fragment", "gram").agg(F.min(F.struct(own_share(), F.xxhash64("set_key"), "set_key")).alias("pivot"))
    pairs = least.join(pivots, ["fragment", "gram"]).select(F.col("set_key").alias("a"), F.col("pivot.set_key").alias("b"))
    return pairs.filter("a <> b").distinct()


def linked(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: overlaps counted per fragment, then summed."""
    left = shared.select(F.col("set_key").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("g_a"))
    right = shared.select(F.col("set_key").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("g_b"))
    part = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("g_a", "g_b")).alias("both"))
    total = part.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
    return total.filter(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node (set_key) reachable from each, as ``group``."""
    both = keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = keep(nodes.select("set_key", F.col("set_key").alias("group")), "groups")
    changed = not both.isEmpty()
    while changed:
        near = both.join(labels, F.col("b") == F.col("set_key")).groupBy(F.col("a").alias("set_key")).agg(F.min("group").alias("near"))
        step = labels.join(near, "set_key", "left").select("set_key", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        # Follow the label's own label, which halves the remaining distance.
        hop = labels.select(F.col("set_key").alias("group"), F.col("group").alias("hop"))
        step = step.join(hop, "group").select("set_key", F.least("group", "hop").alias("group"), (F.col("old") > F.least("group", "hop")).alias("moved"))
        step = keep(step, "groups")
        drop(labels)
        labels, changed = step, not step.filter("moved").isEmpty()
    drop(both)
    return labels


def duplicate_groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their shingle sets' Jaccard similarity is at least
    ``percent`` / 100; a component's id is its smallest doc_id. Texts with fewer
    words than a shingle are one shingle; null texts and texts without words link
    with nothing. Repeated rows stay and link with each other.
    """
    rows = keep(shingle_sets(docs, words), "set_keys")
    grams = rows.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, -(-grams // FRAGMENT_GRAMS))
    every = keep(shared_shingles(docs, fragments, words), "shared_shingles")
    # A set that links with another shares at least ``percent`` of its own shingles.
    able = every.groupBy("set_key", "n").agg(F.sum(F.size("grams")).alias("common")).filter(100 * F.col("common") >= percent * F.col("n"))
    able = keep(able, "linkable_sets")
    joined = lambda c: F.flatten(F.collect_list(c)).alias(c)
    shared = every.join(able.select("set_key", "common"), "set_key").withColumn("fragment", F.floor(F.col("fragment") * PARTS / fragments).cast("int"))
    shared = keep(shared.groupBy("set_key", "n", "common", "fragment").agg(joined("grams"), joined("held")), "linkable_shingles")
    drop(every)
    # Similar sets share one of their n - ceil(percent n) + 1 first shingles in a common
    # order; here rarest first. Unshared ones come first of all and are known by number.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.col("common"))
    listed = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("held", "grams"))))
    first = shared.groupBy("set_key", "n", "common").agg(listed.alias("all"))
    first = keep(first.select("set_key", "n", "common", F.slice("all", F.lit(1), prefix.cast("int")).alias("first")), "first_shingles")

    links = keep(linked(with_pivots(shared), shared, percent), "star_links")
    groups, turn, before = components(able, links), 0, float("inf")
    # ``rest``: how many shingles of the set come no earlier in the order.
    member = first.join(groups, "set_key").select("set_key", "n", "common", "group", F.posexplode("first").alias("at", "g"))
    member = member.select("set_key", "n", "common", "group", (F.col("common") - F.col("at")).alias("rest"), F.col("g.grams").alias("gram"))
    # A list whose members are all in one group stays so and is left out from then on.
    rows_left = first
    while True:
        sizes = member.groupBy("gram", "group").agg(
            F.count(F.lit(1)).alias("m"), F.min(F.struct(own_share(), F.xxhash64("set_key", F.lit(turn)), "set_key", "n")).alias("pivot")
        )
        largest = sizes.groupBy("gram").agg(F.max(F.struct("m", "group", "pivot")).alias("top"), F.sum("m").alias("all"))
        largest = keep(largest.filter(F.col("all") > F.col("top.m")), "open_lists")
        left = largest.agg(F.sum("all").alias("members"), F.sum((F.col("all") - F.col("top.m")) * F.col("all")).alias("pairs")).first()
        tops = largest.select("gram", F.col("top.group").alias("top"), "top.pivot")
        member = keep(member.join(tops, "gram"), "open_shingles")
        drop(largest, rows_left)
        rows_left = member
        if (left.pairs or 0) <= PAIRS_A_MEMBER * (left.members or 0) or 2 * left.pairs > before:
            break
        before = left.pairs
        near = 100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n")
        stars = member.filter((F.col("group") != F.col("top")) & near).groupBy(F.col("set_key").alias("a"), F.col("pivot.set_key").alias("b")).count()
        # The pivot that most of the set's lists name.
        stars = stars.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        new = keep(linked(stars, shared, percent), "star_links")
        if new.isEmpty():
            break
        links = links.unionByName(new)
        groups, turn = components(able, links), turn + 1
        member = rows_left.select("set_key", "n", "common", "rest", "gram").join(groups.select("set_key", "group"), "set_key")

    x = member.filter("group <> top").select("gram", F.col("set_key").alias("a"), F.col("n").alias("x_n"), F.col("rest").alias("x_rest"), F.col("group").alias("x_group"))
    y = member.select("gram", F.col("set_key").alias("b"), F.col("n").alias("y_n"), F.col("rest").alias("y_rest"), F.col("group").alias("y_group"))
    # In the list of their first common shingle, a similar pair has enough shingles left.
    enough = (100 + percent) * F.least("x_rest", "y_rest") >= percent * (F.col("x_n") + F.col("y_n"))
    apart = (F.col("x_group") != F.col("y_group")) & enough
    rest = x.join(y, "gram").filter(apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = keep(linked(rest, shared, percent), "other_links")
    drop(rows_left, shared)
    groups = components(able, links.unionByName(rest))

    rows = rows.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    least = rows.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read(spark, tables_dir, "documents"))
