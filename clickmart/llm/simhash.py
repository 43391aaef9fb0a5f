"""SimHash near-duplicates, found by a self-join of a binary trie of fingerprints.

Each distinct fingerprint is a leaf of a trie over its bits.  Pairs of trie nodes
are visited together, adding up the bits in which their paths differ; a pair over
the error budget is dropped with everything below it.  To share the work, the
bits are cut into blocks: fingerprints within the budget agree in some blocks
entirely, so the trie is walked only among fingerprints that agree there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import sized, small_batches, stored
from clickmart.llm.components import connected_components
from clickmart.sources.tables import read_table

#: Fingerprints that one walk may start from; larger groups are split and walked pair by pair of parts.
GROUP = 2048


def fingerprint(text: bytes, width: int) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed number; 0 without words.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A bit is set if it is set in more than
    half of the shingles' hashes, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    last = min(width, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        block = hashes[i:i + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every document."""
    small_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", width) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, rows.select("doc_id", F.lit(0).cast("long").alias("fp")).schema)


class _Sets:
    """Disjoint sets of the numbers below ``n``; ``root`` names the set of each."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.recount()

    def recount(self) -> None:
        self.changes = np.append(0, np.cumsum(self.root[1:] != self.root[:-1]))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        moved = False
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y, moved = a[apart], b[apart], x[apart], y[apart], True
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(upper := self.root[self.root], self.root):
                self.root = upper
        if moved:
            self.recount()

    def within_one(self, a0, a1, b0, b1) -> np.ndarray:
        """Whether two ranges of numbers lie in one and the same set."""
        return ((self.changes[a0] == self.changes[a1 - 1]) & (self.changes[b0] == self.changes[b1 - 1])
                & (self.root[a0] == self.root[b0]))


def walk_trie(groups: np.ndarray, fps: np.ndarray, budget: int, chunk: int = 1 << 17) -> np.ndarray:
    """For each fingerprint, the index of one it is linked to, directly or by others of its group.

    ``groups`` and ``fps`` (unsigned) are sorted together.  A trie node is a range of rows that share their
    leading bits; a pair of nodes is four bounds and the number of differing bits so far.
    """
    sets = _Sets(len(fps))
    near = np.flatnonzero((groups[1:] == groups[:-1]) & (np.bitwise_count(fps[1:] ^ fps[:-1]) <= budget))
    sets.join(near, near + 1)
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(starts[1:], len(fps))
    todo = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    ones = {}
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > chunk:
            todo += [(bit, pairs[:, i:i + chunk]) for i in range(0, pairs.shape[1], chunk)]
            continue
        pairs = pairs[:, ~sets.within_one(*pairs[:4])]
        a0, a1, b0, b1, _ = pairs
        few = ((a1 - a0) * (b1 - b0) <= 16) | (bit < 0)
        _compare(fps, sets, *pairs[:4, few], budget)
        pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
        a0, a1, b0, b1, differ = pairs
        a, b = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        below = np.concatenate([
            np.stack([a0, a, b0, b, differ]), np.stack([a, a1, b, b1, differ]), np.stack([a0, a, b, b1, differ + 1]),
            np.stack([a, a1, b0, b, differ + 1])[:, a0 != b0]], axis=1)
        a0, a1, b0, b1, differ = below
        todo.append((bit - 1, below[:, (a0 < a1) & (b0 < b1) & (differ <= budget)]))
    return sets.root


def _compare(fps: np.ndarray, sets: _Sets, a0, a1, b0, b1, budget: int) -> None:
    """Compare every row of each first range with every row of its second range."""
    across = b1 - b0
    size = (a1 - a0) * across
    if not len(size):
        return
    pair = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    a, b = a0[pair] + place // across[pair], b0[pair] + place % across[pair]
    linked = np.bitwise_count(fps[a] ^ fps[b]) <= budget
    sets.join(a[linked], b[linked])


def _block_masks(count: int, budget: int) -> list[int]:
    """Masks of the bits on which a walk's fingerprints agree.

    With ``k`` blocks, at most ``budget`` of them hold a difference, so the others agree.  More blocks make
    longer keys and smaller groups but more copies of each fingerprint; ``k`` grows with their ``count``.
    """
    blocks = budget + 1
    while blocks < 2 * budget and count >> (64 * (blocks - budget) // blocks) > 64:
        blocks += 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - budget)]


def near_links(distinct: DataFrame, budget: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints ``fp`` within ``budget`` bits of each other."""
    spark = distinct.sparkSession
    count = distinct.count()
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(count, budget)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("walk"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks)]))
    rows = distinct.select("fp", keys.alias("key")).select("fp", "key.*")
    parts = sized(rows.groupBy("walk", "bits").count().filter(F.col("count") > GROUP)
                  .select("walk", "bits", F.ceil(F.col("count") / GROUP).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0), F.lit(0)))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other))))
    grouped = rows.join(parts, ["walk", "bits"], "left").select(
        "fp", "walk", "bits", F.explode(meets).alias("meet")).select("fp", F.xxhash64("walk", "bits", "meet").alias("key"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(count * len(masks) / 2_000_000))
    schema = "a long, b long"

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([batch["key"].to_numpy(), batch["fp"].to_numpy()])], axis=1)
                if held.shape[1] < 500_000:
                    continue
            # Walk whole groups only; the last one may go on in the next batch.
            end = held.shape[1] if batch is None else np.searchsorted(held[0], held[0, -1])
            keys, fps = held[:, :end]
            held = held[:, end:]
            if not len(keys):
                continue
            order = np.lexsort((fps.view(np.uint64), keys))
            keys, fps = keys[order], fps[order]
            root = walk_trie(keys, fps.view(np.uint64), budget)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(fps[moved]), pa.array(fps[root[moved]])], ["a", "b"])

    return grouped.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(walk, schema)


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    budget: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if the SimHashes of their shingles of ``width`` words differ in at most ``budget``
    bits; ``component_id`` is the smallest id that can be reached over links.  Null texts and texts without
    words have fingerprint zero and are linked like any other.  Rows with a null id take part and share the
    component of their fingerprint, whose id is null only if no row in it has an id.
    """
    marked = stored(fingerprints(docs, doc_id, text, width), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct.select("fp"), budget))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all stored documents: shingles of four words, at most four differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), width=4, budget=4)
