"""Removal of passages that an earlier document already holds, with a sparse suffix array.

A passage counts as repeated if ``LENGTH`` of its bytes also stand in a document
with a smaller id.  Sorting every suffix would move the corpus many times over,
so only some suffixes are sorted: in each window of ``LENGTH`` bytes, the one at
the window's anchor, its ``GRAM`` bytes of least hash.  Equal windows have equal
anchors, so no match is lost.

1. Anchors found in one document only are sorted out by hash.
2. The suffixes at the other anchors, with the text around them, are partitioned
   by their leading bytes at sampled splitters.  Each bucket sorts its windows
   token by token (multikey quicksort on 8-byte tokens) and marks every window
   that a smaller document holds too.  Splitters part whole leading tokens, so
   equal windows never lie on two sides of a bucket boundary.
3. Around a passage that very many documents hold, the text differs from document to document, so its anchors
   would fill one bucket.  Their windows are dealt out by a hash of all their bytes instead.
4. The marked windows of a document are merged and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import small_batches, stored
from clickmart.sources.tables import read_table

LENGTH, GRAM = 50, 16
WINDOW = LENGTH - GRAM + 1
#: An anchor found in more documents than this is common.
COMMON = 50_000
#: Text bytes whose anchors make up one bucket.
BUCKET_BYTES = 16 << 20
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_LOW = np.uint64(0xFFFFFFFF)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each row starts (and the last ends)."""
    wide = "<i8" if pa.types.is_large_binary(column.type) else "<i4"
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8), offsets - offsets[0]


def _tokens(data: np.ndarray, order: str) -> np.ndarray:
    """The 8-byte number that starts at each byte."""
    return np.ndarray((len(data) - 7,), f"{order}u8", np.ascontiguousarray(data), 0, (1,))


def anchors(data: np.ndarray, offsets: np.ndarray, part: int = 1 << 20) -> np.ndarray:
    """Runs of windows with one anchor: columns are first window, number of windows, anchor, and its hash.

    Windows do not cross the rows given by ``offsets``.  The text is taken in overlapping parts, so memory does
    not grow with its length.
    """
    runs = [np.empty((4, 0), np.uint64)]
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing)[:-1] == 0
    for start in range(0, len(data) - LENGTH + 1, part):
        piece = data[start:start + part + LENGTH - 1]
        first = np.flatnonzero(inside[start:start + len(piece) - LENGTH + 1])
        if not len(first):
            continue
        tokens = _tokens(piece, "<")
        hashes = (tokens[:-8] * _A ^ (tokens[8:] >> np.uint64(29)) ^ tokens[8:] * _B) * _C
        hashes ^= hashes >> np.uint64(32)
        least = (hashes * _A & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= WINDOW:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < WINDOW:
            least = np.minimum(least[:width - WINDOW], least[WINDOW - width:])
        anchor = (least[first] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)))
        runs.append(np.stack([
            (first[new] + start).astype(np.uint64), np.diff(np.append(new, len(first))).astype(np.uint64),
            (anchor[new] + start).astype(np.uint64), hashes[anchor[new]]]))
    return np.concatenate(runs, axis=1)


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in arrays]


def shared_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """``key`` of a document, the ``marks`` (hashes) of its anchors that another document has as well, and the ``common`` ones of them.

    A batch of documents reports each anchor once, however many of them hold it, so a passage found everywhere
    stays a small group.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch["text"])
            first, _, _, hashes = anchors(data, offsets)
            doc = np.searchsorted(offsets, first.astype(np.int64), "right") - 1
            order = np.lexsort((doc, hashes))
            hashes, doc = hashes[order], doc[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[:len(hashes)]
            hashes, key = hashes[new], batch["key"].to_numpy()[doc[new]]
            # Held by several documents of this batch: known to be shared, reported once without a key.
            again = np.append(hashes[1:] == hashes[:-1], False)[:len(hashes)]
            known = again | np.append(False, again[:-1])[:len(hashes)]
            ask, mark = np.flatnonzero(~known | (known & ~again)), hashes.astype(np.uint32)
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            ask = ask[np.lexsort((mark[ask], known[ask], bucket[ask]))]
            cuts = np.searchsorted(bucket[ask], np.arange(buckets + 1))
            out = [(b, *_pack(mark[part], key[part[~known[part]]]), False)
                   for b in range(buckets) if len(part := ask[cuts[b]:cuts[b + 1]])]
            if known.any():
                out.append((int(key[0]) % buckets, *_pack(mark[known], key[known]), True))
            yield pa.RecordBatch.from_pylist([dict(zip(("bucket", "marks", "keys", "known"), x)) for x in out], schema=sent)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.select(["marks", "keys", "known"]).to_pylist()
        known = [r for r in rows if r["known"]]
        asked = [r for r in rows if not r["known"]]
        # Marks without a key stand last in their report; they get the key -1 and no answer.
        sizes = [(len(r["keys"]) // 4, len(r["marks"]) // 4) for r in asked]
        marks = np.frombuffer(b"".join(r["marks"] for r in asked), np.uint32)
        keys = np.frombuffer(b"".join(r["keys"] + b"\xff" * 4 * (n - k) for r, (k, n) in zip(asked, sizes)), np.int32)
        order = np.argsort(marks, kind="stable")
        same = marks[order[1:]] == marks[order[:-1]]
        shared = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
        shared = shared[keys[shared] >= 0]
        out_keys, out_marks = [keys[shared]], [marks[shared]]
        out_keys += [np.frombuffer(r["keys"], np.int32) for r in known]
        out_marks += [np.frombuffer(r["marks"], np.uint32) for r in known]
        return pa.table({"key": np.concatenate([*out_keys, np.empty(0, np.int32)]),
                         "mark": np.concatenate([*out_marks, np.empty(0, np.uint32)]).view(np.int32)})

    sent = pa.schema([("bucket", pa.int32()), ("marks", pa.binary()), ("keys", pa.binary()), ("known", pa.bool_())])
    found = stored(rows.select("key", "text").mapInArrow(report, "bucket int, marks binary, keys binary, known boolean")
                   .groupBy("bucket").applyInArrow(answer, "key int, mark int"), "shared_anchors")
    common = found.groupBy("mark").count().filter(F.col("count") > COMMON).select("mark", F.lit(True).alias("common"))
    return found.join(common, "mark", "left").groupBy("key").agg(
        F.collect_list("mark").alias("marks"), F.collect_list(F.when(F.col("common"), F.col("mark"))).alias("common"))


def runs_at(lists: list[pa.Array], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and document of each run, and for each of ``lists`` whether it holds the run's mark.

    A list has the marks of every document.
    """
    first, count, anchor, hashes = (x.astype(np.int64) if i < 3 else x for i, x in enumerate(anchors(data, offsets)))
    doc = np.searchsorted(offsets, first, "right") - 1
    mark = doc << 32 | (hashes & _LOW).astype(np.int64)
    held = []
    for marks in lists:
        owner = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
        held.append(np.isin(mark, owner << 32 | marks.flatten().to_numpy().view(np.uint32).astype(np.int64)))
    return first, count, anchor, doc, *held


def common_windows(marked: DataFrame) -> DataFrame:
    """``key``, ``tag`` and ``span`` of the windows at common anchors that a document with a smaller id has too."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = _bytes_of(batch["text"])
            first, count, _, doc, common = runs_at([batch["common"]], data, offsets)
            first, count, doc = first[common], count[common], doc[common]
            if not len(first):
                continue
            doc = np.repeat(doc, count)
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(doc))
            tokens, left, right = _tokens(data, "<"), np.full(len(start), _A), np.full(len(start), _B)
            for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
                token = tokens[start + depth].astype(np.uint64)
                left, right = (left ^ token) * _B, (right ^ token ^ (token >> np.uint64(31))) * _C
                left, right = left ^ (left >> np.uint64(29)), right ^ (right >> np.uint64(32))
            ids = batch["doc"].to_numpy()[doc]
            order = np.lexsort((ids, right, left))
            left, right, ids, doc, start = left[order], right[order], ids[order], doc[order], start[order]
            new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
            # Only the first document of a batch has to be compared with other batches.
            later = ids > ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
            spans = (start - offsets[doc]) * LENGTH + 1
            yield pa.RecordBatch.from_pydict({
                "left": left.view(np.int64), "right": right.view(np.int64), "doc": ids, "later": later,
                "key": batch["key"].to_numpy()[doc], "tag": batch["tag"].to_numpy()[doc], "span": spans})

    windows = stored(marked.filter(F.size("common") > 0).mapInArrow(
        hashed, "left long, right long, doc long, later boolean, key int, tag int, span long"), "common_windows")
    asked = windows.filter(~F.col("later"))
    least = asked.groupBy("left", "right").agg(F.min("doc").alias("least"))
    found = asked.join(least, ["left", "right"]).filter(F.col("doc") > F.col("least"))
    return found.select("key", "tag", "span").unionByName(windows.filter("later").select("key", "tag", "span"))


def first_holders(contexts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Whether no other document with a smaller id has the same context."""
    least: dict[bytes, int] = {}
    ids = docs.tolist()
    for i in np.argsort(docs, kind="stable").tolist():
        least.setdefault(contexts[i], ids[i])
    return np.fromiter((least[c] == d for c, d in zip(contexts, ids)), bool, len(ids))


def equal_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur more than once, sorted, and the number of the set of equal windows each is in.

    Multikey quicksort by tokens: only windows still equal to another are compared on their next token.
    """
    tokens, order, group = _tokens(data, ">"), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        token = tokens[starts[order] + depth].astype(np.uint64)
        sort = np.lexsort((token, group))
        order, group, token = order[sort], group[sort], token[sort]
        new = np.append(True, (group[1:] != group[:-1]) | (token[1:] != token[:-1]))[:len(order)]
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)[:len(order)]
        order, group = order[~alone], group[~alone]
    return order, group


def _repeated(contexts: list[bytes], docs: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and window number of each window that a document with a smaller id has too.

    ``place`` is where the anchor lies in each context; only contexts around the same anchor are compared.
    """
    heads: dict[bytes, list[int]] = {}
    for i, (context, at) in enumerate(zip(contexts, place.tolist())):
        heads.setdefault(context[at:at + GRAM], []).append(i)
    several, found = [x for x in heads.values() if len(x) > 1], []
    step = []
    for n, members in enumerate(several):
        step += members
        if len(step) < 20_000 and n < len(several) - 1:
            continue
        rows, step = np.array(step), []
        sizes = np.array([len(contexts[i]) for i in rows])
        data, begin = np.frombuffer(b"".join(contexts[i] for i in rows), np.uint8), np.cumsum(sizes) - sizes
        count = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        order, group = equal_windows(data, begin[row] + window)
        if len(order):
            doc = docs[rows[row[order]]]
            new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            later = doc > np.repeat(np.minimum.reduceat(doc, new), np.diff(np.append(new, len(doc))))
            found.append(np.stack([rows[row[order[later]]], window[order[later]]]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 2


def repeated_windows(marked: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``key``, ``tag`` and ``spans`` of documents: windows held by a smaller document, as start * LENGTH + count."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["marks"].is_valid())
            if not batch.num_rows:
                continue
            data, offsets = _bytes_of(batch["text"])
            first, count, anchor, doc, shared, common = runs_at([batch["marks"], batch["common"]], data, offsets)
            shared &= ~common
            first, count, anchor, doc = first[shared], count[shared], anchor[shared], doc[shared]
            text = data.tobytes()
            contexts = [text[a:b] for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
            ids = batch["doc"].to_numpy()[doc]
            holds = first_holders(contexts, ids)
            key, tag, start = batch["key"].to_numpy()[doc], batch["tag"].to_numpy()[doc], first - offsets[doc]
            head = _tokens(data, ">")[anchor].astype(np.uint64) if len(anchor) else np.empty(0, np.uint64)
            bucket = np.searchsorted(splitters, head, "right")
            order = np.flatnonzero(holds)[np.lexsort((head[holds], bucket[holds]))]
            cuts = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
            out = []
            for b in range(len(splitters) + 1):
                if len(p := order[cuts[b]:cuts[b + 1]]):
                    parts = _pack(key[p], tag[p], start[p].astype(np.int32), ids[p], count[p].astype(np.uint8),
                                  (anchor - first)[p].astype(np.uint8))
                    out.append((b, *parts, pa.compress(b"".join([contexts[i] for i in p.tolist()]), "zstd", asbytes=True)))
            if not holds.all():
                p = ~holds
                out.append((int(key[0]) % (len(splitters) + 1), *_pack(key[p], tag[p], start[p].astype(np.int32)), None,
                            *_pack(count[p].astype(np.uint8)), None, None))
            yield pa.RecordBatch.from_pylist([dict(zip(sent.names, x)) for x in out], schema=sent)

    def sort(table: pa.Table) -> pa.Table:
        def all_of(name: str, kind, rows) -> np.ndarray:
            return np.frombuffer(b"".join(r[name] for r in rows), kind)

        rows = table.to_pylist()
        done, rows = [r for r in rows if r["text"] is None], [r for r in rows if r["text"] is not None]
        keys, tags, starts = (all_of(n, np.int32, rows) for n in ("keys", "tags", "starts"))
        docs, counts, places = all_of("docs", np.int64, rows), all_of("counts", np.uint8, rows), all_of("places", np.uint8, rows)
        ends = np.cumsum(counts.astype(np.int64) + LENGTH - 1)
        bounds = ends[np.cumsum([len(r["counts"]) for r in rows]) - 1] if rows else []
        text = b"".join(pa.decompress(r["text"], int(size), "zstd", asbytes=True)
                        for r, size in zip(rows, np.diff(np.append(0, bounds))))
        contexts = [text[a:b] for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())] if len(ends) else []
        holds = first_holders(contexts, docs)
        kept = np.flatnonzero(holds)
        row, window = _repeated([contexts[i] for i in kept.tolist()], docs[kept], places[kept])
        row = kept[row]
        columns = [(all_of("keys", np.int32, done), all_of("tags", np.int32, done),
                    all_of("starts", np.int32, done).astype(np.int64) * LENGTH + all_of("counts", np.uint8, done)),
                   (keys[~holds], tags[~holds], starts[~holds].astype(np.int64) * LENGTH + counts[~holds]),
                   (keys[row], tags[row], (starts[row].astype(np.int64) + window) * LENGTH + 1)]
        return pa.table({n: np.concatenate(x) for n, x in zip(("key", "tag", "span"), zip(*columns))})

    sent = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in (
        "keys", "tags", "starts", "docs", "counts", "places", "text")]])
    windows = marked.mapInArrow(cut, "bucket int, keys binary, tags binary, starts binary, docs binary, counts binary, "
                                     "places binary, text binary")
    spans = windows.groupBy("bucket").applyInArrow(sort, "key int, tag int, span long").unionByName(common_windows(marked))
    return spans.groupBy("key").agg(F.collect_list(F.struct("tag", "span")).alias("spans"))


def removed_ranges(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal byte ranges that the spans cover."""
    starts = np.sort(spans)
    starts, counts = starts // LENGTH, starts % LENGTH
    ends = np.maximum.accumulate(starts + counts + LENGTH - 1)
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(new[1:] - 1, len(ends) - 1)]


def _splitters(rows: DataFrame, texts: int, buckets: int) -> np.ndarray:
    """Leading tokens that part the suffixes of some 2,000 documents, picked by hash, into equal shares."""
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch["text"])
            anchor = anchors(data, offsets)[2].astype(np.int64)[::16]
            if len(anchor):
                yield pa.RecordBatch.from_arrays([pa.array(_tokens(data, ">")[anchor].astype(np.uint64).view(np.int64))], ["head"])

    picked = rows.filter(F.pmod("key", F.lit(max(1, texts // 2000))) == 0).select("text").mapInArrow(heads, "head long")
    sample = np.sort(np.array([r[0] for r in picked.orderBy(F.xxhash64("head")).limit(50_000).collect()], np.int64).view(np.uint64))
    return np.unique(sample[np.arange(1, buckets) * len(sample) // buckets]) if len(sample) else sample


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    Removed is each byte of the UTF-8 text covered by ``LENGTH`` bytes that also start in a document with a
    smaller id, as the texts are given, not as they are after removal.  A null text is empty.  Ids are integers;
    rows with one id do not remove each other's text, and a null id counts as larger than any other.  Columns of
    ``docs`` that carry one of the added names are replaced.
    """
    spark = docs.sparkSession
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    own = [c for c in docs.columns if c not in added and c != text]
    identity = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        identity.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("key"), F.shiftright(identity, 32).cast("int").alias("tag"))
    small_batches(spark, "4m")
    size = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    buckets = 1 + (size[0] or 0) // BUCKET_BYTES
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), buckets)
    # Both joins below deal the texts out in the same way, so Spark shuffles them once.
    dealt = rows.repartition(tasks, "key")
    marked = dealt.join(shared_anchors(rows, buckets), "key", "left")
    spans = repeated_windows(marked, _splitters(rows, size[1], buckets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for body, tag, found in zip(batch["text"], batch["tag"].to_pylist(), batch["spans"]):
                body, n, k = body.as_py(), 0, 0
                if found.is_valid:
                    parts = found.values
                    mine = parts.field("span").to_numpy()[parts.field("tag").to_numpy() == tag]
                    if len(mine):
                        starts, ends = removed_ranges(mine)
                        n, k = int((ends - starts).sum()), len(starts)
                        body = b"".join(body[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(body)]))
                kept.append(body)
                removed.append(n)
                count.append(k)
            size = [len(b) + n for b, n in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (size, removed, count)]],
                ["row", *added])

    schema = rows.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema
    return dealt.join(spans, "key", "left").mapInArrow(cut, schema).select("row.*", *added)


def passages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """For every stored document, how much of it earlier documents hold, and a digest of the rest."""
    return cut_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
