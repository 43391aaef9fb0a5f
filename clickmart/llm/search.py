"""Ranked lexical search for a set of questions over all documents.

Only terms of the questions matter, so a document shrinks to a short vector of those terms.  Vectors whose terms
are ordered by frequency share leading paths, like the entries of a dictionary, which gives a tree: a node stands
for documents that begin alike and keeps the greatest count of each term and the least length factor below it.
No document under a node can score more than one with those values, so a depth-first search per question skips
every node that cannot reach the best scores found so far.  Each task searches trees over its own documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clickmart.llm.common import small_batches, stored
from clickmart.sources.tables import read_table

#: Bytes of UTF-8 text with ASCII letters lower-cased and all other ASCII but digits blanked.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Questions searched in one pass over the documents.
QUESTIONS = 500
#: Documents under a node that is not split further.
LEAF = 64


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def gains(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What ``counts`` occurrences of a term are worth, by the length factor of the document."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 12 * factor, 1)


class TermTree:
    """Documents of one batch by their term vectors, for branch-and-bound search.

    ``starts`` bounds each document's part of ``terms`` (ranks, 0 for the most frequent) and ``counts``.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, factor: np.ndarray, n_terms: int):
        paths = [terms[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        #: Documents in the order of their paths; a node is a range of them.
        self.docs = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
        sizes = np.diff(starts)[self.docs]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(starts[:-1][self.docs] - self.starts[:-1], sizes) + np.arange(len(terms))
        self.terms = terms[entries]
        self.worth = gains(counts[entries], np.repeat(factor[self.docs], sizes))
        self.ranges, self.children = [], []
        self._grow(paths)
        most = np.zeros((len(self.ranges), n_terms), np.int64)
        least = np.empty(len(self.ranges), np.int64)
        # Children have higher numbers than their parent, so their maxima are known first.
        for node in range(len(self.ranges) - 1, -1, -1):
            first, last = self.ranges[node]
            if self.children[node]:
                most[node] = most[self.children[node]].max(axis=0)
                least[node] = least[self.children[node]].min()
            else:
                span = slice(self.starts[first], self.starts[last])
                np.maximum.at(most[node], self.terms[span], counts[entries[span]])
                least[node] = factor[self.docs[first:last]].min()
        self.bounds = gains(most, least[:, None])

    def _grow(self, paths: list[list[int]]) -> None:
        waiting = [(0, len(paths), 0, None)]
        while waiting:
            first, last, depth, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((first, last))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            heads = [path[depth] if depth < len(path) else -1 for path in map(paths.__getitem__, self.docs[first:last])]
            while last - first > LEAF and heads[0] == heads[-1] != -1:
                depth += 1
                heads = [path[depth] if depth < len(path) else -1 for path in map(paths.__getitem__, self.docs[first:last])]
            if last - first > LEAF and heads[0] != heads[-1]:
                cuts = [0, *(np.flatnonzero(np.diff(heads)) + 1).tolist(), len(heads)]
                # Neighbouring small branches are one node.
                kept = [0]
                for cut, after in zip(cuts[1:], [*cuts[2:], math.inf]):
                    if after - kept[-1] > LEAF:
                        kept.append(cut)
                waiting += [(first + a, first + b, depth, node) for a, b in zip(kept, kept[1:])]

    def best(self, terms: np.ndarray, weights: np.ndarray, by_term: np.ndarray, order: np.ndarray, k: int,
             least: int) -> list[tuple[int, int]]:
        """The ``k`` highest scores of at least ``least`` and above 0, with their documents; ``order`` breaks ties.

        ``by_term`` is a table of zeros with one place per term, and is left so.
        """
        limits = self.bounds[:, terms] @ weights
        by_term[terms] = weights
        scores, docs = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if limits[node] < max(least, 1):
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=limits.__getitem__)
                continue
            first, last = self.ranges[node]
            span = slice(self.starts[first], self.starts[last])
            sums = np.concatenate([[0], np.cumsum(by_term[self.terms[span]] * self.worth[span])])
            ends = self.starts[first:last + 1] - self.starts[first]
            found = sums[ends[1:]] - sums[ends[:-1]]
            enough = found >= max(least, 1)
            if enough.any():
                scores = np.concatenate([scores, found[enough]])
                docs = np.concatenate([docs, self.docs[first:last][enough]])
                top = np.lexsort((order[docs], -scores))[:k]
                scores, docs = scores[top], docs[top]
                if len(top) == k:
                    least = max(least, int(scores[-1]))
        by_term[terms] = 0
        return list(zip(scores.tolist(), docs.tolist()))


def _vectors(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc``, number of terms ``n``, and the terms of the vocabulary with their counts, for documents with a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, starts = [], [], [], [0]
            for body in batch["text"]:
                words = terms_of(body.as_py())
                found = Counter(filter(vocabulary.__contains__, words))
                sizes.append(len(words))
                terms.extend(map(vocabulary.__getitem__, found))
                counts.extend(found.values())
                starts.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            rows = pa.RecordBatch.from_arrays([batch["doc"], pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "counts"])
            yield rows.filter(pc.greater(rows["n"], 0))

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc {kind}, n long, terms array<int>, counts array<int>")


def _best_of_tasks(docs: DataFrame, questions: list[str | None], doc_id: str, text: str, k: int) -> DataFrame:
    """``question`` (its place in ``questions``), ``doc`` and ``score``: the ``k`` best of each task for each question."""
    asked = [Counter(terms_of(question)) for question in questions]
    names = sorted(set().union(*asked))
    vectors = stored(_vectors(docs, doc_id, text, {name: i for i, name in enumerate(names)}), "term_vectors")
    n_docs, length = vectors.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(names), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(names))
    place = {name: i for i, name in enumerate(names)}
    wanted = []
    for terms in asked:
        held = [(rank[place[t]], weight[place[t]] * n) for t, n in terms.items() if holding[place[t]]]
        wanted.append(tuple(np.array(x, np.int64) for x in zip(*held)) if held else None)

    doc_type = to_arrow_type(vectors.schema["doc"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        by_term = np.zeros(len(names), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            starts = np.concatenate([[0], np.cumsum(batch["terms"].value_lengths().to_numpy())])
            terms = rank[batch["terms"].flatten().to_numpy()]
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            # Terms of each document from the most frequent on.
            sort = np.lexsort((terms, np.repeat(np.arange(len(batch)), np.diff(starts))))
            factor = 75 + 25 * batch["n"].to_numpy() * n_docs // length
            tree = TermTree(starts, terms[sort], counts[sort], factor, len(names))
            ids = batch["doc"].to_pylist()
            order = np.empty(len(ids), np.int64)
            order[pc.sort_indices(batch["doc"]).to_numpy()] = np.arange(len(ids))
            for i, question in enumerate(wanted):
                if question is not None:
                    least = -best[i][-1][0] if len(best[i]) == k else 1
                    found = tree.best(*question, by_term, order, k, least)
                    if found:
                        best[i] = sorted(best[i] + [(-score, ids[d] is None, ids[d]) for score, d in found],
                                         key=lambda x: x if not x[1] else x[:2])[:k]
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, _, doc in found]
        if rows:
            items, found, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(found, doc_type), pa.array(scores, pa.int64())],
                                             ["question", "doc", "score"])

    return vectors.mapInArrow(search, f"question long, doc {vectors.schema['doc'].dataType.simpleString()}, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    A document scores by how often it holds the item's terms, rare terms weighing more and long documents
    scoring less.  Only scores above 0 count, so an item has fewer rows if fewer documents share a term with it,
    and none if it is null or empty.  Equal scores rank by document id, null last.  Repeated documents each have
    a place; items that repeat an id and text are searched once.  The items' texts reach the driver in blocks
    of ``QUESTIONS``, and each block is one pass over the documents.
    """
    small_batches(docs.sparkSession)
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    rows, found = asked.toLocalIterator(), []
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    while (block := list(islice(rows, QUESTIONS))) or not found:
        best = _best_of_tasks(docs, [question["text"] for question in block], doc_id, text, k)
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(i, question["item_id"]) for i, question in enumerate(block)],
            T.StructType([T.StructField("question", T.LongType()), asked.schema["item_id"]]))
        found.append(ranked.join(F.broadcast(names), "question").select("item_id", "rank", F.col("doc").alias("doc_id"), "score"))
        if len(block) < QUESTIONS:
            break
    return reduce(DataFrame.unionByName, found)


def search_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best of all stored documents for each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
