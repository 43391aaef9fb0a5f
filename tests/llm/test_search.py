"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickmart.llm import search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def counted(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, k):
    held = [(i, c) for i, text in docs if (c := counted(text))]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item, question in items:
        scores = []
        for i, c in held:
            factor = 75 + 25 * sum(c.values()) * n_docs // length
            score = sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * factor)) for t, n in counted(question).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def texts(seed, n):
    """Texts whose words are drawn from few frequent and many rare ones."""
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [1, 4, 64])
def test_ranking_equals_plain_scoring(spark, monkeypatch, leaf):
    monkeypatch.setattr(search, "LEAF", leaf)
    bodies = [*texts(1, 400), None, "", " .,- ", "É été Été W1 w1_w1", "w1 " * 30_000, *["w3 w4 w5"] * 90]
    docs = list(enumerate(bodies))
    items = list(enumerate([*texts(2, 12), "w3 w3 W5!", "été", "unheard words", "", None]))
    found = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                    spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 7)


def test_questions_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUESTIONS", 5)
    docs, items = list(enumerate(texts(3, 60))), list(enumerate(texts(4, 10)))
    found = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 3)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "red fox", 1), (None, "red fox", 2), ("a", "red fox", 3), ("a", "red fox", 3),
                                  ("c", "blue whale sings", 4)], "name string, text string, score int")
    items = spark.createDataFrame([(None, "fox"), (None, "fox"), (7, "whale")], "item_id int, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in search.search_documents(docs, items, doc_id="name").collect()]
    assert sorted(found, key=str) == sorted([(None, 1, "a"), (None, 2, "a"), (None, 3, "b"), (None, 4, None), (7, 1, "c")], key=str)
    assert search.search_documents(docs.limit(0), items, doc_id="name").count() == 0
    assert search.search_documents(docs, items.limit(0), doc_id="name").count() == 0
