"""Related and recommended products against SQL, a plain count with large sessions, and hand-worked rows."""

from __future__ import annotations

import os
import random
from itertools import permutations

import pytest

from clickmart.operators import related
from clickmart.plans.recommendations import PRODUCT_RECOMMENDATIONS_SQL, product_recommendations_from_tables, run_recommendations
from clickmart.plans.storage import table_at
from tests.compare import assert_same_rows

EVENT = "user_id string, session_id string, product_id string, is_bot boolean"


def catalogue(spark, names):
    return spark.createDataFrame([(name, f"the {name}") for name in names], "product_id string, product_name string")


@pytest.mark.parametrize("usual", [2, 50])
def test_related_products_equal_sql(spark, sf0001, monkeypatch, usual):
    monkeypatch.setattr(related, "USUAL", usual)
    assert_same_rows(related.related_products_from_tables(spark, sf0001), related.RELATED_PRODUCTS_SQL, sf0001)


def test_recommendations_equal_sql(spark, sf0001):
    assert_same_rows(product_recommendations_from_tables(spark, sf0001), PRODUCT_RECOMMENDATIONS_SQL, sf0001)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_with_much_of_the_catalogue_equal_a_plain_count(spark, monkeypatch, seed):
    monkeypatch.setattr(related, "USUAL", 4)
    rng, names = random.Random(seed), [f"p{i:02}" for i in range(40)]
    sessions = [set(rng.sample(names, rng.choice([1, 2, 3, 4]))) for _ in range(60)]
    sessions += [set(names), set(names[:30]), set(names[20:]), set(rng.sample(names, 12))]
    rows = [("u", str(i), name, False) for i, held in enumerate(sessions) for name in held]
    known = names[3:]
    found = related.related_products(spark.createDataFrame(rows + rows[:50], EVENT), catalogue(spark, known), k=5).collect()
    expected = []
    for name in names:
        scored = []
        for other in set(known) - {name}:
            both = sum(name in held and other in held for held in sessions)
            if both:
                scored.append((-both / sum(name in held or other in held for held in sessions), -both, other))
        expected += [(name, rank, other, f"the {other}", -both, -share) for rank, (share, both, other) in enumerate(sorted(scored)[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_recommendations_by_hand_and_a_second_run(spark, tmp_root):
    held = {"1": "ab", "2": "abc", "3": "ad", "4": "e"}
    rows = [(f"u{session}", session, product, False) for session, products in held.items() for product in products]
    rows += [("u5", "5", "a", False), ("u5", "5", None, False), ("robot", "6", "a", True), ("robot", "6", "e", True)]
    events, products = spark.createDataFrame(rows, EVENT), catalogue(spark, "abcde")
    for _ in range(2):
        found = run_recommendations(events, products, tmp_root)
    assert sorted((r["user_id"], r["rank"], r["product_id"], r["reasons"], r["best_similarity"]) for r in found.collect()) == [
        ("u1", 1, "c", 2, 1 / 2), ("u1", 2, "d", 1, 1 / 4), ("u2", 1, "d", 1, 1 / 4), ("u3", 1, "b", 1, 1 / 2), ("u3", 2, "c", 1, 1 / 4),
        ("u5", 1, "b", 1, 1 / 2), ("u5", 2, "c", 1, 1 / 4), ("u5", 3, "d", 1, 1 / 4)]
    stored = spark.read.parquet(table_at(tmp_root, "gold_related_products"))
    assert {(a, b) for a, b in permutations("abcd", 2) if {a, b} != {"b", "d"} and {a, b} != {"c", "d"}} == {
        (r["product_id"], r["related_id"]) for r in stored.collect()}
    assert os.path.isdir(table_at(tmp_root, "gold_recommendations"))
    assert run_recommendations(events.limit(0), products, tmp_root).count() == 0
