"""Topic health over made-up messages, and exact percentiles against a plain sort."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from clickmart.operators.topic_health import TOPIC_AUDIT_SQL, exact_percentiles, message_facts, topic_audit_from_tables, topic_health
from clickmart.schemas import MESSAGE
from tests.compare import assert_same_rows

NOON = dt.datetime(2024, 5, 1, 12)


def test_counts_per_partition(spark):
    def event(seconds_ago, **more):
        return json.dumps({"event_timestamp": (NOON - dt.timedelta(seconds=seconds_ago)).isoformat(), **more})

    texts = [  # partition, offset, key, text
        (0, 10, "a", event(1)), (0, 11, "a", event(1)), (0, 12, "b", event(1)), (0, 15, None, event(300)),
        (0, 16, None, event(300)), (0, 17, "a", event(301)), (0, 18, "a", "{"), (0, 19, "a", None), (0, 20, "a", None),
        (1, 5, "a", event(1)), (2, 0, "a", "[]")]
    messages = spark.createDataFrame([("shop.user-events", p, o, k, v, NOON) for p, o, k, v in texts], MESSAGE)
    rows = sorted(tuple(r)[1:] for r in topic_health(message_facts(messages)).collect())
    # Offsets 13 and 14 are lost. A text sent again under another key, or no text at all, is no repeat.
    assert rows == [(0, 9, 10, 20, 2, 3, 2, 1.0, 301.0, 1), (1, 1, 5, 5, 0, 0, 0, 1.0, 1.0, 0), (2, 1, 0, 0, 0, 1, 0, None, None, 0)]


def test_each_topic_has_its_own_time(spark):
    payload = json.dumps({"order_timestamp": "2024-05-01T11:59:59", "timestamp": "2024-05-01T11:59:58",
                          "event_timestamp": "2024-05-01T12:00:03"})
    messages = spark.createDataFrame([(t, 0, 0, "k", payload, NOON) for t in ("shop.orders", "shop.metrics", "shop.page-views")], MESSAGE)
    got = {r["topic"]: r["median_delay_sec"] for r in topic_health(message_facts(messages)).collect()}
    # A clock that runs ahead gives a delay below zero.
    assert got == {"shop.orders": 1.0, "shop.metrics": 2.0, "shop.page-views": -3.0}


def test_percentiles_equal_a_plain_sort(spark):
    rng = random.Random(5)
    values = {k: [rng.choice([rng.randrange(-10**7, 10**7), rng.randrange(10**12), 7]) for _ in range(n)]
              for k, n in (("a", 1), ("b", 2), ("c", 100), ("d", 1001))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v long")
    got = {(r["k"], r["percent"]): r["v"] for r in exact_percentiles(rows, ["k"], "v", [50, 99, 100]).collect()}
    assert got == {(k, p): sorted(vs)[math.ceil(len(vs) * p / 100) - 1] for k, vs in values.items() for p in (50, 99, 100)}


def test_tables_equal_sql(spark, sf0001):
    assert_same_rows(topic_audit_from_tables(spark, sf0001), TOPIC_AUDIT_SQL, sf0001)
