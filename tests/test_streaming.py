"""Streams over landed messages: late rows, restarts from a checkpoint, and retried batches."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from clickmart.schemas import MESSAGE
from clickmart.sources.broker import landed_messages_stream
from clickmart.streaming import ingest

BROKER_TIME = dt.datetime(2024, 12, 14, 10, 0, 0)


def _metric(spark, folder, name, rows):
    """Write made-up metric messages (time, user) as one landed file."""
    data = [("shop.metrics", 0, i, user, json.dumps({"event_type": "view", "user_id": user, "timestamp": ts,
                                                     "value": 1.0, "page": "/"}), BROKER_TIME)
            for i, (ts, user) in enumerate(rows)]
    spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _events(spark, folder, name, start, n):
    """Write made-up user-event messages, plus one truncated message, as one landed file."""
    data = []
    for i in range(start, start + n):
        payload = {"event_id": f"ev-{i}", "session_id": "SES_1", "user_id": "USER_0000001",
                   "event_timestamp": f"2024-12-14T10:{i % 60:02d}:00", "action": "page_view", "price": 1.5}
        data.append(("shop.user-events", 0, i, "USER_0000001", json.dumps(payload), BROKER_TIME))
    data.append(("shop.user-events", 0, start + n, None, '{"event_id": "broken', BROKER_TIME))
    spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_restart_resumes_without_loss_or_repeats(spark, tmp_root):
    folder, out, ck = (os.path.join(tmp_root, p) for p in ("in", "out", "ck"))
    _events(spark, folder, "a", 0, 5)
    q = ingest.events_to_bronze(landed_messages_stream(spark, folder + "/*"), out, ck, available_now=True)
    q.awaitTermination()
    _events(spark, folder, "b", 100, 3)
    for _ in range(2):
        q = ingest.events_to_bronze(landed_messages_stream(spark, folder + "/*"), out, ck, available_now=True)
        q.awaitTermination()
    stored = spark.read.parquet(out)
    assert stored.count() == 10
    assert stored.filter(F.col("event_id").isNull()).count() == 2
    assert stored.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count() == 8


def test_retried_batch_replaces_its_output(spark, tmp_root):
    out = os.path.join(tmp_root, "batches")
    batch = spark.range(10).withColumnRenamed("id", "n")
    write = ingest.batch_writer(out)
    write(batch, 3)
    write(batch, 3)
    stored = spark.read.parquet(out)
    assert stored.count() == 10 and {r["batch_id"] for r in stored.select("batch_id").distinct().collect()} == {3}
    assert ingest.files_for(99_999) == 1 and ingest.files_for(250_000) == 2


def test_raw_landing_skips_invalid_json_and_caps_file_size(spark, tmp_root):
    folder, out, ck = (os.path.join(tmp_root, p) for p in ("in", "out", "ck"))
    values = ['{"a": 1}', "[1, 2, 3]", '{"a": ', "junk", None] + [f'{{"n": {i}}}' for i in range(12)]
    data = [("shop.user-events", 0, i, "k", v, BROKER_TIME) for i, v in enumerate(values)]
    spark.createDataFrame(data, MESSAGE).coalesce(1).write.parquet(os.path.join(folder, "m"))
    ingest.land_raw_json(landed_messages_stream(spark, folder + "/*"), out, ck, available_now=True,
                         records_per_file=5).awaitTermination()
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == sorted(['{"a": 1}', "[1, 2, 3]"] + [f'{{"n": {i}}}' for i in range(12)])
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert all(sum(1 for _ in open(os.path.join(out, f))) <= 5 for f in files)


def _user_events(spark, folder, name, rows):
    """Write made-up user-event messages (time, user, action) as one landed file."""
    data = []
    for i, (ts, user, action) in enumerate(rows):
        payload = {"event_id": f"{name}-{i}", "session_id": f"SES_{user}", "user_id": user, "event_timestamp": ts,
                   "action": action}
        data.append(("shop.user-events", 0, i, user, json.dumps(payload), BROKER_TIME))
    spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_streamed_orders_are_stored_once(spark, tmp_root):
    folder, out, ck = (os.path.join(tmp_root, p) for p in ("in", "out", "ck"))

    def run(name, *values):
        # Made-up order messages.
        data = [("shop.orders", 0, i, "U", v, BROKER_TIME) for i, v in enumerate(values)]
        spark.createDataFrame(data, MESSAGE).coalesce(1).write.parquet(os.path.join(folder, name))
        ingest.orders_to_bronze(landed_messages_stream(spark, folder + "/*"), out, ck, available_now=True).awaitTermination()
        return sorted(((r["order_id"], r["net_amount"], r["year"], r["month"]) for r in spark.read.parquet(out).collect()), key=str)

    first = json.dumps({"order_id": "O1", "order_timestamp": "2024-03-31T23:00:00", "total_amount": 200.0,
                        "discount_applied": 0.25, "shipping_cost": 10.0, "items": []})
    assert run("run1", first, '{"order_id": "O') == [("O1", 160.0, 2024, 3), (None, None, None, None)]
    assert run("run2", first.replace("O1", "O2")) == [("O1", 160.0, 2024, 3), ("O2", 160.0, 2024, 3), (None, None, None, None)]


def test_decoder_adds_hour_and_keeps_broken_messages(spark):
    from clickmart.operators.decode import decode_events, decode_orders
    # Made-up messages: a good event, a price sent as text, a truncated payload and a NULL value.
    values = ['{"event_id": "a", "event_timestamp": "2024-12-14 06:05:00.5", "price": 3.5}',
              '{"event_id": "b", "event_timestamp": "2024-12-14T07:00:00", "price": "3.5"}',
              '{"event_id": "c", "event_ti', None]
    data = [("shop.user-events", 0, i, "k", v, BROKER_TIME) for i, v in enumerate(values)]
    rows = decode_events(spark.createDataFrame(data, MESSAGE), with_hour=True)
    got = [(r["event_id"], r["price"], r["hour"]) for r in rows.collect()]
    assert sorted(got, key=str) == sorted([(None, None, None), (None, None, None), ("a", 3.5, 6), ("b", None, 7)], key=str)
    orders = spark.createDataFrame([("shop.orders", 0, 0, "U", json.dumps(
        {"order_id": "O", "total_amount": 200.0, "discount_applied": 0.25, "shipping_cost": 10.0,
         "items": [{"product_id": "P", "product_name": None, "price": 1.0, "quantity": 2}]}), BROKER_TIME)], MESSAGE)
    o = decode_orders(orders).collect()[0]
    assert o["net_amount"] == 160.0 and o["items"][0]["quantity"] == 2


def test_subscribe_rejects_unknown_start(spark):
    import pytest
    from clickmart.sources.broker import subscribe
    with pytest.raises(ValueError):
        subscribe(spark, "localhost:9092", ["shop.user-events"], starting="middle")
