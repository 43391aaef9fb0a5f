"""Order runs, journeys, retention, active users, traffic levels and concurrent sessions on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from clickmart.operators.audience import ACTIVE_USERS_SQL, active_users, active_users_from_tables, store_daily_users, user_retention
from clickmart.operators.journeys import order_journeys
from clickmart.operators.traffic import concurrent_sessions, traffic_cube
from clickmart.plans.orders import ORDER_TABLES, run_orders
from clickmart.plans.storage import table_at
from clickmart.schemas import BRONZE_ORDER
from clickmart.sources.tables import shop_orders, shop_products
from tests.compare import duck


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order_row(order_id, ordered, status, landed, total=10.0):
    row = dict.fromkeys(BRONZE_ORDER.fieldNames())
    return row | {"order_id": order_id, "order_timestamp": ordered, "order_status": status, "total_amount": total,
                  "discount_applied": 0.0, "shipping_cost": 0.0, "items": [], "ingestion_timestamp": time(landed)}


def tables(spark, root):
    return {name: sorted(str(r) for r in spark.read.parquet(table_at(root, name)).collect()) for name in ORDER_TABLES}


def test_a_late_cancellation_lowers_its_own_day(spark, sf0001, tmp_root):
    first = [order_row("a", "2024-05-31T10:00:00", "completed", "2024-06-01"), order_row("b", "2024-05-31T11:00:00", "completed", "2024-06-01", 5.0),
             order_row("c", "2024-04-02T11:00:00", "completed", "2024-06-01", 7.0)]
    second = [order_row("a", "2024-05-31T10:00:00", "cancelled", "2024-07-01"), order_row("c", "n/a", "completed", "2024-07-01", 7.0)]
    products = shop_products(spark, sf0001)
    for rows in (first, first + second, first + second):
        run_orders(spark, spark.createDataFrame(rows, BRONZE_ORDER), products, tmp_root)
    days = spark.read.parquet(table_at(tmp_root, "gold_order_revenue")).collect()
    assert {str(r["order_date"]): (r["orders"], r["cancelled_orders"], r["net_revenue"]) for r in days} == {
        "2024-05-31": (2, 1, 5.0), "None": (1, 0, 7.0)}
    assert spark.read.parquet(table_at(tmp_root, "bronze_orders")).count() == 5


def test_split_order_runs_equal_one_run_even_after_a_stop(spark, sf0001, tmp_root):
    orders, products = shop_orders(spark, sf0001), shop_products(spark, sf0001)
    times = sorted(r[0] for r in orders.select("ingestion_timestamp").collect())
    once, split = os.path.join(tmp_root, "once"), os.path.join(tmp_root, "split")
    expected = sorted(map(tuple, run_orders(spark, orders, products, once).collect()))
    for share in (0.4, 0.7, 1, 1):
        part = orders.filter(F.col("ingestion_timestamp") <= F.lit(times[int(share * (len(times) - 1))]))
        if share == 0.7:
            # A run that stops after it has landed a part of its rows.
            mark = spark.read.parquet(table_at(split, "state_arrival")).first()[0]
            landed = part.filter(F.col("ingestion_timestamp") > F.lit(mark)).limit(3)
            ordered = F.to_timestamp("order_timestamp")
            landed.withColumns({"year": F.year(ordered), "month": F.month(ordered)}).write.mode("append").partitionBy("year", "month").parquet(
                table_at(split, "bronze_orders"))
        found = run_orders(spark, part, products, split)
    assert sorted(map(tuple, found.collect())) == expected
    assert tables(spark, split) == tables(spark, once)


def test_each_order_has_its_own_journey(spark):
    events = spark.createDataFrame(
        [("u", "s", time(f"2024-05-01 {clock}"), action, product) for clock, action, product in
         [("09:10", "product_view", "p"), ("10:00", "add_to_cart", "q"), ("10:00", "search", None), ("12:00", "product_view", "r")]]
        + [("v", "s", time("2024-05-01 08:00"), "product_view", "r")],
        "user_id string, session_id string, event_timestamp timestamp, action string, product_id string")
    items = [[("p",), ("q",), ("q",), (None,), ("r",)]]
    orders = spark.createDataFrame(
        [("early", "u", "s", time("2024-05-01 09:30"), 1.0, *items), ("same", "u", "s", time("2024-05-01 10:00"), 2.0, *items),
         ("late", "u", "s", time("2024-05-01 23:00"), 3.0, None), ("none", "u", None, time("2024-05-01 23:00"), 4.0, *items),
         ("first", "u", "s", time("2024-05-01 09:00"), None, [])],
        "order_id string, user_id string, session_id string, order_timestamp timestamp, net_amount double, items array<struct<product_id:string>>")
    found = {r["order_id"]: tuple(r)[3:] for r in order_journeys(orders, events).collect()}
    assert found == {"early": (1, 1, 0, 20.0, 3, 1), "same": (3, 1, 1, 50.0, 3, 2), "late": (4, 2, 1, 830.0, 0, 0),
                     "none": (0, 0, 0, None, 3, 0), "first": (0, 0, 0, None, 0, 0)}


def days_of(spark, *rows):
    return spark.createDataFrame([(user, dt.date.fromisoformat(day)) for user, day in rows], "user_id string, event_date date")


def test_retention_follows_each_cohort(spark):
    events = days_of(spark, ("a", "2023-12-31"), ("a", "2024-01-01"), ("b", "2023-12-02"), ("b", "2023-12-03"), ("a", "2024-12-01"),
                     ("c", "2024-01-09"), ("c", "2024-01-09"))
    found = sorted((str(r[0]), *r[1:]) for r in user_retention(events).collect())
    assert found == [("2023-12-01", 0, 2, 2, 100.0), ("2023-12-01", 1, 2, 1, 50.0), ("2023-12-01", 12, 2, 1, 50.0),
                     ("2024-01-01", 0, 1, 1, 100.0)]


def test_active_users_from_renewed_daily_summaries(spark, tmp_root):
    path = os.path.join(tmp_root, "daily")
    start = dt.date(2024, 5, 1)
    rows = [(f"u{(7 * day + i) % 900}", str(start + dt.timedelta(days=day))) for day in range(40) for i in range(300)]
    store_daily_users(days_of(spark, *rows[:-300], ("gone", "2024-07-01")), path)
    late = [*rows, ("late", "2024-05-20")]
    store_daily_users(days_of(spark, *late), path, [dt.date(2024, 6, 9), dt.date(2024, 5, 20), dt.date(2024, 7, 1)])
    found = {r["event_date"]: tuple(r)[1:] for r in active_users(spark, path).collect()}
    assert len(found) == 40
    for day, (daily, weekly, monthly) in found.items():
        exact = [len({u for u, d in late if day - dt.timedelta(days=n) < dt.date.fromisoformat(d) <= day}) for n in (1, 7, 30)]
        assert daily == exact[0] and all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip((weekly, monthly), exact[1:]))


def test_active_users_of_the_tables_are_within_the_error(spark, sf0001):
    found = {r["event_date"]: tuple(r)[1:] for r in active_users_from_tables(spark, sf0001).collect()}
    exact = {day.date() if hasattr(day, "date") else day: rest for day, *rest in duck(sf0001).execute(ACTIVE_USERS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for day in found for a, b in zip(found[day], exact[day]))


def test_traffic_levels_tell_unknown_from_all(spark):
    schema = "country string, device_type string, browser string, user_id string, session_id string, action string"
    rows = [("X", "mobile", "b", "u", "s1", "purchase"), ("X", "mobile", None, "u", "s2", "click"), (None, "mobile", "b", "v", "s3", "click")]
    cube = traffic_cube(spark.createDataFrame(rows, schema)).collect()
    found = {tuple("*" if all_ else value for value, all_ in zip(r[:3], r[3:6])): tuple(r)[6:] for r in cube}
    assert len(found) == len(cube) and found["*", "*", "*"] == (3, 2, 3, 1, 33.33)
    assert found[None, "*", "*"] == (1, 1, 1, 0, 0.0) and found["X", "*", "*"] == (2, 1, 2, 1, 50.0)
    assert found["*", "*", None] == (1, 1, 1, 0, 0.0) and found["*", "mobile", "b"] == (2, 2, 2, 1, 50.0)
    assert traffic_cube(spark.createDataFrame([], schema)).count() == 0


def test_concurrent_sessions_equal_a_plain_count(spark):
    rng = random.Random(5)
    start = time("2024-05-01")
    spans = [(a := start + dt.timedelta(minutes=10 * rng.randrange(200)), a + dt.timedelta(minutes=10 * rng.choice([0, 0, 1, 2, 9, 40])))
             for _ in range(60)] + [(start + dt.timedelta(hours=60), start + dt.timedelta(hours=63))]
    expected = {}
    for hour in (start + dt.timedelta(hours=h) for h in range(70)):
        reached = [(a, b) for a, b in spans if a < hour + dt.timedelta(hours=1) and b >= hour]
        moments = [(-sum(a <= m <= b for a, b in reached), m) for m in {max(a, hour) for a, _ in reached}]
        if reached:
            most, when = min(moments)
            expected[hour.date(), hour.hour] = (len(reached), -most, when)
    sessions = spark.createDataFrame(spans, "session_start timestamp, session_end timestamp")
    assert {(r[0], r[1]): tuple(r)[2:] for r in concurrent_sessions(sessions).collect()} == expected
    assert concurrent_sessions(sessions.limit(0)).count() == 0
