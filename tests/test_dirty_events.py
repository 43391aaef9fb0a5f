"""Hand-checked dirty events through the three silver profiles, sessions and the product mart.

The rows are made up for the test: one user's clean funnel with an exact
repeat, a later copy of an event, and rows with a missing key, a broken
time and out-of-range years.  2024-01-06 is a Saturday.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clickmart.operators.enrich import enrich_rich, silver_batch, silver_lean, silver_rich
from clickmart.operators.cleaning import clean_rich
from clickmart.operators.dedup import dedup_event_id
from clickmart.operators.marts import product_batch
from clickmart.operators.sessions import sessions_batch, sessions_rich
from clickmart.schemas import BRONZE_EVENT, PRODUCT

T = dt.datetime(2024, 1, 10, 12, 0, 0)

ROWS = [
    # event_id, user, session, time, action, product, price, device, duration
    ("e1", "U1", "S1", "2024-01-06T09:00:00", " Page_View ", None, None, " Mobile ", 10),
    ("e2", "U1", "S1", "2024-01-06T09:01:00", "product_view", "P1", 100.0, "mobile", 10),
    ("e3", "U1", "S1", "2024-01-06T09:02:00", "add_to_cart", "P1", 100.0, "mobile", 10),
    ("e4", "U1", "S1", "2024-01-06T09:03:30", "purchase", "P1", 100.0, "mobile", 10),
    ("e4", "U1", "S1", "2024-01-06T09:03:30", "purchase", "P1", 100.0, "mobile", 10),
    ("e5", "U2", "S2", "2024-01-08T17:00:00", "add_to_cart", "P2", 50.0, "iPad", 0),
    ("e5", "U2", "S2", "2024-01-08T17:59:59", "add_to_cart", "P2", 50.0, "iPad", 0),
    ("e6", "U2", "S2", "2024-01-08T18:00:00", "checkout_start", None, None, None, None),
    (None, "U3", "S3", "2024-01-08T10:00:00", "search", None, None, "desktop", 5),
    ("e7", None, "S3", "2024-01-08T10:00:00", "search", None, None, "desktop", 5),
    ("e8", "U3", "S3", "not-a-time", "search", None, None, "desktop", 5),
    ("e9", "U3", "S4", "2019-12-31T23:59:59", "search", None, None, "desktop", 5),
    ("e10", "U3", "S5", "2031-01-01T00:00:00", "search", None, None, "desktop", 5),
]


def made_up_events(spark):
    """The rows above as bronze events."""
    rows = []
    for eid, user, session, ts, action, product, price, device, dur in ROWS:
        rows.append((eid, session, user, f"name_{user}", ts, "user_event", action, product,
                     None if product is None else f"item {product}", None if product is None else "Home ",
                     price, "/home", device, "chrome", "10.0.0.1", "norvalia", "free", dur, T, "landing/file-1.json"))
    return spark.createDataFrame(rows, BRONZE_EVENT)


@pytest.fixture()
def bronze(spark):
    return made_up_events(spark)


def test_rows_left_per_profile(bronze):
    assert silver_batch(bronze).count() == 9
    assert silver_lean(bronze).count() == 8
    assert silver_rich(bronze).count() == 6


def test_lean_keeps_the_later_copy_and_title_cases_country(bronze):
    rows = {r["event_id"]: r for r in silver_lean(bronze).collect()}
    assert rows["e5"]["event_timestamp"] == dt.datetime(2024, 1, 8, 17, 59, 59)
    assert rows["e1"]["action"] == "page_view" and rows["e1"]["device"] == "mobile"
    assert rows["e1"]["country"] == "Norvalia"
    assert rows["e10"]["event_year"] == 2031


def test_batch_sessions(bronze):
    s1 = [r for r in sessions_batch(silver_batch(bronze)).collect() if r["session_id"] == "S1"][0]
    assert s1["session_duration_min"] == 3.5
    assert s1["engagement_score"] == 11
    assert s1["has_purchase"] is True
    assert s1["device"] == "mobile"


def test_rich_sessions(bronze):
    by_id = {r["session_id"]: r for r in sessions_rich(silver_rich(bronze)).collect()}
    s1, s2 = by_id["S1"], by_id["S2"]
    assert s1["engagement_score"] == 19.0
    assert s1["events_per_minute"] == 1.11
    assert s1["avg_price_viewed"] == 75.0
    assert s2["session_duration_min"] == 0.02
    assert s2["events_per_minute"] == 16.67
    assert s2["engagement_score"] == 5.0
    assert s2["cart_abandoned"] is True and s2["is_bot_session"] is True


def test_rich_flags_and_defaults(bronze):
    rows = {r["event_id"]: r for r in enrich_rich(dedup_event_id(clean_rich(bronze))).collect()}
    e5, e6 = rows["e5"], rows["e6"]
    assert e5["device_type"] == "tablet" and e5["is_business_hours"] is True
    assert e6["device_type"] == "desktop" and e6["is_business_hours"] is False
    assert e6["is_bot"] is False and e6["session_duration_sec"] == 0
    assert e6["category"] == "unknown" and e6["product_name"] == "unknown" and e6["price"] == 0.0
    assert rows["e2"]["category"] == "home"
    assert rows["e1"]["is_weekend"] is True and rows["e1"]["event_dayname"] == "Saturday"


def test_product_funnel(spark, bronze):
    catalog = spark.createDataFrame([("P1", "item P1", "home", "decor", 90.0, 40.0, 5, 4.5, dt.date(2023, 1, 1))],
                                    PRODUCT)
    rows = {r["product_id"]: r for r in product_batch(silver_batch(bronze), catalog).collect()}
    assert rows["P1"]["popularity_score"] == 9 and rows["P1"]["price"] == 90.0
    p2 = rows["P2"]
    assert p2["popularity_score"] == 6
    assert p2["view_to_cart_rate"] is None
    assert p2["cart_to_purchase_rate"] == 0.0
    assert p2["product_name"] is None


def test_first_event_ties_break_per_column(spark):
    # Made-up rows: two events of one session share the earliest time and have no event id.
    rows = [(None, "S9", "U9", "n", "2024-02-01T08:00:00", "user_event", "search", None, None, None, None, "/",
             "tablet", "safari", "1.1.1.1", "X", "free", 5, T, "f"),
            (None, "S9", "U9", "n", "2024-02-01T08:00:00", "user_event", "click", None, None, None, None, "/",
             "mobile", None, "1.1.1.1", "X", "free", 5, T, "f"),
            ("e1", "S9", "U9", "n", "2024-02-01T08:05:00", "user_event", "search", None, None, None, None, "/",
             "desktop", "chrome", "1.1.1.1", "X", "free", 5, T, "f")]
    df = spark.createDataFrame(rows, BRONZE_EVENT)
    s9 = sessions_batch(silver_batch(df)).collect()[0]
    assert s9["device"] == "mobile" and s9["browser"] is None and s9["total_events"] == 3
