"""Marts, reports, landings and range reads over a few made-up events, against values worked out by hand.

The events are those of ``test_dirty_events``: on Saturday 2024-01-06 one user views, adds and buys P1; on Monday
2024-01-08 another adds P2 and starts to check out.  The rest is repeated or damaged.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickmart.operators import incremental, ingest, marts, reports
from clickmart.operators.dedup import dedup_exact
from clickmart.operators.enrich import silver_batch, silver_lean, silver_rich
from clickmart.operators.sessions import sessions_lean, sessions_rich
from clickmart.schemas import BRONZE_ORDER, PRODUCT
from tests.test_dirty_events import made_up_events

SATURDAY, MONDAY = dt.date(2024, 1, 6), dt.date(2024, 1, 8)


@pytest.fixture()
def bronze(spark):
    return made_up_events(spark)


def values(df, *columns):
    """The rows of ``df`` as tuples of ``columns``, sorted."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def only(df, condition):
    """The single row that meets ``condition``, as a dictionary."""
    row, = df.filter(condition).collect()
    return row.asDict()


def assert_holds(row, **expected):
    assert {name: row[name] for name in expected} == expected


def test_exact_repeats_collapse(bronze):
    assert bronze.count() == 13 and dedup_exact(bronze).count() == 12
    assert dedup_exact(bronze).filter("event_id = 'e5'").count() == 2


def test_hourly_lean(bronze):
    got = values(marts.hourly_lean(silver_lean(bronze)), "event_date", "event_hour", "total_events", "unique_users",
                 "unique_sessions", "avg_events_per_user")
    assert got == [(dt.date(2019, 12, 31), 23, 1, 1, 1, 1.0), (SATURDAY, 9, 4, 1, 1, 4.0), (MONDAY, 17, 1, 1, 1, 1.0),
                   (MONDAY, 18, 1, 1, 1, 1.0), (dt.date(2031, 1, 1), 0, 1, 1, 1, 1.0)]


def test_hourly_batch(bronze):
    got = values(marts.hourly_batch(silver_batch(bronze)), "year", "month", "day", "event_hour", "total_events",
                 "purchases", "add_to_cart", "bot_events", "weekend_events", "conversion_rate", "bot_percentage",
                 "avg_events_per_user")
    assert got == [(2024, 1, 6, 9, 4, 1, 1, 0, 4, 100.0, 0.0, 4.0),
                   (2024, 1, 8, 10, 1, 0, 0, 0, 0, 0.0, 0.0, 1.0),
                   (2024, 1, 8, 17, 2, 0, 2, 2, 0, 0.0, 100.0, 2.0),
                   (2024, 1, 8, 18, 1, 0, 0, 0, 0, 0.0, 0.0, 1.0),
                   (2031, 1, 1, 0, 1, 0, 0, 0, 0, 0.0, 0.0, 1.0)]


def test_hourly_rich(bronze):
    hours = marts.hourly_rich(silver_rich(bronze))
    assert hours.count() == 3
    assert_holds(only(hours, "event_hour = 9"), total_events=4, unique_users=1, unique_sessions=1, browsing_events=1,
                 cart_events=1, purchase_events=1, search_events=0, click_events=0, product_interactions=3, bot_events=0,
                 weekend_events=4, mobile_events=4, total_price_exposure=300.0, avg_price=75.0, unique_countries=1,
                 avg_session_duration_sec=10.0, conversion_rate=100.0, avg_events_per_session=4.0,
                 mobile_percentage=100.0, product_interaction_rate=75.0)
    assert_holds(only(hours, "event_hour = 17"), total_events=1, cart_events=1, bot_events=1, mobile_events=0,
                 total_price_exposure=50.0, conversion_rate=0.0, bot_percentage=100.0, product_interaction_rate=100.0)
    # Starting to check out counts as a purchase event.
    assert_holds(only(hours, "event_hour = 18"), purchase_events=1, conversion_rate=100.0, bot_events=0)


def test_product_marts(bronze):
    assert values(marts.product_lean(silver_lean(bronze)), "product_id", "interactions", "unique_users", "avg_price") == [
        ("P1", 3, 1, 100.0), ("P2", 1, 1, 50.0)]
    rich = marts.product_rich(silver_rich(bronze))
    assert_holds(only(rich, "product_id = 'P1'"), total_interactions=3, views=1, cart_adds=1, cart_removes=0, clicks=0,
                 purchases=1, unique_users_interested=1, unique_sessions=1, avg_price=100.0, min_price=100.0,
                 max_price=100.0, total_price_exposure=300.0, avg_session_duration=10.0, mobile_views=3, weekend_views=3,
                 view_to_cart_rate=100.0, cart_abandonment_rate=0.0, mobile_view_rate=100.0, interest_score=9.0)
    assert_holds(only(rich, "product_id = 'P2'"), total_interactions=1, views=0, cart_adds=1, view_to_cart_rate=None,
                 view_to_purchase_rate=None, cart_to_purchase_rate=0.0, mobile_view_rate=0.0, interest_score=3.0)


def test_user_activity_rich(bronze):
    users = marts.user_activity_rich(silver_rich(bronze))
    assert_holds(only(users, "user_id = 'U1'"), total_sessions=1, total_events=4, active_days=1, active_days_span=0,
                 browsing_events=1, cart_events=1, purchase_events=1, product_interactions=3, unique_products_viewed=1,
                 total_price_exposure=300.0, avg_price_viewed=75.0, max_price_viewed=100.0, device_diversity=1,
                 mobile_events=4, total_session_duration_sec=40, events_per_day=4.0, mobile_ratio=100.0)
    assert_holds(only(users, "user_id = 'U2'"), total_events=2, purchase_events=1, total_price_exposure=50.0,
                 avg_price_viewed=25.0, device_diversity=2, mobile_events=0, events_per_day=2.0, mobile_ratio=0.0)


def test_geo_and_device(bronze):
    events = silver_rich(bronze)
    country = only(marts.geo(events), "true")
    assert_holds(country, country="Norvalia", unique_users=2, total_sessions=2, total_events=6, purchases=2,
                 cart_interactions=2, browsing=1, product_views=4, total_price_exposure=350.0, mobile_events=4,
                 weekend_events=4, device_diversity=3, browser_diversity=1, events_per_user=3.0,
                 avg_price_exposure_per_user=175.0, purchase_rate=33.33, mobile_ratio=66.67, weekend_ratio=66.67)
    assert country["avg_session_sec"] == pytest.approx(40 / 6)
    devices = marts.device(events)
    assert values(devices, "device_type", "browser", "total_events", "purchases", "product_views", "business_hours_events",
                  "total_price_exposure", "purchase_rate", "weekend_ratio", "avg_price_per_event") == [
        ("desktop", "chrome", 1, 1, 0, 0, 0.0, 100.0, 0.0, 0.0),
        ("mobile", "chrome", 4, 1, 3, 4, 300.0, 25.0, 100.0, 75.0),
        ("tablet", "chrome", 1, 0, 1, 1, 50.0, 0.0, 0.0, 50.0)]
    summary = [tuple(r) for r in reports.device_summary(devices).collect()]
    assert summary == [("mobile", 4, 25.0, 10.0), ("desktop", 1, 100.0, 0.0), ("tablet", 1, 0.0, 0.0)]


def test_session_marts(bronze):
    monthly = marts.session_monthly(sessions_lean(silver_lean(bronze)))
    assert values(monthly, "year", "month", "sessions", "avg_events_per_session") == [
        (2019, 12, 1, 1.0), (2024, 1, 2, 3.0), (2031, 1, 1, 1.0)]
    daily = marts.session_daily(sessions_rich(silver_rich(bronze)))
    assert daily.count() == 2
    assert_holds(only(daily, "primary_device = 'mobile'"), session_date=SATURDAY, total_sessions=1, unique_users=1,
                 avg_events_per_session=4.0, avg_duration_min=3.5, avg_engagement=19.0, total_page_views=1,
                 total_product_views=1, total_cart_adds=1, total_purchases=1, conversion_rate=100.0, bot_rate=0.0,
                 cart_abandonment_rate=0.0)
    assert_holds(only(daily, "primary_device = 'tablet'"), session_date=MONDAY, avg_events_per_session=2.0,
                 sessions_with_purchase=0, abandoned_carts=1, bot_sessions=1, conversion_rate=0.0, bot_rate=100.0,
                 cart_abandonment_rate=99.01, year=2024, month=1)


def test_conversion_funnel(bronze):
    funnel = marts.conversion_funnel(silver_rich(bronze))
    assert_holds(only(funnel, "day(event_date) = 6"), visitors=1, sessions=1, browsing_events=1, product_views=1,
                 cart_adds=1, cart_removes=0, purchases=1, purchase_sessions=1, total_revenue=300.0, weekend_events=4,
                 visitor_to_session_rate=100.0, view_to_cart_rate=100.0, cart_abandonment_rate=0.0,
                 overall_conversion_rate=100.0, avg_revenue_per_visitor=300.0)
    assert_holds(only(funnel, "day(event_date) = 8"), product_views=0, cart_adds=1, purchases=0, purchase_sessions=0,
                 view_to_cart_rate=None, session_to_view_rate=0.0, cart_to_purchase_rate=0.0,
                 overall_conversion_rate=0.0, avg_revenue_per_visitor=50.0)
    # Days without a rate are left out of its mean.
    assert tuple(reports.funnel_summary(funnel).first()) == (100.0, 100.0, 50.0, 50.0)


def test_top_lists(spark, bronze):
    catalog = spark.createDataFrame([("P1", "Lamp", "home", "decor", 90.0, 40.0, 5, 4.5, SATURDAY)], PRODUCT)
    products = marts.product_batch(silver_batch(bronze), catalog)
    assert [(r["rank"], r["product_id"], r["product_name"], r["popularity_score"])
            for r in reports.top_products(products).collect()] == [(1, "P1", "Lamp", 9), (2, "P2", None, 6)]
    assert reports.top_products(products, k=1).count() == 1
    interest = reports.top_products_interest(marts.product_rich(silver_rich(bronze)))
    assert [(r["rank"], r["product_id"], r["interest_score"]) for r in interest.collect()] == [(1, "P1", 9.0), (2, "P2", 3.0)]
    countries = spark.createDataFrame([("B", 2), (None, 2), ("A", 2), ("C", 3), ("D", 1)], "country string, unique_users long")
    countries = countries.selectExpr("*", "1L AS total_sessions", "1L AS total_events", "0L AS purchases", "0D AS purchase_rate")
    assert [(r["rank"], r["country"]) for r in reports.top_countries(countries, k=4).collect()] == [
        (1, "C"), (2, "A"), (3, "B"), (4, None)]


def test_segment_shares_of_all_users(spark):
    scored = spark.createDataFrame([("Lost",), ("Champions",), ("Loyal",), ("Loyal",), ("Loyal",), ("Lost",)], "segment string")
    assert [tuple(r) for r in reports.segment_distribution(scored).collect()] == [
        ("Loyal", 3, 50.0), ("Lost", 2, 33.33), ("Champions", 1, 16.67)]


def test_previews_and_audit(bronze):
    hours = reports.ordered_preview(marts.hourly_batch(silver_batch(bronze)), k=2)
    assert [tuple(r) for r in hours.collect()] == [(2024, 1, 6, 9, 4, 1, 1, 1, 100.0), (2024, 1, 8, 10, 1, 1, 1, 0, 0.0)]
    audit = reports.load_audit(bronze).first().asDict()
    assert audit == {"rows_read": 13, "rows_after_cleaning": 8, "invalid_removed": 5, "duplicates_removed": 2,
                     "rows_written": 6, "sessions_built": 2}


def test_range_reads(spark, bronze, tmp_root):
    path = os.path.join(tmp_root, "bronze")
    ingest.land_events(bronze, path)
    landed = ingest.read_bronze_events(spark, path)
    for stored in (bronze, landed):
        assert incremental.read_full(stored).count() == 13
        assert values(incremental.read_day(stored, SATURDAY), "event_id") == [("e1",), ("e2",), ("e3",), ("e4",), ("e4",)]

    def after(mark):
        return incremental.read_after_partition(spark, path, mark).count()

    # The undated row is never read; January 2031 comes after any day of January 2024.
    assert [after(m) for m in ("2019-12-30", "2024-01-05", "2024-01-06", "2024-01-31", "2031-01-01")] == [12, 11, 6, 1, 0]


def test_snapshots_replace_and_orders_add_up(spark, tmp_root):
    path = os.path.join(tmp_root, "products")
    for ids in (["P1", "P2"], ["P3"]):
        ingest.land_snapshot(spark.createDataFrame([(i,) for i in ids], "product_id string"), path)
    stored = spark.read.parquet(path)
    assert values(stored, "product_id", "data_source") == [("P3", "generator")]
    assert stored.filter("ingestion_timestamp IS NULL").count() == 0

    def order(order_id, at, status):
        return (order_id, "U1", "n", "S1", at, "order", 1, 10.0, 0.0, 0.0, "card", status, "X", [], dt.datetime(2024, 2, 1))

    path = os.path.join(tmp_root, "orders")
    for rows in ([order("O1", "2024-01-31T23:59:59", "placed"), order("O2", "soon", "placed")],
                 [order("O1", "2024-01-31T23:59:59", "cancelled"), order("O3", "2024-02-01T00:00:00", "placed")]):
        ingest.land_orders(spark.createDataFrame(rows, BRONZE_ORDER), path)
    assert values(ingest.read_bronze_orders(spark, path), "order_id", "order_status", "year", "month") == [
        ("O1", "cancelled", 2024, 1), ("O1", "placed", 2024, 1), ("O2", "placed", None, None), ("O3", "placed", 2024, 2)]
