"""Silver orders and daily revenue on made-up order records, and money sums of values a decimal cannot hold."""

from __future__ import annotations

import datetime as dt
import math

from clickmart.functions.numbers import money_avg, money_sum
from clickmart.operators.orders import order_revenue_daily, product_sales, silver_orders

SCHEMA = ("order_id string, order_timestamp string, total_amount double, discount_applied double, shipping_cost double, "
          "order_status string, ingestion_timestamp timestamp")


def test_latest_state_counts_once(spark):
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    rows = [("a", "2024-05-01T10:00:00", 100.0, 0.1, 5.0, "pending", early),
            ("a", "2024-05-01T10:00:00", 100.0, 0.1, 5.0, " Completed ", late),
            ("b", "2024-05-01 11:00:00", 50.0, 0.0, 0.0, "cancelled", early),
            ("c", "2024-05-01T12:00:00.5", 20.0, None, 1.0, None, early), ("d", "n/a", 7.0, 0.0, 0.0, "completed", early)]
    silver = silver_orders(spark.createDataFrame(rows + rows[:2], SCHEMA))
    assert {r["order_id"]: r["order_status"] for r in silver.collect()} == {
        "a": "completed", "b": "cancelled", "c": None, "d": "completed"}
    days = {r["order_date"]: tuple(r)[1:] for r in order_revenue_daily(silver).collect()}
    assert days == {dt.date(2024, 5, 1): (3, 1, 120.0, 95.0, 0.1, 1), None: (1, 0, 7.0, 7.0, 0.0, 0)}


def test_product_sales_count_an_order_once(spark):
    item = "array<struct<product_id:string,price:double,quantity:int>>"
    rows = [("a", "u1", "completed", [("p", 10.0, 2), ("p", 10.0, 1), ("q", None, 3), (None, 5.0, 1)]),
            ("b", "u1", None, [("p", 20.0, 1), ("r", 1.0, None)]), ("c", "u2", "cancelled", [("p", 99.0, 9)]), ("d", "u3", "paid", None)]
    orders = spark.createDataFrame(rows, f"order_id string, user_id string, order_status string, items {item}")
    products = spark.createDataFrame([("p", "Pen", "office", 4.0), ("q", "Quill", "office", 1.0)],
                                     "product_id string, product_name string, category string, cost double")
    assert {r["product_id"]: tuple(r)[1:] for r in product_sales(orders, products).collect()} == {
        "p": ("Pen", "office", 2, 1, 4, 50.0, 34.0), "q": ("Quill", "office", 1, 1, 3, None, None),
        "r": (None, None, 1, 1, None, None, None)}


def test_money_sums_keep_every_number(spark):
    def total(*prices):
        row = spark.createDataFrame([(p,) for p in prices], "price double").agg(money_sum("price"), money_avg("price")).first()
        return tuple(row)

    assert total(0.1, 0.2, None) == (0.3, 0.15)
    assert total(1e30, 1.0) == (1e30, 5e29)
    assert total(1e-11, 1e-11) == (2e-11, 1e-11)
    assert total(math.inf, 1.0) == (math.inf, math.inf)
    assert all(math.isnan(x) for x in total(math.nan, 1.0))
    assert total(None) == (None, None)
