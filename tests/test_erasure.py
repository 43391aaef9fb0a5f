"""Erasing users: made-up events and orders, checked down to the single stored file."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmart.operators.ingest import land_events, land_orders, land_snapshot, read_bronze_orders
from clickmart.plans import erasure
from clickmart.plans.lean import LEAN_TABLES, run_lean
from clickmart.plans.storage import table_at
from clickmart.schemas import BRONZE_EVENT, BRONZE_ORDER, USER
from tests.test_dirty_events import T


def _event(event_id, user, name, day, session):
    return (event_id, session, user, name, f"2024-01-{day:02}T09:00:00", "user_event", "search", None, None, None, None, "/",
            "mobile", "chrome", "10.0.0.1", "X", "free", 5, T, "f")


def _order(order_id, user, name):
    return (order_id, user, name, "S1", "2024-01-05T10:00:00", "order", 1, 10.0, 0.0, 0.0, "card", "placed", "X", [], T)


@pytest.fixture()
def stored(spark, tmp_root):
    """Three users' tables: gone1 has two days alone, gone2 an event and an order without a user id."""
    events = [_event("e1", "gone1", "ann", 5, "S1"), _event("e2", "gone1", "ann", 6, "S1"), _event("e3", None, "bob", 7, "S2"),
              _event("e4", "kept", "cy", 7, "S3"), _event("e5", "kept", "ann", 8, "S4")]
    orders = [_order("o1", "gone1", "ann"), _order("o2", None, "bob"), _order("o3", "kept", "cy"), _order("o4", None, None)]
    users = [(i, n, None, None, "X", "Y", None, "free") for i, n in (("gone1", "ann"), ("gone2", "bob"), ("kept", "cy"))]
    land_events(spark.createDataFrame(events, BRONZE_EVENT), table_at(tmp_root, "bronze_events"))
    land_orders(spark.createDataFrame(orders, BRONZE_ORDER), table_at(tmp_root, "bronze_orders"))
    land_snapshot(spark.createDataFrame(users, USER), table_at(tmp_root, "bronze_users"))
    run_lean(spark, table_at(tmp_root, "bronze_events"), tmp_root)
    return tmp_root


def _erase(spark, root, *ids):
    requests = spark.createDataFrame([(i,) for i in ids], "user_id string")
    return {r["table_name"]: tuple(r)[1:] for r in erasure.erase_users(spark, root, requests).collect()}


def _ids_in_files(root):
    """Every user id in any Parquet file under ``root``, old versions included."""
    tables = [pq.ParquetFile(path).read() for path in Path(root).rglob("*.parquet")]
    return {i for t in tables if "user_id" in t.column_names for i in t.column("user_id").to_pylist()} - {None}


def test_erased_users_leave_every_file(spark, stored):
    report = _erase(spark, stored, "gone1", "gone2", "unknown", None)
    assert report["bronze_events"] == (5, 2, 3) and report["bronze_users"] == (3, 1, 2) and report["bronze_orders"] == (4, 4, 2)
    # A kept user with the name of an erased one stays, as the row has a user id.
    assert report["silver_events"] == (4, 2, None) and report["gold_hourly"] == (4, 2, None)
    assert _ids_in_files(stored) == {"kept"}
    orders = read_bronze_orders(spark, table_at(stored, "bronze_orders")).collect()
    assert {r["order_id"]: (r["user_id"], r["username"], r["session_id"], r["total_amount"]) for r in orders} == {
        "o1": (None, None, None, 10.0), "o2": (None, None, None, 10.0), "o3": ("kept", "cy", "S1", 10.0),
        "o4": (None, None, "S1", 10.0)}
    again = _erase(spark, stored, "gone1", "gone2")
    assert {name: row[1] for name, row in again.items()} == {name: row[1] for name, row in report.items()}
    assert all(row[0] == row[1] and not row[2] for row in again.values())


def test_bronze_is_rewritten_without_a_shuffle_unless_many_are_listed(spark, stored, monkeypatch):
    orders, kept = [], erasure.replace_table

    def noted(rows, path, keys=None, in_order=False):
        orders.append(in_order)
        kept(rows, path, keys, in_order)

    monkeypatch.setattr(erasure, "replace_table", noted)
    few = _erase(spark, stored, "gone1")
    assert few["bronze_events"] == (5, 3, 2) and orders[0::2] == [True] * 3
    orders.clear()
    monkeypatch.setattr(erasure, "MOST_PEOPLE", 0)
    many = _erase(spark, stored, "gone2")
    assert many["bronze_events"] == (3, 2, 1) and not any(orders) and _ids_in_files(stored) == {"kept"}


def test_a_failed_erasure_can_be_repeated(spark, stored, monkeypatch):
    def fails(*args, **kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "run_lean", fails)
        with pytest.raises(OSError):
            _erase(spark, stored, "gone1", "gone2")
    report = _erase(spark, stored, "gone1", "gone2")
    assert [report[name][1] for name in ("bronze_events", "bronze_orders", "bronze_users", "silver_events")] == [2, 4, 1, 2]
    assert _ids_in_files(stored) == {"kept"}


def test_nobody_left(spark, stored):
    report = _erase(spark, stored, "gone1", "gone2", "kept")
    assert [report[name][1] for name in LEAN_TABLES] == [0] * len(LEAN_TABLES)
    assert report["bronze_events"][1] == 0 and report["bronze_orders"][1] == 4 and not _ids_in_files(stored)
    assert os.path.isdir(table_at(stored, "silver_events"))
