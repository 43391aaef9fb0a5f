"""Incremental runs: selection bounds, the mark's life cycle, and runs split by arrival."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickmart.operators.incremental import (DEFAULT_MARK, read_after_date, read_last_hours, read_mark, reset_mark,
                                             store_mark, touched_dates)
from clickmart.plans.lean import run_lean
from clickmart.plans.rich import run_rich_mode
from clickmart.plans.storage import table_at
from clickmart.schemas import BRONZE_EVENT
from clickmart.session import table_path

T = dt.datetime(2024, 2, 2, 0, 0, 0)


def _bronze(spark, rows):
    """Made-up bronze events from (user, session, time text, ingestion time)."""
    full = [(f"e{i}", s, u, f"n{u}", ts, "user_event", "page_view", None, None, None, None, "/", "mobile", "chrome",
             "1.1.1.1", "Norvalia", "free", 5, ing, "f.json") for i, (u, s, ts, ing) in enumerate(rows)]
    return spark.createDataFrame(full, BRONZE_EVENT)


def test_after_date_is_strict_and_unbounded(spark):
    b = _bronze(spark, [("U", "S", "2024-01-31T10:00:00", T), ("U", "S", "2024-02-01 00:00:00", T),
                        ("U", "S", "2025-01-01T00:00:00.5", T), ("U", "S", "bad", T)])
    got = sorted(r["event_timestamp"] for r in read_after_date(b, "2024-01-31").collect())
    assert got == ["2024-02-01 00:00:00", "2025-01-01T00:00:00.5"]
    hours = read_last_hours(b, "2024-02-01 01:00:00", 2).collect()
    assert len(hours) == 2


def test_mark_store_read_reset(spark, tmp_root):
    path = os.path.join(tmp_root, "mark")
    assert read_mark(spark, path) == DEFAULT_MARK
    store_mark(spark, path, "2024-03-05")
    store_mark(spark, path, None)
    assert read_mark(spark, path) == "2024-03-05"
    store_mark(spark, path, "2024-03-09")
    assert read_mark(spark, path) == "2024-03-09"
    reset_mark(spark, path)
    assert read_mark(spark, path) == DEFAULT_MARK


def test_touched_dates_follow_copies_and_sessions(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    b = _bronze(spark, [("U1", "S1", "2024-01-10T23:59:00", old), ("U1", "S1", "2024-01-11T00:01:00", old),
                        ("U1", "S1", "2024-01-11T00:02:00", new), ("U2", "S2", "2024-01-20T10:00:00", old),
                        ("U3", "S3", "2024-01-25T10:00:00", new)])
    dates = sorted(r["event_date"] for r in touched_dates(b, dt.datetime(2024, 2, 1)).collect())
    assert dates == [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 25)]


def test_touched_dates_follow_long_chains_in_few_jobs(spark):
    """Sixty made-up sessions, each past midnight, chain sixty-one dates; the number of Spark jobs must not grow with them."""
    old, new, first = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1), dt.date(2024, 1, 10)
    days = [first + dt.timedelta(days=i) for i in range(61)]
    rows = [(f"U{i}", "S", f"{day}T{time}", old) for i in range(60)
            for day, time in ((days[i], "23:59:00"), (days[i + 1], "00:01:00"))]
    b = _bronze(spark, [*rows, ("V", "S", f"{days[60]}T12:00:00", new), ("W", "S", "2024-04-01T12:00:00", old)])
    spark.sparkContext.setJobGroup("touched", "touched dates")
    try:
        dates = sorted(r["event_date"] for r in touched_dates(b, dt.datetime(2024, 4, 15)).collect())
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("touched")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert dates == days
    assert len(jobs) < 30


def _tables(spark, root, names):
    out = {}
    for name in names:
        df = spark.read.parquet(table_at(root, name))
        df = df.drop(*[c for c in ("processing_timestamp", "generated_at") if c in df.columns])
        out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


@pytest.mark.parametrize("parts", [3])
def test_lean_runs_split_by_arrival_equal_one_run(spark, sf0001, tmp_root, parts):
    events = spark.read.parquet(table_path(sf0001, "shop_events"))
    cuts = [r[0] for r in events.select(F.percentile_approx("ingestion_timestamp", [i / parts for i in range(1, parts)]))
            .collect()][0]
    bronze = os.path.join(tmp_root, "bronze")
    split_root, whole_root = os.path.join(tmp_root, "split"), os.path.join(tmp_root, "whole")
    for i in range(parts):
        upper = cuts[i] if i < len(cuts) else None
        part = events if upper is None else events.filter(F.col("ingestion_timestamp") <= F.lit(upper))
        part.write.mode("overwrite").parquet(bronze)
        run_lean(spark, bronze, split_root)
    whole = run_lean(spark, bronze, whole_root).collect()
    split = run_lean(spark, bronze, split_root).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, split))
    names = ["silver_events", "silver_sessions", "gold_hourly", "gold_products", "gold_users", "gold_sessions"]
    assert _tables(spark, split_root, names) == _tables(spark, whole_root, names)


def test_lean_rejects_unknown_format_and_rich_unknown_mode(spark, tmp_root):
    with pytest.raises(ValueError):
        run_lean(spark, tmp_root, os.path.join(tmp_root, "x"), "csv")
    with pytest.raises(ValueError):
        run_rich_mode(spark, tmp_root, os.path.join(tmp_root, "y"), "weekly", "2024-12-31")
    assert not os.path.exists(os.path.join(tmp_root, "x")) and not os.path.exists(os.path.join(tmp_root, "y"))


def test_empty_bronze_or_selection_writes_nothing(spark, tmp_root):
    empty = spark.createDataFrame([], BRONZE_EVENT)
    bronze = os.path.join(tmp_root, "bronze")
    empty.write.parquet(bronze)
    root = os.path.join(tmp_root, "lean")
    counts = run_lean(spark, bronze, root).collect()
    assert not os.path.exists(root)
    assert all(r["rows"] is None for r in counts) and all(r["mark"] == dt.date(2024, 1, 1) for r in counts)
    one = _bronze(spark, [("U", "S", "2024-01-31T10:00:00", T)])
    one.write.mode("overwrite").parquet(bronze)
    rich_root = os.path.join(tmp_root, "rich")
    out = run_rich_mode(spark, bronze, rich_root, "today", "2024-05-05 12:00:00").collect()
    assert not os.path.exists(rich_root) and all(r["rows"] is None for r in out)


def test_lean_run_over_raw_json_bronze(spark, sf0001, tmp_root):
    messages = spark.read.parquet(table_path(sf0001, "event_messages"))
    raw = os.path.join(tmp_root, "raw")
    (messages.filter((F.col("topic") == "shop.user-events") & F.col("value").isNotNull())
     .select("value").write.text(raw))
    out = run_lean(spark, raw, os.path.join(tmp_root, "lean"), "json").collect()
    rows = {r["table_name"]: r["rows"] for r in out}
    assert rows["silver_events"] > 0 and rows["silver_sessions"] > 0
    again = run_lean(spark, raw, os.path.join(tmp_root, "lean"), "json").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_unreadable_mark_reads_as_default(spark, tmp_root):
    path = os.path.join(tmp_root, "mark")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as fh:
        fh.write("not a parquet file")
    assert read_mark(spark, path) == DEFAULT_MARK
