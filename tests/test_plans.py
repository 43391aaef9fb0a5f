"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

from clickmart.operators import dedup, enrich, marts, segments
from clickmart.operators.cleaning import clean_lean
from clickmart.operators.incremental import read_after_partition
from clickmart.operators.ingest import land_events
from clickmart.sources.tables import shop_events


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_keep_one_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(dedup.dedup_event_id_from_tables(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    head, _, tail = plan.partition("Exchange hashpartitioning")
    assert "Partial" in tail


def test_only_repeated_ids_are_shuffled_whole(spark, sf0001, monkeypatch):
    events = clean_lean(shop_events(spark, sf0001))
    expected = sorted(map(str, dedup.dedup_event_id(events).collect()))
    few = dedup.dedup_event_id_few_repeats(events)
    assert "LeftAnti, BuildRight" in _plan(few) and sorted(map(str, few.collect())) == expected
    assert 0 < events.count() - len(expected) < len(expected)
    monkeypatch.setattr(dedup, "MOST_REPEATS", 0)
    many = dedup.dedup_event_id_few_repeats(events)
    assert "LeftAnti" not in _plan(many) and sorted(map(str, many.collect())) == expected


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    plan = _plan(enrich.enrich_lean_from_tables(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_id)" in plan or "IsNotNull(event_id)" in plan.split("PushedFilters")[1]


def test_marts_aggregate_partially_and_run_no_python(spark, sf0001):
    for job in (marts.hourly_rich_from_tables, marts.geo_from_tables, marts.user_activity_rich_from_tables,
                segments.rfm_ntile_from_tables):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_count" in _plan(marts.hourly_rich_from_tables(spark, sf0001))


def test_rfm_ranks_without_a_global_window(spark, sf0001):
    plan = _plan(segments.rfm_ntile_from_tables(spark, sf0001))
    assert "ntile(" not in plan and "percent_rank(" not in plan
    plan = _plan(segments.rfm_percent_rank_from_tables(spark, sf0001))
    assert "percent_rank(" not in plan


def test_reads_after_a_mark_prune_partitions(spark, sf0001, tmp_root):
    path = os.path.join(tmp_root, "bronze")
    land_events(shop_events(spark, sf0001), path)
    plan = _plan(read_after_partition(spark, path, "2024-06-30"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan


def test_rich_sessions_aggregate_by_hash(spark, sf0001):
    from clickmart.operators import sessions
    plan = _plan(sessions.sessions_rich_from_tables(spark, sf0001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_batch_sessions_aggregate_by_hash(spark, sf0001):
    from clickmart.operators import sessions
    plan = _plan(sessions.sessions_batch_from_tables(spark, sf0001))
    assert "HashAggregate" in plan
    assert plan.count("SortAggregate") <= 2


def test_range_reads_on_typed_bronze_push_timestamp_filters(spark, tmp_root):
    import datetime as dt
    from clickmart.operators.incremental import read_after_date, read_day, read_last_hours
    path = os.path.join(tmp_root, "typed")
    spark.createDataFrame([("e1", dt.datetime(2024, 5, 1, 10)), ("e2", dt.datetime(2024, 6, 1, 10))],
                          "event_id string, event_timestamp timestamp").write.parquet(path)
    bronze = spark.read.parquet(path)
    for df in (read_day(bronze, "2024-05-01"), read_after_date(bronze, "2024-05-15"),
               read_last_hours(bronze, "2024-06-01 12:00:00", 3)):
        scan = [line for line in _plan(df).splitlines() if "PushedFilters" in line][0]
        assert "GreaterThanOrEqual(event_timestamp" in scan
