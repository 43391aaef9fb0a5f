"""Compaction keeps every row and the layout, and touches only the days it compacts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickmart.operators import maintenance
from clickmart.operators.ingest import DAY_KEYS, read_bronze_events, with_day_partitions
from clickmart.operators.maintenance import compact_all, compact_recent, compact_to_staging, spread_by_day, staging_path
from clickmart.schemas import BRONZE_EVENT

T = dt.datetime(2024, 1, 5)


def _small_files(spark, path):
    """Three days of made-up events, ten files each, plus an unparsable time."""
    rows = [(f"e{d}{i}", "S", "U", "n", f"2024-01-0{d}T10:{i:02d}:00", "user_event", "click", None, None, None, None,
             "/", "mobile", "chrome", "1.1.1.1", "X", "free", 1, T, "f") for d in (1, 2, 3) for i in range(30)]
    rows.append(("bad", "S", "U", "n", "never", "user_event", "click", None, None, None, None, "/", "mobile",
                 "chrome", "1.1.1.1", "X", "free", 1, T, "f"))
    df = with_day_partitions(spark.createDataFrame(rows, BRONZE_EVENT))
    df.repartition(10).write.partitionBy(*DAY_KEYS).parquet(path)


def _files(path, day):
    folder = os.path.join(path, "year=2024", "month=1", f"day={day}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _rows(spark, path):
    return sorted(map(tuple, read_bronze_events(spark, path).collect()))


def test_compact_recent_keeps_rows_and_older_days(spark, tmp_root):
    path = os.path.join(tmp_root, "bronze")
    _small_files(spark, path)
    before, day1 = _rows(spark, path), _files(path, 1)
    staged = compact_to_staging(spark, path, "2024-01-03", days_back=1)
    assert staged == staging_path(path)
    assert spark.read.parquet(staged).count() == 60 and _rows(spark, path) == before
    assert compact_recent(spark, path, "2024-01-03", days_back=1)
    assert _rows(spark, path) == before
    assert _files(path, 1) == day1
    assert len(_files(path, 2)) == 1 and len(_files(path, 3)) == 1
    assert compact_recent(spark, path, "2024-01-03", days_back=1)
    assert _rows(spark, path) == before
    assert compact_to_staging(spark, path, "2030-01-01") is None


def test_compact_all_caps_files_and_keeps_layout(spark, tmp_root):
    path = os.path.join(tmp_root, "bronze")
    _small_files(spark, path)
    before = _rows(spark, path)
    compact_all(spark, path, tasks=8, rows_per_file=10)
    assert _rows(spark, path) == before
    for day in (1, 2, 3):
        assert 1 <= len(_files(path, day)) <= 8
    nulls = read_bronze_events(spark, path).filter(F.col("year").isNull()).count()
    assert nulls == 1


def test_compaction_tasks_grow_with_the_table(spark, tmp_root):
    path = os.path.join(tmp_root, "bronze")
    _small_files(spark, path)
    spread = spread_by_day(read_bronze_events(spark, path), 8, rows_per_file=10)
    assert spread.rdd.getNumPartitions() == 37 and spread.count() == 91


def _tasks_that_wrote(spark, path):
    return {name.rpartition("/part-")[2][:5] for name in spark.read.parquet(path).inputFiles()}


def test_staging_recent_days_takes_more_tasks_for_more_rows(spark, tmp_root, monkeypatch):
    path = os.path.join(tmp_root, "bronze")
    _small_files(spark, path)
    monkeypatch.setattr(maintenance, "ROWS_PER_TASK", 2)
    staged = compact_to_staging(spark, path, "2024-01-03", days_back=2, target_files=1)
    assert len(_tasks_that_wrote(spark, staged)) == 3 and len(spark.read.parquet(staged).inputFiles()) == 3


def test_replacing_recent_days_takes_more_tasks_for_more_rows(spark, tmp_root, monkeypatch):
    path = os.path.join(tmp_root, "bronze")
    _small_files(spark, path)
    before = _rows(spark, path)
    monkeypatch.setattr(maintenance, "ROWS_PER_TASK", 2)
    assert compact_recent(spark, path, "2024-01-03", days_back=2, target_files=1)
    assert len(_tasks_that_wrote(spark, os.path.join(path, "year=2024"))) == 3 and _rows(spark, path) == before
    assert [len(_files(path, day)) for day in (1, 2, 3)] == [1, 1, 1]
