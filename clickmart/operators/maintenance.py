"""Compaction of date-partitioned bronze Parquet.

Streams and small landings leave many small files.  Compaction rewrites
recent days (or the whole table) into fewer files without losing or
repeating rows:

* ``compact_to_staging`` writes the selected days to a sibling staging
  path, one file per event date, and leaves bronze untouched;
* ``compact_recent`` stages, checks the staged count against the source,
  then replaces only those day partitions from the staged copy (dynamic
  partition overwrite), one file each;
* ``compact_all`` stages the whole table with at most ``tasks`` files per
  partition, sized by the day's row count, checks the count, and exchanges
  the two folders.  The table as it was stays at the staging path until the
  next compaction.

Bronze is never overwritten while it is being read.  Days are selected on the partition columns, so only their
folders are read, and every row of a selected day moves together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.ingest import DAY_KEYS, read_bronze_events
from clickmart.sources.files import finish_swap, swap_tables

STAGING_SUFFIX = "_compacted_tmp"

#: Rows that one task sorts and writes, about, when recent days are compacted. A day is never split.
ROWS_PER_TASK = 250_000


class CompactionCheckFailed(RuntimeError):
    """The staged copy does not hold the same number of rows as the source."""


def staging_path(bronze_path: str) -> str:
    return bronze_path.rstrip("/") + STAGING_SUFFIX


def _recent_days(spark: SparkSession, bronze_path: str, as_of, days_back: int) -> DataFrame:
    first = (dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=days_back))
    bronze = read_bronze_events(spark, bronze_path)
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    on_or_after = ((y > first.year) | ((y == first.year) & (m > first.month))
                   | ((y == first.year) & (m == first.month) & (d >= first.day)))
    return bronze.filter(on_or_after).withColumn("event_date", F.make_date(y, m, d))


def _tasks(rows: int, target_files: int) -> int:
    return max(target_files, ceil(rows / ROWS_PER_TASK))


def compact_to_staging(spark: SparkSession, bronze_path: str, as_of, days_back: int = 1,
                       target_files: int = 16) -> str | None:
    """Stage recent days, one file per event date; returns the staging path, or None if nothing matched.

    ``target_files`` tasks write them, or more if many rows are selected.
    """
    selected = _recent_days(spark, bronze_path, as_of, days_back)
    rows = selected.count()
    if not rows:
        return None
    path = staging_path(bronze_path)
    (selected.repartition(_tasks(rows, target_files), "event_date").write.mode("overwrite")
     .option("compression", "snappy").partitionBy("event_date").parquet(path))
    return path


def _checked(source: DataFrame, staged: DataFrame) -> int:
    """The number of rows, which must be the same in both."""
    expected, got = source.count(), staged.count()
    if expected != got:
        raise CompactionCheckFailed(f"staged {got} rows, source holds {expected}")
    return got


def compact_recent(spark: SparkSession, bronze_path: str, as_of, days_back: int = 1,
                   target_files: int = 16) -> bool:
    """Compact recent day partitions in place; returns False when there was nothing to do."""
    selected = _recent_days(spark, bronze_path, as_of, days_back)
    path = compact_to_staging(spark, bronze_path, as_of, days_back, target_files)
    if path is None:
        return False
    staged = spark.read.parquet(path)
    rows = _checked(selected, staged)
    columns = read_bronze_events(spark, bronze_path).columns
    # One task per replaced day, so each replaced partition gets one file.
    replacement = staged.select(*columns).repartition(_tasks(rows, target_files), *DAY_KEYS)
    (replacement.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(*DAY_KEYS).parquet(bronze_path))
    return True


def spread_by_day(df: DataFrame, max_files: int, rows_per_file: int = 1_000_000) -> DataFrame:
    """Cluster rows for a day-partitioned write with 1..``max_files`` files per day.

    Each day gets ``ceil(rows / rows_per_file)`` files, capped at
    ``max_files``; rows pick a file by a hash of the row, so a heavy day is
    written by several tasks in parallel while a small day stays one file.
    The per-day counts are one row per calendar day, so they are broadcast.
    The number of tasks grows with the table, so that each sorts about a
    quarter of ``rows_per_file``.
    """
    per_day = (df.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn("__files", F.least(F.lit(max_files),
                                              F.greatest(F.lit(1), F.ceil(F.col("__rows") / rows_per_file)))))
    # Rows without a date form a partition too, so the days are matched null-safely.
    days = F.broadcast(per_day.drop("__rows").withColumnsRenamed({k: f"__{k}" for k in DAY_KEYS}))
    same_day = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in DAY_KEYS])
    tagged = df.join(days, same_day, "left").drop(*[f"__{k}" for k in DAY_KEYS])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__files"))
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
                     ceil(4 * df.count() / rows_per_file))
    return tagged.withColumn("__salt", salt).repartition(partitions, *DAY_KEYS, "__salt").drop("__files", "__salt")


def compact_all(spark: SparkSession, bronze_path: str, tasks: int = 8, rows_per_file: int = 1_000_000) -> None:
    """Rewrite the whole table with at most ``tasks`` files per day partition, keeping the layout.

    Rows that a stream adds while this runs are not in the staged copy, so streams into the table must be stopped.
    An exchange that an earlier run did not finish is finished first.
    """
    path = staging_path(bronze_path)
    finish_swap(spark, bronze_path, path)
    bronze = read_bronze_events(spark, bronze_path)
    (spread_by_day(bronze, tasks, rows_per_file).write.mode("overwrite").option("compression", "snappy")
     .partitionBy(*DAY_KEYS).parquet(path))
    _checked(bronze, read_bronze_events(spark, path))
    swap_tables(spark, bronze_path, path)
