"""Range selection of bronze rows and the incremental load's state.

* ``read_full``, ``read_after_date``, ``read_day``, ``read_last_hours``
  select rows by event time.  On typed bronze the predicate is a plain
  timestamp range, which reaches the Parquet scan as a pushed filter.
* ``read_after_partition`` compares ``(year, month, day)`` in order, so the
  predicate is on partition columns only and older folders are never listed
  for reading.
* The high-water mark is a state table of one row, replaced by each store and
  emptied by a reset.  A mark lost while it is replaced reads as the default,
  which only makes the next load start earlier.
* ``touched_dates`` finds the event dates an increment must rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.times import event_time_column, time_sql
from clickmart.operators.enrich import ENRICH_LEAN_SQL, silver_lean
from clickmart.operators.ingest import DAY_KEYS, read_bronze_events
from clickmart.schemas import MARK
from clickmart.session import scratch_path
from clickmart.sources.tables import shop_events

DEFAULT_MARK = "2024-01-01"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else dt.date.fromisoformat(str(value)[:10])


def _as_timestamp(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def read_full(bronze: DataFrame) -> DataFrame:
    return bronze


def read_after_date(bronze: DataFrame, mark=DEFAULT_MARK) -> DataFrame:
    """Rows whose event date is strictly after ``mark``."""
    start = dt.datetime.combine(_as_date(mark) + dt.timedelta(days=1), dt.time())
    return bronze.filter(event_time_column(bronze) >= F.lit(start))


def read_day(bronze: DataFrame, as_of) -> DataFrame:
    """Rows whose event date equals ``as_of``; partition columns are used when present."""
    day = _as_date(as_of)
    start = dt.datetime.combine(day, dt.time())
    ts = event_time_column(bronze)
    out = bronze.filter((ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1))))
    if all(k in bronze.columns for k in DAY_KEYS):
        # Unpartitioned bronze declares these columns too, but leaves them NULL.
        for key in DAY_KEYS:
            out = out.filter((F.col(key) == getattr(day, key)) | F.col(key).isNull())
    return out


def read_last_hours(bronze: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Rows at or after ``as_of`` minus ``hours``; there is no upper bound."""
    start = _as_timestamp(as_of) - dt.timedelta(hours=hours)
    return bronze.filter(event_time_column(bronze) >= F.lit(start))


def after_partition_predicate(mark):
    d = _as_date(mark)
    y, m, dd = F.col("year"), F.col("month"), F.col("day")
    return (y > d.year) | ((y == d.year) & (m > d.month)) | ((y == d.year) & (m == d.month) & (dd > d.day))


def read_after_partition(spark: SparkSession, bronze_path: str, mark=DEFAULT_MARK) -> DataFrame:
    """Stored rows in ``year/month/day`` partitions strictly after ``mark`` (NULL partition excluded)."""
    return read_bronze_events(spark, bronze_path).filter(after_partition_predicate(mark))


# High-water mark ------------------------------------------------------------

def compute_mark(load: DataFrame) -> DataFrame:
    """One row: the latest ``event_date`` of a load as yyyy-MM-dd (NULL for an empty load)."""
    return load.agg(F.date_format(F.max("event_date"), "yyyy-MM-dd").alias("last_processed_date"))


def store_mark(spark: SparkSession, path: str, mark: str | None) -> None:
    """Record ``mark`` as the current mark; ``None`` (an empty load) leaves it as it was."""
    if mark is not None:
        _replace_mark(spark, path, [(mark,)])


def reset_mark(spark: SparkSession, path: str) -> None:
    """Forget the mark: the next read gives the default."""
    _replace_mark(spark, path, [])


def _replace_mark(spark: SparkSession, path: str, rows: list[tuple[str]]) -> None:
    spark.createDataFrame(rows, MARK).coalesce(1).write.mode("overwrite").parquet(path)


def read_mark(spark: SparkSession, path: str, default: str = DEFAULT_MARK) -> str:
    """The stored mark, or ``default`` when none is stored, it was reset, or it cannot be read."""
    try:
        stored = spark.read.schema(MARK).parquet(path).first()
    except Exception:
        # A missing, partly written or corrupt state table all mean "no usable mark".
        return default
    return stored["last_processed_date"] if stored and stored["last_processed_date"] else default


def high_water_mark_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "mark")
    mark = compute_mark(silver_lean(shop_events(spark, root))).first()["last_processed_date"]
    store_mark(spark, path, mark)
    return spark.createDataFrame([(read_mark(spark, path),)], "last_processed_date string")


# Touched dates ---------------------------------------------------------------

def _linked_dates(events: DataFrame) -> dict[dt.date, set[dt.date]]:
    """For each date, the dates it is linked to by the events of some (user, session).

    Sessions link each of their dates to the next one only.  The events are reduced to one row per calendar date
    before anything reaches the Spark driver.
    """
    days = events.filter("user_id IS NOT NULL AND session_id IS NOT NULL AND d IS NOT NULL").select(
        "user_id", "session_id", "d").distinct()
    following = F.lead("d").over(Window.partitionBy("user_id", "session_id").orderBy("d"))
    pairs = days.select("d", following.alias("next")).filter("next IS NOT NULL").distinct()
    linked = defaultdict(set)
    for day, later in pairs.groupBy("d").agg(F.collect_list("next")).collect():
        linked[day].update(later)
        for other in later:
            linked[other].add(day)
    return linked


def touched_dates_of(bronze: DataFrame, new_rows: DataFrame, whole_sessions: bool = True) -> list[dt.date]:
    """Event dates to rebuild when ``new_rows`` join ``bronze`` (which holds them too).

    The smallest set holding the date of every new row, the dates of rows
    sharing an event id with a new row, and, repeatedly, the dates of rows
    sharing a (user, session) with a row dated in the set.  Sessions past midnight can chain the whole calendar
    together, so the events are read once for the links between dates, and the chains are followed on these
    alone.  Without ``whole_sessions`` the last rule is left out: events do not change with the other events of
    their session.
    """
    def dated(df: DataFrame) -> DataFrame:
        return df.select("event_id", "user_id", "session_id", F.to_date(event_time_column(df)).alias("d"))

    ev, new = dated(bronze), dated(new_rows)
    new_ids = new.filter(F.col("event_id").isNotNull()).select("event_id").distinct()
    seed = new.select("d").union(ev.join(new_ids, "event_id", "left_semi").select("d"))
    dates = {r["d"] for r in seed.filter(F.col("d").isNotNull()).distinct().collect()}
    if whole_sessions and dates:
        linked, reached = _linked_dates(ev), list(dates)
        while reached:
            found = linked.get(reached.pop(), set()) - dates
            dates |= found
            reached.extend(found)
    return sorted(dates)


def touched_dates(bronze: DataFrame, since) -> DataFrame:
    """Event dates an increment must rebuild, where new rows are those ingested after ``since``."""
    new = bronze.filter(F.col("ingestion_timestamp") > F.lit(_as_timestamp(since)))
    dates = touched_dates_of(bronze, new)
    return bronze.sparkSession.createDataFrame([(d,) for d in dates], "event_date date")


# Parameters of the stored-table jobs.
QUERY_MARK = DEFAULT_MARK
QUERY_DAY = "2024-06-15"
QUERY_AS_OF = "2024-12-31 00:00:00"
QUERY_HOURS = 24
QUERY_SINCE = "2024-12-01 00:00:00"

READ_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp", "action", "product_id",
                "ingestion_timestamp", "source_file"]


def read_full_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_full(shop_events(spark, root)).select(*READ_COLUMNS)


def read_after_date_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_after_date(shop_events(spark, root), QUERY_MARK).select(*READ_COLUMNS)


def read_day_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_day(shop_events(spark, root), QUERY_DAY).select(*READ_COLUMNS)


def read_last_hours_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_last_hours(shop_events(spark, root), QUERY_AS_OF, QUERY_HOURS).select(*READ_COLUMNS)


def touched_dates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return touched_dates(shop_events(spark, root), QUERY_SINCE)


# DuckDB SQL stating the same result.
_ET = time_sql("event_timestamp")
_COLS = ", ".join(READ_COLUMNS)
READ_FULL_SQL = f"SELECT {_COLS} FROM shop_events"
READ_AFTER_DATE_SQL = f"SELECT {_COLS} FROM shop_events WHERE CAST({_ET} AS DATE) > DATE '{QUERY_MARK}'"
READ_DAY_SQL = f"SELECT {_COLS} FROM shop_events WHERE CAST({_ET} AS DATE) = DATE '{QUERY_DAY}'"
READ_LAST_HOURS_SQL = (f"SELECT {_COLS} FROM shop_events WHERE {_ET} >= TIMESTAMP '{QUERY_AS_OF}' "
                       f"- INTERVAL {QUERY_HOURS} HOUR")
HIGH_WATER_MARK_SQL = f"SELECT strftime(max(event_date), '%Y-%m-%d') AS last_processed_date FROM ({ENRICH_LEAN_SQL}) e"
TOUCHED_DATES_SQL = f"""
WITH RECURSIVE ev AS (
  SELECT event_id, user_id, session_id, ingestion_timestamp, CAST({_ET} AS DATE) AS d FROM shop_events),
new_rows AS (SELECT * FROM ev WHERE ingestion_timestamp > TIMESTAMPTZ '{QUERY_SINCE}+00'),
seed AS (
  SELECT d FROM new_rows WHERE d IS NOT NULL
  UNION SELECT e.d FROM ev e JOIN (SELECT DISTINCT event_id FROM new_rows WHERE event_id IS NOT NULL) n USING (event_id)
  WHERE e.d IS NOT NULL),
links AS (SELECT DISTINCT user_id, session_id, d FROM ev
          WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND d IS NOT NULL),
closure(d) AS (
  SELECT d FROM seed
  UNION SELECT l2.d FROM closure c JOIN links l1 ON l1.d = c.d
        JOIN links l2 ON l1.user_id = l2.user_id AND l1.session_id = l2.session_id)
SELECT DISTINCT d AS event_date FROM closure
"""
