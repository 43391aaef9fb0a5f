"""Rich runs: a full rebuild, or a chosen read mode merged into silver.

``run_rich_full`` builds the widest silver events and sessions from all
bronze and every rich mart from them.  ``run_rich_mode`` selects bronze rows
by mode (full, incremental after the mark, the as-of day, or the last
hours), adds those not selected before to the run's landing store, and rebuilds the
silver dates it touches from everything selected so far, so silver is
never replaced by one selection alone.  Marts are rebuilt from all of
silver; the mark (latest event date in silver) is saved last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.times import time_sql
from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.operators.incremental import (compute_mark, read_after_date, read_day, read_full, read_last_hours,
                                             read_mark, store_mark)
from clickmart.operators.marts import (CONVERSION_FUNNEL_SQL, DEVICE_SQL, GEO_SQL, HOURLY_RICH_SQL, PRODUCT_RICH_SQL,
                                       SESSION_DAILY_SQL, conversion_funnel, device, geo, hourly_rich, product_rich,
                                       session_daily, user_activity_rich)
from clickmart.operators.segments import RFM_PERCENT_RANK_SQL, rfm_percent_rank
from clickmart.operators.sessions import SESSIONS_RICH_SQL, sessions_rich
from clickmart.plans.storage import counts, read_stored, refresh_silver_dates, store, table_at
from clickmart.schemas import BRONZE_EVENT
from clickmart.session import scratch_path, table_path
from clickmart.sources.bronze import check_format, scan_by_format
from clickmart.sources.files import write_partitioned


RICH_TABLES = ["silver_events", "silver_sessions", "gold_hourly", "gold_products", "gold_users", "gold_geo",
               "gold_devices", "gold_sessions", "gold_funnel"]
MODES = ("full", "incremental", "today", "last_hours")


def _marts(spark: SparkSession, root: str, as_of) -> None:
    silver = spark.read.parquet(table_at(root, "silver_events"))
    sessions = store(sessions_rich(silver), root, "silver_sessions", ["year", "month"])
    store(hourly_rich(silver), root, "gold_hourly", ["event_year", "event_month"])
    store(product_rich(silver), root, "gold_products")
    store(rfm_percent_rank(user_activity_rich(silver), _date(as_of)), root, "gold_users")
    store(geo(silver), root, "gold_geo")
    store(device(silver), root, "gold_devices")
    store(session_daily(sessions), root, "gold_sessions", ["year", "month"])
    store(conversion_funnel(silver), root, "gold_funnel", ["year", "month"])
    mark = compute_mark(silver).first()["last_processed_date"]
    store_mark(spark, table_at(root, "state_mark"), mark)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else dt.date.fromisoformat(str(value)[:10])


def run_rich_full(spark: SparkSession, bronze: DataFrame, root: str, as_of) -> DataFrame:
    write_partitioned(silver_rich(bronze), table_at(root, "silver_events"), ["year", "month", "day"], mode="overwrite")
    _marts(spark, root, as_of)
    return counts(spark, root, RICH_TABLES, read_mark(spark, table_at(root, "state_mark")))


def select(bronze: DataFrame, mode: str, as_of, hours: int, mark: str) -> DataFrame:
    if mode == "full":
        return read_full(bronze)
    if mode == "incremental":
        return read_after_date(bronze, mark)
    if mode == "today":
        return read_day(bronze, _date(as_of))
    return read_last_hours(bronze, as_of, hours)


def run_rich_mode(spark: SparkSession, bronze_path: str, root: str, mode: str, as_of, hours: int = 1,
                  fmt: str = "parquet") -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    check_format(fmt)
    mark_path = table_at(root, "state_mark")
    bronze = scan_by_format(spark, fmt, bronze_path, with_arrival=True)
    selection = select(bronze, mode, as_of, hours, read_mark(spark, mark_path))
    if selection.isEmpty():
        return counts(spark, root, RICH_TABLES, read_mark(spark, mark_path))
    landing = table_at(root, "landing_selected")
    first_run = read_stored(spark, root, "silver_events") is None
    # Raw JSON is typed anew in every run; one declared schema lets the selections lie in one table.
    selection = selection.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in selection.columns else F.lit(None).cast(f.dataType))
                                   .alias(f.name) for f in BRONZE_EVENT.fields])
    landed = read_stored(spark, root, "landing_selected")
    fresh = selection if landed is None else selection.subtract(landed)
    fresh.write.mode("append").parquet(landing)
    selected = spark.read.schema(BRONZE_EVENT).parquet(landing)
    refresh_silver_dates(selected, selection, silver_rich, table_at(root, "silver_events"), first_run)
    _marts(spark, root, as_of)
    return counts(spark, root, RICH_TABLES, read_mark(spark, mark_path))


QUERY_AS_OF = "2024-12-31 00:00:00"


def rich_full_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    bronze = scan_by_format(spark, "parquet", table_path(root, "shop_events"))
    return run_rich_full(spark, bronze, scratch_path(spark, "rich_run"), QUERY_AS_OF)


def rich_mode_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_rich_mode(spark, table_path(root, "shop_events"), scratch_path(spark, "rich_mode_run"),
                         "incremental", QUERY_AS_OF)


# DuckDB SQL stating the same result: row counts of the stored tables and the saved mark.
def _rich_sql(events_filter: str | None = None) -> str:
    sources = {"silver_events": ENRICH_RICH_SQL, "silver_sessions": SESSIONS_RICH_SQL, "gold_hourly": HOURLY_RICH_SQL,
               "gold_products": PRODUCT_RICH_SQL, "gold_users": RFM_PERCENT_RANK_SQL, "gold_geo": GEO_SQL,
               "gold_devices": DEVICE_SQL, "gold_sessions": SESSION_DAILY_SQL, "gold_funnel": CONVERSION_FUNNEL_SQL}
    union = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM ({src}) t" for n, src in sources.items())
    sql = f"SELECT table_name, rows, (SELECT max(event_date) FROM ({ENRICH_RICH_SQL}) s) AS mark FROM ({union}) c"
    if events_filter:
        selected = f"(SELECT * FROM shop_events WHERE {events_filter.format(ts=time_sql('event_timestamp'))}) shop_events"
        sql = sql.replace("FROM shop_events", f"FROM {selected}")
    return sql


RICH_FULL_RUN_SQL = _rich_sql()
# The incremental mode with no stored mark selects rows dated after the default mark.
RICH_MODE_RUN_SQL = _rich_sql("CAST({ts} AS DATE) > DATE '2024-01-01'")
