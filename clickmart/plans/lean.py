"""Incremental lean run.

Takes the bronze rows that arrived since the last run (by ingestion time),
rebuilds the silver date partitions they touch (late rows for processed
dates, event copies on other dates and sessions crossing midnight
included), rebuilds sessions and the four lean marts from all of silver,
and only then advances the state: the date mark (latest event date in
silver) and the arrival watermark.  Splitting the input by arrival into any
number of runs gives the same tables as one run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickmart.operators.dedup import dedup_event_id_few_repeats
from clickmart.operators.enrich import ENRICH_LEAN_SQL, silver_lean
from clickmart.operators.incremental import compute_mark, read_mark, store_mark
from clickmart.operators.marts import (HOURLY_LEAN_SQL, PRODUCT_LEAN_SQL, SESSION_MONTHLY_SQL,
                                       USER_ACTIVITY_LEAN_SQL, hourly_lean, product_lean, session_monthly,
                                       user_activity_lean)
from clickmart.operators.sessions import SESSIONS_LEAN_SQL, sessions_lean
from clickmart.plans.storage import (counts, read_arrival, read_stored, refresh_silver_dates, store, store_arrival,
                                     table_at)
from clickmart.session import scratch_path, table_path
from clickmart.sources.bronze import check_format, scan_by_format


LEAN_TABLES = ["silver_events", "silver_sessions", "gold_hourly", "gold_products", "gold_users", "gold_sessions"]


def state_paths(root: str) -> tuple[str, str]:
    return table_at(root, "state_mark"), table_at(root, "state_arrival")


def run_lean(spark: SparkSession, bronze_path: str, root: str, fmt: str = "parquet", rebuild: bool = False) -> DataFrame:
    """Bring silver and marts up to date with bronze; ``rebuild`` builds them from all of bronze, like a first run."""
    check_format(fmt)
    mark_path, arrival_path = state_paths(root)
    bronze = scan_by_format(spark, fmt, bronze_path, with_arrival=True)
    if bronze.isEmpty():
        stored_mark = read_mark(spark, mark_path)
        return counts(spark, root, LEAN_TABLES, stored_mark)
    since = None if rebuild else read_arrival(spark, arrival_path)
    new = bronze if since is None else bronze.filter(F.col("ingestion_timestamp") > F.lit(since))
    if since is not None and new.isEmpty():
        return counts(spark, root, LEAN_TABLES, read_mark(spark, mark_path))
    arrived_until = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    silver_path = table_at(root, "silver_events")
    refresh_silver_dates(bronze, new, partial(silver_lean, dedup=dedup_event_id_few_repeats), silver_path,
                         first_run=rebuild or read_stored(spark, root, "silver_events") is None)
    silver = spark.read.parquet(silver_path)
    sessions = store(sessions_lean(silver), root, "silver_sessions", ["year", "month"])
    store(hourly_lean(silver), root, "gold_hourly", ["event_year", "event_month"])
    store(product_lean(silver), root, "gold_products")
    store(user_activity_lean(silver), root, "gold_users")
    store(session_monthly(sessions), root, "gold_sessions", ["year", "month"])
    mark = compute_mark(silver).first()["last_processed_date"]
    store_mark(spark, mark_path, mark)
    if arrived_until is not None:
        store_arrival(spark, arrival_path, arrived_until)
    return counts(spark, root, LEAN_TABLES, read_mark(spark, mark_path))


def lean_incremental_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_lean(spark, table_path(root, "shop_events"), scratch_path(spark, "lean_run"), "parquet")


# DuckDB SQL stating the same result: row counts of the stored tables and the saved mark.
def _lean_sql() -> str:
    sources = {"silver_events": ENRICH_LEAN_SQL, "silver_sessions": SESSIONS_LEAN_SQL, "gold_hourly": HOURLY_LEAN_SQL,
               "gold_products": PRODUCT_LEAN_SQL, "gold_users": USER_ACTIVITY_LEAN_SQL,
               "gold_sessions": SESSION_MONTHLY_SQL}
    union = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM ({src}) t" for n, src in sources.items())
    return f"SELECT table_name, rows, (SELECT max(event_date) FROM ({ENRICH_LEAN_SQL}) s) AS mark FROM ({union}) c"


LEAN_INCREMENTAL_RUN_SQL = _lean_sql()
