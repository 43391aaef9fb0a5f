"""Deduplication of silver events.

* ``dedup_exact``: one row per distinct row (all columns, NULL equals NULL).
* ``dedup_business_key``: per (session, user, event time, action) keep the
  most recently ingested row.
* ``dedup_event_id``: per event id keep the copy with the latest event time,
  then the latest ingestion.

Remaining ties go to the row that is smallest comparing the other columns in
table order, NULL first, so the result never depends on row order.

Keep-one is written as ``row_number() == 1`` over a key window: Spark plans
it with a partial group limit before the shuffle, so a hot key is cut down
to one row per input partition before it reaches its reducer.  The same
limit also removes exact repeats, which is why the profiles that run
``dedup_exact`` before a keyed dedup can skip that extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.cleaning import CLEAN_BATCH_SQL, CLEAN_LEAN_SQL, clean_batch, clean_lean
from clickmart.llm.common import frozen
from clickmart.schemas import EVENT_COLUMNS
from clickmart.sources.tables import shop_events

#: Repeated ids, 8 bytes each, that are sent to every executor at most.
MOST_REPEATS = 4_000_000
BUSINESS_KEY = ["session_id", "user_id", "event_timestamp", "action"]


def dedup_exact(df: DataFrame) -> DataFrame:
    """Rows identical in every column collapse to one (map-side combined)."""
    return df.dropDuplicates()


def keep_latest(df: DataFrame, keys: list[str], latest: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the largest by ``latest``, then the smallest row."""
    rest = [c for c in df.columns if c not in keys and c not in latest]
    order = [F.col(c).desc_nulls_last() for c in latest] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def dedup_business_key(df: DataFrame) -> DataFrame:
    return keep_latest(df, BUSINESS_KEY, ["ingestion_timestamp"])


def dedup_event_id(df: DataFrame) -> DataFrame:
    return keep_latest(df, ["event_id"], ["event_timestamp", "ingestion_timestamp"])


def dedup_event_id_few_repeats(df: DataFrame) -> DataFrame:
    """``dedup_event_id`` for a stored table in which few ids repeat: only rows whose id may repeat are shuffled whole.

    Ids are told apart by a 64-bit hash.  A clash only makes two more rows take the longer way.  With more than
    ``MOST_REPEATS`` repeated ids all rows take it.
    """
    marked = df.withColumn("__id", F.xxhash64("event_id"))
    repeated = frozen(marked.groupBy("__id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__id"))
    if repeated.count() > MOST_REPEATS:
        return dedup_event_id(df)
    once = marked.join(F.broadcast(repeated), "__id", "left_anti")
    copies = marked.join(F.broadcast(repeated), "__id", "left_semi")
    return once.drop("__id").unionByName(dedup_event_id(copies.drop("__id")))


def dedup_exact_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dedup_exact(shop_events(spark, root))


def dedup_business_key_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dedup_business_key(clean_batch(shop_events(spark, root)))


def dedup_event_id_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dedup_event_id(clean_lean(shop_events(spark, root)))


def _keep_latest_sql(source: str, keys: list[str], latest: list[str]) -> str:
    rest = [c for c in EVENT_COLUMNS if c not in keys and c not in latest]
    order = ", ".join([f"{c} DESC NULLS LAST" for c in latest] + [f"{c} ASC NULLS FIRST" for c in rest])
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {order}) AS __rn FROM ({source}) s) t WHERE __rn = 1")


# DuckDB SQL stating the same result.
DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM shop_events"
DEDUP_BUSINESS_KEY_SQL = _keep_latest_sql(f"SELECT DISTINCT * FROM ({CLEAN_BATCH_SQL}) c", BUSINESS_KEY,
                                          ["ingestion_timestamp"])
DEDUP_EVENT_ID_SQL = _keep_latest_sql(CLEAN_LEAN_SQL, ["event_id"], ["event_timestamp", "ingestion_timestamp"])


def keep_latest_sql(source: str, keys: list[str], latest: list[str]) -> str:
    return _keep_latest_sql(source, keys, latest)
