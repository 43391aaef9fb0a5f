"""Silver enrichment: calendar fields, flags and taxonomies per profile.

Each profile adds its columns in one ``withColumns`` projection so Catalyst
collapses the chain into a single codegen stage.  All calendar fields come
from the UTC event time.  Flags are never NULL: an unknown condition is
false.  The silver builders chain cleaning, dedup and enrichment:

* ``silver_batch`` = clean_batch -> dedup_business_key -> enrich_batch
* ``silver_lean``  = clean_lean  -> dedup_event_id     -> enrich_lean
* ``silver_rich``  = clean_rich  -> dedup_event_id     -> enrich_rich
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.labels import lower_trim, lower_trim_sql
from clickmart.operators.cleaning import CLEAN_RICH_SQL, clean_batch, clean_lean, clean_rich
from clickmart.operators.dedup import (DEDUP_BUSINESS_KEY_SQL, DEDUP_EVENT_ID_SQL, dedup_business_key,
                                       dedup_event_id, keep_latest_sql)
from clickmart.sources.tables import shop_events

_TS_NAME = "event_timestamp"

# Batch event_category by action (anything else, click included, is "other").
BATCH_EVENT_CATEGORY = {
    "page_view": "browsing", "product_view": "browsing",
    "add_to_cart": "cart", "remove_from_cart": "cart",
    "checkout_start": "purchase", "purchase": "purchase",
    "search": "search", "review_write": "engagement",
}

# Rich action_category by action (anything else is "other").
RICH_ACTION_CATEGORY = {
    "page_view": "page_view", "product_view": "browsing",
    "add_to_cart": "cart", "remove_from_cart": "cart",
    "checkout_start": "purchase", "purchase": "purchase",
    "search": "search", "click": "click", "review_write": "engagement",
}

# Device labels per device_type; anything else (NULL included) is desktop.
BATCH_DEVICE_TYPES = {"mobile": ["mobile"], "tablet": ["tablet"]}
RICH_DEVICE_TYPES = {"mobile": ["mobile", "smartphone", "iphone", "android"], "tablet": ["tablet", "ipad"]}


def _lookup(col: str, table: dict[str, str], default: str) -> Column:
    expr = None
    for key, value in table.items():
        expr = F.when(F.col(col) == key, value) if expr is None else expr.when(F.col(col) == key, value)
    return expr.otherwise(default)


def _device_type(groups: dict[str, list[str]]) -> Column:
    expr = None
    for label, devices in groups.items():
        cond = F.col("device").isin(*devices)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("desktop")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _append(df: DataFrame, added: dict[str, Column]) -> DataFrame:
    base = [c for c in df.columns if c not in added]
    return df.select(*base, *[e.alias(n) for n, e in added.items()])


def enrich_batch(df: DataFrame) -> DataFrame:
    ts = F.col(_TS_NAME)
    added = {
        "processing_timestamp": F.current_timestamp(),
        "event_date": F.to_date(ts),
        "event_hour": F.hour(ts),
        "event_dayofweek": F.dayofweek(ts),
        "event_dayname": F.date_format(ts, "EEEE"),
        "event_weekofyear": F.weekofyear(ts),
        "event_quarter": F.quarter(ts),
        "is_weekend": _flag(F.dayofweek(ts).isin(1, 7)),
        "is_bot": _flag(F.col("session_duration_sec") < 1),
        "has_product": F.col("product_id").isNotNull(),
        "event_category": _lookup("action", BATCH_EVENT_CATEGORY, "other"),
        "device_type": _device_type(BATCH_DEVICE_TYPES),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }
    return _append(df, added)


def enrich_lean(df: DataFrame) -> DataFrame:
    ts = F.col(_TS_NAME)
    added = {
        "event_date": F.to_date(ts),
        "event_hour": F.hour(ts),
        "event_month": F.month(ts),
        "event_year": F.year(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "processing_timestamp": F.current_timestamp(),
    }
    return _append(df, added)


def enrich_rich(df: DataFrame) -> DataFrame:
    ts = F.col(_TS_NAME)
    added = {
        "processing_timestamp": F.current_timestamp(),
        "event_date": F.to_date(ts),
        "event_hour": F.hour(ts),
        "event_minute": F.minute(ts),
        "event_dayofweek": F.dayofweek(ts),
        "event_dayname": F.date_format(ts, "EEEE"),
        "event_week": F.weekofyear(ts),
        "event_month": F.month(ts),
        "event_year": F.year(ts),
        "event_quarter": F.quarter(ts),
        "is_weekend": _flag(F.dayofweek(ts).isin(1, 7)),
        "is_business_hours": _flag(F.hour(ts).between(9, 17)),
        "has_product": F.col("product_id").isNotNull(),
        "is_bot": _flag(F.col("session_duration_sec") < 1),
        "is_mobile": _flag(F.col("device") == "mobile"),
        "action_category": _lookup("action", RICH_ACTION_CATEGORY, "other"),
        "device_type": _device_type(RICH_DEVICE_TYPES),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }
    out = _append(df, added)
    # NULL defaults come after the flags, which see the original values.
    return out.withColumns({
        "category": F.coalesce(lower_trim("category"), F.lit("unknown")),
        "product_name": F.coalesce(F.col("product_name"), F.lit("unknown")),
        "price": F.coalesce(F.col("price"), F.lit(0.0)),
        "session_duration_sec": F.coalesce(F.col("session_duration_sec"), F.lit(0)),
    })


def silver_batch(bronze: DataFrame) -> DataFrame:
    return enrich_batch(dedup_business_key(clean_batch(bronze)))


def silver_lean(bronze: DataFrame, dedup=dedup_event_id) -> DataFrame:
    return enrich_lean(dedup(clean_lean(bronze)))


def silver_rich(bronze: DataFrame) -> DataFrame:
    return enrich_rich(dedup_event_id(clean_rich(bronze)))


def enrich_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return silver_batch(shop_events(spark, root))


def enrich_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return silver_lean(shop_events(spark, root))


def enrich_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return silver_rich(shop_events(spark, root))


# DuckDB SQL stating the same result.
def _case_sql(col: str, table: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in table.items())
    return f"(CASE {arms} ELSE '{default}' END)"


def _device_sql(groups: dict[str, list[str]]) -> str:
    arms = " ".join(
        f"WHEN device IN ({', '.join(repr(d) for d in devices)}) THEN '{label}'" for label, devices in groups.items())
    return f"(CASE {arms} ELSE 'desktop' END)"


_T = "event_timestamp"

ENRICH_BATCH_SQL = f"""
SELECT *, now()::TIMESTAMP AS processing_timestamp, CAST({_T} AS DATE) AS event_date,
       CAST(hour({_T}) AS INTEGER) AS event_hour, CAST(dayofweek({_T}) + 1 AS INTEGER) AS event_dayofweek,
       dayname({_T}) AS event_dayname, CAST(weekofyear({_T}) AS INTEGER) AS event_weekofyear,
       CAST(quarter({_T}) AS INTEGER) AS event_quarter,
       dayofweek({_T}) IN (0, 6) AS is_weekend, coalesce(session_duration_sec < 1, false) AS is_bot,
       product_id IS NOT NULL AS has_product,
       {_case_sql('action', BATCH_EVENT_CATEGORY, 'other')} AS event_category,
       {_device_sql(BATCH_DEVICE_TYPES)} AS device_type,
       CAST(year({_T}) AS INTEGER) AS year, CAST(month({_T}) AS INTEGER) AS month,
       CAST(day({_T}) AS INTEGER) AS day
FROM ({DEDUP_BUSINESS_KEY_SQL}) d
"""

ENRICH_LEAN_SQL = f"""
SELECT *, CAST({_T} AS DATE) AS event_date, CAST(hour({_T}) AS INTEGER) AS event_hour,
       CAST(month({_T}) AS INTEGER) AS event_month, CAST(year({_T}) AS INTEGER) AS event_year,
       CAST(year({_T}) AS INTEGER) AS year, CAST(month({_T}) AS INTEGER) AS month,
       CAST(day({_T}) AS INTEGER) AS day, now()::TIMESTAMP AS processing_timestamp
FROM ({DEDUP_EVENT_ID_SQL}) d
"""

_RICH_DEDUP_SQL = keep_latest_sql(f"SELECT DISTINCT * FROM ({CLEAN_RICH_SQL}) c", ["event_id"],
                                  ["event_timestamp", "ingestion_timestamp"])

ENRICH_RICH_SQL = f"""
SELECT event_id, session_id, user_id, username, event_timestamp, event_type, action, product_id,
       coalesce(product_name, 'unknown') AS product_name,
       coalesce({lower_trim_sql('category')}, 'unknown') AS category,
       coalesce(price, 0.0) AS price, page_url, device, browser, ip_address, country, membership_level,
       coalesce(session_duration_sec, 0) AS session_duration_sec, ingestion_timestamp, source_file,
       now()::TIMESTAMP AS processing_timestamp, CAST({_T} AS DATE) AS event_date,
       CAST(hour({_T}) AS INTEGER) AS event_hour, CAST(minute({_T}) AS INTEGER) AS event_minute,
       CAST(dayofweek({_T}) + 1 AS INTEGER) AS event_dayofweek, dayname({_T}) AS event_dayname,
       CAST(weekofyear({_T}) AS INTEGER) AS event_week, CAST(month({_T}) AS INTEGER) AS event_month,
       CAST(year({_T}) AS INTEGER) AS event_year, CAST(quarter({_T}) AS INTEGER) AS event_quarter,
       dayofweek({_T}) IN (0, 6) AS is_weekend, hour({_T}) BETWEEN 9 AND 17 AS is_business_hours,
       product_id IS NOT NULL AS has_product, coalesce(session_duration_sec < 1, false) AS is_bot,
       coalesce(device = 'mobile', false) AS is_mobile,
       {_case_sql('action', RICH_ACTION_CATEGORY, 'other')} AS action_category,
       {_device_sql(RICH_DEVICE_TYPES)} AS device_type,
       CAST(year({_T}) AS INTEGER) AS year, CAST(month({_T}) AS INTEGER) AS month,
       CAST(day({_T}) AS INTEGER) AS day
FROM ({_RICH_DEDUP_SQL}) d
"""
