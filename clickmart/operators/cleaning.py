"""Silver cleaning in three profiles.

* ``clean_batch``: core keys (user, session, action, time) must be present,
  the time must parse and fall in 2020 or later; action, device and browser
  are lower-cased and trimmed.
* ``clean_lean``: as batch, plus a required ``event_id``, no year bound,
  and country names trimmed and title-cased.
* ``clean_rich``: as lean, plus a 2020-2030 year window, stray raw columns
  dropped, page URLs normalised and numeric fields typed.

Only NULL is rejected: empty strings pass.  The NULL tests are plain column
predicates so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.labels import lower_trim, lower_trim_sql, title_case, title_case_sql
from clickmart.functions.times import event_time_column, time_sql
from clickmart.sources.tables import shop_events

CORE_KEYS = ["user_id", "session_id", "action", "event_timestamp"]
STRAY_COLUMNS = ["test", "timestamp", "_corrupt_record"]


def _require(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def _parse_and_label(df: DataFrame, lower_cols: list[str]) -> DataFrame:
    changes = {"event_timestamp": event_time_column(df)}
    changes.update({c: lower_trim(c) for c in lower_cols if c in df.columns})
    return df.withColumns(changes).filter(F.col("event_timestamp").isNotNull())


def clean_batch(df: DataFrame) -> DataFrame:
    """Batch cleaning; the event time becomes a timestamp."""
    out = _parse_and_label(_require(df, CORE_KEYS), ["action", "device", "browser"])
    return out.filter(F.year("event_timestamp") >= 2020)


def clean_lean(df: DataFrame) -> DataFrame:
    """Lean cleaning: batch rules with a required event id, any year, title-cased country."""
    out = _parse_and_label(_require(df, ["event_id"] + CORE_KEYS), ["action", "device", "browser"])
    if "country" in out.columns:
        out = out.withColumn("country", title_case("country"))
    return out


def _as_double(df: DataFrame, name: str):
    return F.col(name) if dict(df.dtypes)[name] == "double" else F.col(name).try_cast("double")


def _as_int(df: DataFrame, name: str):
    if dict(df.dtypes)[name] == "int":
        return F.col(name)
    # Text goes through double so "12.7" becomes 12, cut toward zero.
    return F.col(name).try_cast("double").try_cast("int")


def clean_rich(df: DataFrame) -> DataFrame:
    """Rich cleaning: lean rules, years 2020-2030, typed numbers, normalised URLs."""
    df = df.drop(*[c for c in STRAY_COLUMNS if c in df.columns])
    out = clean_lean(df).filter(F.year("event_timestamp").between(2020, 2030))
    changes = {}
    if "page_url" in out.columns:
        changes["page_url"] = lower_trim("page_url")
    if "price" in out.columns:
        changes["price"] = _as_double(out, "price")
    if "session_duration_sec" in out.columns:
        changes["session_duration_sec"] = _as_int(out, "session_duration_sec")
    return out.withColumns(changes)


def clean_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return clean_batch(shop_events(spark, root))


def clean_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return clean_lean(shop_events(spark, root))


def clean_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return clean_rich(shop_events(spark, root))


# DuckDB SQL stating the same result over the shop_events table.
_TS = time_sql("event_timestamp")

_CLEAN_SELECT = """
SELECT event_id, session_id, user_id, username, {ts} AS event_timestamp, event_type,
       {action} AS action, product_id, product_name, category, price, {page_url} AS page_url,
       {device} AS device, {browser} AS browser, ip_address, {country} AS country, membership_level,
       session_duration_sec, ingestion_timestamp, source_file
FROM shop_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND action IS NOT NULL
  AND {ts} IS NOT NULL {extra}
"""

CLEAN_BATCH_SQL = _CLEAN_SELECT.format(
    ts=_TS, action=lower_trim_sql("action"), device=lower_trim_sql("device"),
    browser=lower_trim_sql("browser"), country="country", page_url="page_url",
    extra=f"AND year({_TS}) >= 2020")

CLEAN_LEAN_SQL = _CLEAN_SELECT.format(
    ts=_TS, action=lower_trim_sql("action"), device=lower_trim_sql("device"),
    browser=lower_trim_sql("browser"), country=title_case_sql("country"), page_url="page_url",
    extra="AND event_id IS NOT NULL")

CLEAN_RICH_SQL = _CLEAN_SELECT.format(
    ts=_TS, action=lower_trim_sql("action"), device=lower_trim_sql("device"),
    browser=lower_trim_sql("browser"), country=title_case_sql("country"),
    page_url=lower_trim_sql("page_url"),
    extra=f"AND event_id IS NOT NULL AND year({_TS}) BETWEEN 2020 AND 2030")
