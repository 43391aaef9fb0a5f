"""Session roll-ups of silver events.

A session is the ``session_id`` the shop supplied, per user: there is no
gap splitting, so a session crossing midnight stays one row.  Measures
are declarative hash aggregates, so Spark combines them map-side before the
shuffle on the session key.  "First event" attributes come from a window
limited per partition before its shuffle, earliest by event time, then event
id, then the value itself, so they never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.numbers import money_avg, money_avg_sql, money_sum, money_sum_sql, ratio, round2, round2_sql
from clickmart.operators.enrich import ENRICH_BATCH_SQL, ENRICH_LEAN_SQL, ENRICH_RICH_SQL, silver_batch, silver_lean, silver_rich
from clickmart.sources.tables import shop_events


def _count_action(name: str) -> Column:
    return F.count_if(F.col("action") == name)


def _duration_min() -> Column:
    seconds = F.unix_timestamp(F.max("event_timestamp")) - F.unix_timestamp(F.min("event_timestamp"))
    return round2(seconds / 60.0)


def sessions_lean(events: DataFrame) -> DataFrame:
    out = events.groupBy("user_id", "session_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return out.withColumns({"year": F.year("session_start"), "month": F.month("session_start")})


def _smallest_nulls_first(col: str) -> Column:
    """The smallest value of a group, NULL when any value is NULL (NULL sorts first)."""
    return F.when(F.count_if(F.col(col).isNull()) > 0, F.lit(None)).otherwise(F.min(col))


def sessions_batch(events: DataFrame) -> DataFrame:
    """Batch sessions.

    Device and browser come from the first event, earliest by (event time,
    event id); rows tied there are all kept (``rank() == 1``, limited per
    partition before the shuffle) and the smallest value wins, per column.
    Batch silver is unique per (session, user, time, action), so rows tied on
    time within a session differ in action and the tied set stays small.
    The measures stay in a hash aggregate and the two are joined on the key.
    """
    keys = ["user_id", "session_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    tied = events.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") == 1)
    first = tied.groupBy(*[F.col(k).alias(f"__first_{k}") for k in keys]).agg(
        _smallest_nulls_first("device_type").alias("device"), _smallest_nulls_first("browser").alias("browser"))
    out = events.groupBy(*keys).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("action").alias("unique_actions"),
        F.count_distinct("product_id").alias("unique_products"),
        F.max("session_duration_sec").alias("session_duration_sec"),
        _count_action("page_view").alias("page_views"),
        _count_action("product_view").alias("product_views"),
        _count_action("add_to_cart").alias("add_to_cart_count"),
        _count_action("purchase").alias("purchases_count"),
        F.count_if("is_bot").alias("bot_events"),
        _duration_min().alias("session_duration_min"),
    )
    on = [out[k].eqNullSafe(first[f"__first_{k}"]) for k in keys]
    out = out.join(first, on, "left").drop(*[f"__first_{k}" for k in keys])
    return out.select(
        "user_id", "session_id", "session_start", "session_end", "total_events", "device", "browser",
        "unique_actions", "unique_products", "session_duration_sec", "page_views", "product_views",
        "add_to_cart_count", "purchases_count", "bot_events",
        (F.col("purchases_count") > 0).alias("has_purchase"),
        "session_duration_min",
        (F.col("page_views") + 2 * F.col("product_views") + 3 * F.col("add_to_cart_count")
         + 5 * F.col("purchases_count")).alias("engagement_score"),
        F.to_date("session_start").alias("session_date"),
        F.year("session_start").alias("year"),
        F.month("session_start").alias("month"),
        F.dayofmonth("session_start").alias("day"),
    )


def first_events(events: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """The earliest event of each ``keys`` group by (event time, event id), with ``columns`` renamed.

    A ``row_number() == 1`` window, which Spark limits per input partition
    before the shuffle, so a huge session sends one row per partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    first = events.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return first.select(*[F.col(k).alias(f"__first_{k}") for k in keys],
                        *[F.col(src).alias(dst) for dst, src in columns.items()])


def sessions_rich(events: DataFrame) -> DataFrame:
    """Rich sessions.

    Event ids are unique in rich silver, so the first event is one row: its
    attributes come from a partially limited window joined back on the
    session key, which keeps the measures below in a hash aggregate.
    """
    keys = ["user_id", "username", "session_id"]
    first = first_events(events, keys, {"country": "country", "membership_level": "membership_level",
                                        "primary_device": "device_type", "primary_browser": "browser",
                                        "session_date": "event_date", "session_duration_sec": "session_duration_sec"})
    out = events.groupBy(*keys).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("action").alias("unique_actions"),
        F.count_distinct("product_id").alias("unique_products"),
        _duration_min().alias("session_duration_min"),
        _count_action("page_view").alias("page_views"),
        _count_action("product_view").alias("product_views"),
        _count_action("add_to_cart").alias("cart_adds"),
        _count_action("remove_from_cart").alias("cart_removes"),
        _count_action("click").alias("clicks"),
        _count_action("search").alias("searches"),
        _count_action("purchase").alias("purchases"),
        F.count_if("has_product").alias("product_interactions"),
        money_sum("price").alias("total_price_viewed"),
        money_avg("price").alias("avg_price_viewed"),
        F.avg("session_duration_sec").alias("avg_event_interval_sec"),
        F.bool_or("is_weekend").alias("is_weekend_session"),
        F.bool_or("is_business_hours").alias("during_business_hours"),
        F.bool_or("is_bot").alias("is_bot_session"),
        F.bool_or("is_mobile").alias("is_mobile_session"),
    )
    on = [out[k].eqNullSafe(first[f"__first_{k}"]) for k in keys]
    out = out.join(first, on, "left").drop(*[f"__first_{k}" for k in keys])
    return out.select(
        "user_id", "username", "session_id", "country", "membership_level", "primary_device", "primary_browser",
        "session_date", "session_duration_sec",
        "session_start", "session_end", "total_events", "unique_actions", "unique_products",
        "session_duration_min", "page_views", "product_views", "cart_adds", "cart_removes", "clicks",
        "searches", "purchases", "product_interactions", "total_price_viewed", "avg_price_viewed",
        "avg_event_interval_sec", "is_weekend_session", "during_business_hours", "is_bot_session",
        "is_mobile_session",
        ratio("total_events", F.col("session_duration_min") + 0.1).alias("events_per_minute"),
        (F.col("page_views") + 3 * F.col("product_views") + 5 * F.col("cart_adds") + 10 * F.col("purchases")
         + 0.5 * F.col("clicks") + 2 * F.col("searches") - 3 * F.col("cart_removes")).cast("double")
        .alias("engagement_score"),
        (F.col("purchases") > 0).alias("has_purchase"),
        ((F.col("cart_adds") > 0) & (F.col("purchases") == 0)).alias("cart_abandoned"),
        F.year("session_start").alias("year"),
        F.month("session_start").alias("month"),
    )


def sessions_batch_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sessions_batch(silver_batch(shop_events(spark, root)))


def sessions_lean_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sessions_lean(silver_lean(shop_events(spark, root)))


def sessions_rich_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sessions_rich(silver_rich(shop_events(spark, root)))


# DuckDB SQL stating the same result.
_DUR_MIN = round2_sql(
    "(epoch(date_trunc('second', max(event_timestamp))) - epoch(date_trunc('second', min(event_timestamp)))) / 60.0")


def _first_sql(v: str, tie: bool = True) -> str:
    extra = f", {v} ASC NULLS FIRST" if tie else ""
    return f"first({v} ORDER BY event_timestamp ASC NULLS FIRST, event_id ASC NULLS FIRST{extra})"


def _cnt(action: str) -> str:
    return f"count(*) FILTER (WHERE action = '{action}')"


SESSIONS_LEAN_SQL = f"""
SELECT user_id, session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS total_events, CAST(year(min(event_timestamp)) AS INTEGER) AS year,
       CAST(month(min(event_timestamp)) AS INTEGER) AS month
FROM ({ENRICH_LEAN_SQL}) e GROUP BY user_id, session_id
"""

SESSIONS_BATCH_SQL = f"""
SELECT user_id, session_id, session_start, session_end, total_events, device, browser, unique_actions,
       unique_products, session_duration_sec, page_views, product_views, add_to_cart_count, purchases_count,
       bot_events, purchases_count > 0 AS has_purchase, session_duration_min,
       page_views + 2 * product_views + 3 * add_to_cart_count + 5 * purchases_count AS engagement_score,
       CAST(session_start AS DATE) AS session_date, CAST(year(session_start) AS INTEGER) AS year,
       CAST(month(session_start) AS INTEGER) AS month, CAST(day(session_start) AS INTEGER) AS day
FROM (
  SELECT user_id, session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
         count(*) AS total_events, {_first_sql('device_type')} AS device, {_first_sql('browser')} AS browser,
         count(DISTINCT action) AS unique_actions, count(DISTINCT product_id) AS unique_products,
         max(session_duration_sec) AS session_duration_sec, {_cnt('page_view')} AS page_views,
         {_cnt('product_view')} AS product_views, {_cnt('add_to_cart')} AS add_to_cart_count,
         {_cnt('purchase')} AS purchases_count, count(*) FILTER (WHERE is_bot) AS bot_events,
         {_DUR_MIN} AS session_duration_min
  FROM ({ENRICH_BATCH_SQL}) e GROUP BY user_id, session_id) s
"""

SESSIONS_RICH_SQL = f"""
SELECT user_id, username, session_id, country, membership_level, primary_device, primary_browser, session_date,
       session_duration_sec, session_start, session_end, total_events, unique_actions, unique_products,
       session_duration_min, page_views, product_views, cart_adds, cart_removes, clicks, searches, purchases,
       product_interactions, total_price_viewed, avg_price_viewed, avg_event_interval_sec, is_weekend_session,
       during_business_hours, is_bot_session, is_mobile_session,
       {round2_sql('total_events / (session_duration_min + 0.1)')} AS events_per_minute,
       CAST(page_views + 3 * product_views + 5 * cart_adds + 10 * purchases + 0.5 * clicks + 2 * searches
            - 3 * cart_removes AS DOUBLE) AS engagement_score,
       purchases > 0 AS has_purchase, cart_adds > 0 AND purchases = 0 AS cart_abandoned,
       CAST(year(session_start) AS INTEGER) AS year, CAST(month(session_start) AS INTEGER) AS month
FROM (
  SELECT user_id, username, session_id, {_first_sql('country', False)} AS country,
         {_first_sql('membership_level', False)} AS membership_level,
         {_first_sql('device_type', False)} AS primary_device, {_first_sql('browser', False)} AS primary_browser,
         {_first_sql('event_date', False)} AS session_date,
         {_first_sql('session_duration_sec', False)} AS session_duration_sec,
         min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS total_events,
         count(DISTINCT action) AS unique_actions, count(DISTINCT product_id) AS unique_products,
         {_DUR_MIN} AS session_duration_min, {_cnt('page_view')} AS page_views,
         {_cnt('product_view')} AS product_views, {_cnt('add_to_cart')} AS cart_adds,
         {_cnt('remove_from_cart')} AS cart_removes, {_cnt('click')} AS clicks, {_cnt('search')} AS searches,
         {_cnt('purchase')} AS purchases, count(*) FILTER (WHERE has_product) AS product_interactions,
         {money_sum_sql("price")} AS total_price_viewed, {money_avg_sql("price")} AS avg_price_viewed,
         avg(session_duration_sec) AS avg_event_interval_sec, bool_or(is_weekend) AS is_weekend_session,
         bool_or(is_business_hours) AS during_business_hours, bool_or(is_bot) AS is_bot_session,
         bool_or(is_mobile) AS is_mobile_session
  FROM ({ENRICH_RICH_SQL}) e GROUP BY user_id, username, session_id) s
"""
