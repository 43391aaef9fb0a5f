"""The page-view job: messages to hourly load times and reach per page.

Messages that cannot be used are set aside with their place on the broker, so
they can be looked at and sent again.  Repeated deliveries count once.  Every
table is replaced whole, so a second run over the same messages changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.times import time_sql
from clickmart.operators.decode import DECODED_PAGE_VIEWS_SQL, decode_page_views, only_topic
from clickmart.operators.ingest import DAY_KEYS
from clickmart.schemas import TOPIC_PAGE_VIEWS
from clickmart.session import scratch_path
from clickmart.sources.files import replace_table
from clickmart.sources.tables import event_messages

PLACE = ["topic", "partition", "offset", "timestamp"]


def latest_deliveries(views: DataFrame) -> DataFrame:
    """One page view per event id: the latest by event time, then by its place on the broker."""
    order = [F.col(c).desc_nulls_last() for c in ("event_timestamp", "timestamp", "partition", "offset")]
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy(*order))
    return views.withColumn("__rank", rank).filter("__rank = 1").drop("__rank")


def page_performance(views: DataFrame) -> DataFrame:
    """Views, reach, load times and top referrer per hour and page, without the page's query string."""
    keys = ["event_date", "event_hour", "page"]
    placed = views.withColumns({
        "event_date": F.to_date("event_timestamp"), "event_hour": F.hour("event_timestamp"),
        "page": F.lower(F.trim(F.substring_index("page_url", "?", 1)))})
    load = F.col("load_time_ms")
    reach = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"), F.avg(load).alias("avg_load_ms"),
        *[F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY load_time_ms) AS INT)").alias(name)
          for name, share in (("median_load_ms", 0.5), ("p95_load_ms", 0.95))])
    # Referrers are counted first, so a busy page never gathers them in one place.
    referrers = placed.filter(F.col("referrer").isNotNull()).groupBy(*keys, "referrer").agg(F.count(F.lit(1)).alias("n"))
    top = referrers.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), "referrer")).alias("top")).select(
        F.col("event_date").alias("d"), F.col("event_hour").alias("h"), F.col("page").alias("p"),
        F.col("top.referrer").alias("top_referrer"))
    same = (F.col("event_date") == F.col("d")) & (F.col("event_hour") == F.col("h")) & F.col("page").eqNullSafe(F.col("p"))
    return reach.join(top, same, "left").drop("d", "h", "p")


def run_page_views(messages: DataFrame, root: str) -> DataFrame:
    """Store quarantined messages, the page views kept and the hourly mart under ``root``; returns the mart."""
    spark = messages.sparkSession
    decoded = decode_page_views(only_topic(messages, TOPIC_PAGE_VIEWS), keep=[*PLACE, "value"])
    usable = F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull()
    quarantine, silver, mart = (os.path.join(root, name) for name in ("quarantine", "page_views", "page_performance"))
    replace_table(decoded.filter(~usable).select("topic", "partition", "offset", "value"), quarantine)
    kept = latest_deliveries(decoded.filter(usable).drop("value")).drop(*PLACE)
    replace_table(kept, silver, DAY_KEYS)
    hourly = page_performance(spark.read.schema(kept.schema).parquet(silver))
    replace_table(hourly, mart)
    return spark.read.schema(hourly.schema).parquet(mart)


def page_performance_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_page_views(event_messages(spark, root), scratch_path(spark, "page_views"))


# DuckDB SQL stating the same result.
PAGE_PERFORMANCE_SQL = f"""
WITH decoded AS (SELECT * REPLACE ({time_sql('event_timestamp')} AS event_timestamp) FROM ({DECODED_PAGE_VIEWS_SQL}) m),
kept AS (
  SELECT *, CAST(event_timestamp AS DATE) AS event_date, CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
         lower(trim(split_part(page_url, '?', 1), ' ')) AS page
  FROM decoded WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC, "timestamp" DESC, "partition" DESC,
                             "offset" DESC) = 1),
referrers AS (
  SELECT event_date, event_hour, page, referrer FROM kept WHERE referrer IS NOT NULL
  GROUP BY event_date, event_hour, page, referrer
  QUALIFY row_number() OVER (PARTITION BY event_date, event_hour, page ORDER BY count(*) DESC, referrer) = 1)
SELECT k.event_date, k.event_hour, k.page, count(*) AS views, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, avg(load_time_ms) AS avg_load_ms,
       quantile_disc(load_time_ms, 0.5) AS median_load_ms, quantile_disc(load_time_ms, 0.95) AS p95_load_ms,
       any_value(r.referrer) AS top_referrer
FROM kept k LEFT JOIN referrers r ON k.event_date = r.event_date AND k.event_hour = r.event_hour
                                 AND k.page IS NOT DISTINCT FROM r.page
GROUP BY k.event_date, k.event_hour, k.page
"""
