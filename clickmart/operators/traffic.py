"""Traffic at every level of country, device and browser, and the number of sessions open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.numbers import pct, pct_sql
from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.operators.sessions import SESSIONS_RICH_SQL, sessions_rich
from clickmart.sources.tables import shop_events

DIMENSIONS = {"country": "all_countries", "device_type": "all_devices", "browser": "all_browsers"}


def traffic_cube(events: DataFrame) -> DataFrame:
    """Events, exact distinct users and sessions, and conversion for every combination and every subtotal.

    A flag per dimension tells a subtotal, where the column is NULL, from events whose value is NULL.  Events
    shrink to one row per combination, user and session before they are fanned out over the eight levels.
    """
    visits = events.groupBy(*DIMENSIONS, "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("action") == "purchase").alias("bought"))
    cube = visits.cube(*DIMENSIONS).agg(
        *[F.grouping(name).cast("boolean").alias(flag) for name, flag in DIMENSIONS.items()],
        F.sum("n").alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"), F.sum("bought").alias("purchases"))
    # Spark gives a grand total even for no events.
    return cube.filter("total_events > 0").withColumn("conversion_rate", pct("purchases", "unique_sessions"))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per hour with an open session: how many were open, the most at one instant, and when that was first so.

    Sessions are counted as they open and close.  Running totals over whole hours give how many are open as an
    hour begins; only the hours, as many as the calendar has, are put in one order.  Inside each hour the totals run on
    over its instants.  A session that closes at the instant at which another opens overlaps with it.
    """
    changes = sessions.select(F.explode(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("session_end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("c")).select("c.*")
    instants = (changes.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
                .withColumn("hour", F.date_trunc("hour", "at")))
    hourly = instants.groupBy("hour").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    hours = hourly.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 HOUR)")).alias("hour"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce("opened", F.lit(0)) - F.coalesce("closed", F.lit(0))
    begun = hours.join(hourly, "hour", "left").select(
        "hour", F.coalesce("opened", F.lit(0)).alias("starts"), F.coalesce(F.sum(total).over(before), F.lit(0)).alias("carried"))
    # Sessions close after the instant, so those of the same instant are not taken off yet.
    so_far = Window.partitionBy("hour").orderBy("at")
    open_then = F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    peaks = instants.withColumn("more", open_then).groupBy("hour").agg(
        F.min(F.struct(-F.col("more"), "at")).alias("peak"))
    most = -F.col("peak.col1")
    by_then = F.coalesce(most <= 0, F.lit(True))
    return begun.join(peaks, "hour", "left").filter("carried + starts > 0").select(
        F.to_date("hour").alias("event_date"), F.hour("hour").alias("event_hour"), (F.col("carried") + F.col("starts")).alias("open_sessions"),
        (F.col("carried") + F.when(by_then, 0).otherwise(most)).alias("peak_sessions"),
        F.when(by_then, F.col("hour")).otherwise(F.col("peak.at")).alias("peak_at"))


def traffic_cube_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return traffic_cube(silver_rich(shop_events(spark, root)))


def concurrent_sessions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return concurrent_sessions(sessions_rich(silver_rich(shop_events(spark, root))))


# DuckDB SQL stating the same result.
TRAFFIC_CUBE_SQL = f"""
SELECT *, {pct_sql('purchases', 'unique_sessions')} AS conversion_rate
FROM (SELECT country, device_type, browser, grouping(country) = 1 AS all_countries, grouping(device_type) = 1 AS all_devices,
             grouping(browser) = 1 AS all_browsers, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
             count(DISTINCT session_id) AS unique_sessions, count(*) FILTER (WHERE action = 'purchase') AS purchases
      FROM ({ENRICH_RICH_SQL}) e GROUP BY CUBE (country, device_type, browser) HAVING count(*) > 0) c
"""

CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT session_start AS a, session_end AS b FROM ({SESSIONS_RICH_SQL}) r),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), max(b), INTERVAL 1 HOUR)) AS hour FROM s),
reached AS (SELECT hour, a, b FROM h JOIN s ON a < hour + INTERVAL 1 HOUR AND b >= hour),
moments AS (SELECT DISTINCT hour, greatest(a, hour) AS moment FROM reached),
held AS (SELECT m.hour, m.moment, count(*) AS n FROM moments m JOIN reached r ON r.hour = m.hour AND r.a <= m.moment AND r.b >= m.moment GROUP BY ALL)
SELECT CAST(hour AS DATE) AS event_date, CAST(hour(hour) AS INTEGER) AS event_hour,
       (SELECT count(*) FROM reached r WHERE r.hour = held.hour) AS open_sessions, max(n) AS peak_sessions, arg_min(moment, row(-n, moment)) AS peak_at
FROM held GROUP BY hour
"""
