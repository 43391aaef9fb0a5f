"""How many users come, and how many come back: monthly retention, and active users over days, weeks and months.

Distinct users cannot be added across days, so each day also stores a small sketch of its users.  Sketches merge,
which gives weekly and monthly figures without reading old events again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.numbers import pct, pct_sql
from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.session import scratch_path
from clickmart.sources.files import replace_table, write_partitioned
from clickmart.sources.tables import shop_events

#: Sketches of 2 to this power registers: about 0.8% standard error in 16 KB a day.
SKETCH_SIZE = 14
WEEK, MONTH = 7, 30


def user_retention(events: DataFrame) -> DataFrame:
    """Per cohort of users first seen in a month and each month they are active in: how many of them are, and their share.

    Events first shrink to one row per user and month, so a user with very many events weighs no more than others.
    """
    months = events.select("user_id", F.trunc("event_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (months.withColumn("cohort_month", first).withColumn("months_since", since.cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    # Every user is active in the first month, so that row holds the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", size).select(
        "cohort_month", "months_since", "cohort_users", "active_users", pct("active_users", "cohort_users").alias("retention_rate"))


def store_daily_users(events: DataFrame, path: str, dates: list[dt.date] | None = None) -> None:
    """Store the number and a sketch of the users of each event date; ``dates`` renews only those days.

    A listed date without events is stored with no users, in place of what it held.
    """
    spark = events.sparkSession
    chosen = events if dates is None else events.filter(F.col("event_date").isin(dates))
    days = chosen.groupBy("event_date").agg(F.count_distinct("user_id").alias("daily_users"))
    sketches = chosen.groupBy("event_date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    summaries = days.join(sketches, "event_date")
    if dates is None:
        replace_table(summaries, path, ["event_date"])
    elif dates:
        listed = spark.createDataFrame([(date,) for date in dates], "event_date date")
        write_partitioned(listed.join(summaries, "event_date", "left"), path, ["event_date"], mode="overwrite_partitions")


def active_users(spark: SparkSession, path: str) -> DataFrame:
    """Daily, weekly and monthly active users for every date, from the summaries stored at ``path`` alone.

    Weeks and months are the 7 and 30 days that end with the date; their figures are estimates.
    """
    stored = spark.read.schema("daily_users long, users binary, event_date date").parquet(path).filter("users IS NOT NULL")
    # Each day's summary counts for itself and the days after it.
    reached = stored.select("users", F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("age"), F.col("event_date").alias("day"))
    merged = (reached.withColumn("event_date", F.date_add("day", F.col("age"))).groupBy("event_date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("users")))).alias(name)
          for name, span in (("weekly_users", WEEK), ("monthly_users", MONTH))]))
    return stored.select("event_date", "daily_users").join(merged, "event_date").select(
        "event_date", "daily_users", "weekly_users", "monthly_users")


def user_retention_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return user_retention(silver_rich(shop_events(spark, root)))


def active_users_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "daily_users")
    store_daily_users(silver_rich(shop_events(spark, root)), path)
    return active_users(spark, path)


# DuckDB SQL stating the same result; weekly and monthly users are exact there.
USER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM ({ENRICH_RICH_SQL}) e),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_users
      FROM c GROUP BY ALL),
s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY ALL)
SELECT cohort_month, months_since, cohort_users, active_users, {pct_sql('active_users', 'cohort_users')} AS retention_rate
FROM a JOIN s USING (cohort_month)
"""

ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT DISTINCT event_date, user_id FROM ({ENRICH_RICH_SQL}) e), d AS (SELECT DISTINCT event_date AS day FROM u)
SELECT day AS event_date, count(DISTINCT user_id) FILTER (WHERE event_date = day) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE event_date > day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM d JOIN u ON event_date BETWEEN day - 29 AND day GROUP BY day
"""
