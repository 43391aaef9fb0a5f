"""Reports over the marts: top-k lists, distributions, roll-ups and audits.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a merge of at most k rows per task; the rank column is
numbered over those k rows only.  Distribution and roll-up reports work on
marts that are already small (one row per segment, device type or day).
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.numbers import round2, round2_sql
from clickmart.operators.cleaning import CLEAN_RICH_SQL, clean_rich
from clickmart.operators.enrich import ENRICH_RICH_SQL, enrich_rich, silver_batch, silver_rich
from clickmart.operators.dedup import dedup_event_id
from clickmart.operators.marts import (CONVERSION_FUNNEL_SQL, DEVICE_SQL, GEO_SQL, HOURLY_BATCH_SQL, PRODUCT_BATCH_SQL,
                                       PRODUCT_RICH_SQL, conversion_funnel, device, geo, hourly_batch, product_batch,
                                       product_rich)
from clickmart.operators.segments import RFM_NTILE_SQL, rfm_ntile
from clickmart.operators.sessions import SESSIONS_BATCH_SQL, SESSIONS_RICH_SQL, sessions_batch
from clickmart.session import table_path
from clickmart.sources.tables import SHOP_TABLES, shop_events, shop_products, shop_users


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k as ``rank``."""
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *columns).orderBy("rank")


def top_products(products: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("popularity_score").desc(), F.col("product_id").asc_nulls_last(),
             F.col("category").asc_nulls_last()]
    return top_k(products, order, k, ["product_id", "category", "product_name", "views", "add_to_cart", "purchases",
                                      "popularity_score"])


def top_products_interest(products: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("interest_score").desc(), F.col("product_id").asc_nulls_last(),
             F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return top_k(products, order, k, ["product_id", "product_name", "category", "views", "cart_adds", "purchases",
                                      "interest_score"])


def top_countries(countries: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("unique_users").desc(), F.col("country").asc_nulls_last()]
    return top_k(countries, order, k, ["country", "unique_users", "total_sessions", "total_events", "purchases",
                                       "purchase_rate"])


def segment_distribution(scored: DataFrame, segment_col: str = "segment") -> DataFrame:
    counts = scored.groupBy(F.col(segment_col).alias("segment")).agg(F.count(F.lit(1)).alias("users"))
    # One row per segment label, so the total over all rows is a tiny window.
    total = F.sum("users").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (counts.withColumn("percentage", round2(F.col("users") / total * 100))
            .orderBy(F.col("users").desc(), F.col("segment").asc()))


def device_summary(devices: DataFrame) -> DataFrame:
    return (devices.groupBy("device_type")
            .agg(F.sum("total_events").alias("events"),
                 F.avg("purchase_rate").alias("avg_purchase_rate"),
                 F.avg("avg_session_duration").alias("avg_session_sec"))
            .orderBy(F.col("events").desc(), F.col("device_type").asc()))


def funnel_summary(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        round2(F.avg("visitor_to_session_rate")).alias("avg_visit_to_session"),
        round2(F.avg("view_to_cart_rate")).alias("avg_view_to_cart"),
        round2(F.avg("cart_to_purchase_rate")).alias("avg_cart_to_purchase"),
        round2(F.avg("overall_conversion_rate")).alias("avg_conversion"),
    )


def ordered_preview(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The earliest ``k`` hours of the batch hourly mart."""
    return (hourly.orderBy("year", "month", "day", "event_hour").limit(k)
            .select("year", "month", "day", "event_hour", "total_events", "unique_users", "unique_sessions",
                    "purchases", "conversion_rate")
            .orderBy("year", "month", "day", "event_hour"))


def latest_sessions(sessions: DataFrame, k: int = 5) -> DataFrame:
    """The latest ``k`` session rows, by start descending, then user and session."""
    order = [F.col("session_start").desc(), F.col("user_id").asc_nulls_last(), F.col("session_id").asc_nulls_last()]
    return sessions.orderBy(*order).limit(k).orderBy(*order)


def load_audit(bronze: DataFrame) -> DataFrame:
    """Rows read, rejected by cleaning, removed as duplicates, written, and sessions built.

    Three counting branches over the same scan, combined by a union and one
    aggregate (no cross join).  Silver is computed once: its row count and
    its number of distinct (user, username, session) keys, which is the row
    count of the rich session table, come from the same aggregate.
    """
    cleaned = clean_rich(bronze)
    silver = enrich_rich(dedup_event_id(cleaned))
    one = F.lit(1)
    parts = [
        bronze.agg(F.count(one).alias("n")).select(F.lit("rows_read").alias("name"), "n"),
        cleaned.agg(F.count(one).alias("n")).select(F.lit("rows_after_cleaning").alias("name"), "n"),
        silver.agg(F.count(one).alias("written"),
                   F.count_distinct(F.struct("user_id", "username", "session_id")).alias("sessions"))
        .select(F.explode(F.array(F.struct(F.lit("rows_written").alias("name"), F.col("written").alias("n")),
                                  F.struct(F.lit("sessions_built").alias("name"), F.col("sessions").alias("n"))))
                .alias("p")).select("p.name", "p.n"),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    names = ["rows_read", "rows_after_cleaning", "rows_written", "sessions_built"]
    counts = stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("n"))).alias(n) for n in names])
    return counts.select(
        "rows_read", "rows_after_cleaning",
        (F.col("rows_read") - F.col("rows_after_cleaning")).alias("invalid_removed"),
        (F.col("rows_after_cleaning") - F.col("rows_written")).alias("duplicates_removed"),
        "rows_written", "sessions_built")


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each stored table; a table that cannot be opened counts NULL."""
    parts = []
    for name, path in paths.items():
        try:
            rows = spark.read.parquet(path).count()
        except (PySparkException, Py4JJavaError):  # a damaged file shows only when it is read
            rows = None
        parts.append((name, rows))
    return spark.createDataFrame(parts, "table_name string, rows bigint")


# Jobs over the stored tables.

def top_products_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_products(product_batch(silver_batch(shop_events(spark, root)), shop_products(spark, root)))


def top_products_interest_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_products_interest(product_rich(silver_rich(shop_events(spark, root))))


def top_countries_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(geo(silver_rich(shop_events(spark, root))))


def segment_distribution_from_tables(spark: SparkSession, root: str) -> DataFrame:
    scored = rfm_ntile(sessions_batch(silver_batch(shop_events(spark, root))), shop_users(spark, root))
    return segment_distribution(scored)


def device_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return device_summary(device(silver_rich(shop_events(spark, root))))


def funnel_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return funnel_summary(conversion_funnel(silver_rich(shop_events(spark, root))))


def ordered_preview_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ordered_preview(hourly_batch(silver_batch(shop_events(spark, root))))


def latest_sessions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return latest_sessions(sessions_batch(silver_batch(shop_events(spark, root))))


def load_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_audit(shop_events(spark, root))


def table_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(spark, {name: table_path(root, name) for name in SHOP_TABLES})


# DuckDB SQL stating the same result.
TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, product_id ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, category, product_name, views, add_to_cart, purchases, popularity_score
FROM ({PRODUCT_BATCH_SQL}) p
ORDER BY popularity_score DESC, product_id ASC NULLS LAST, category ASC NULLS LAST LIMIT 5
"""

TOP_PRODUCTS_INTEREST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY interest_score DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product_name, category, views, cart_adds, purchases, interest_score
FROM ({PRODUCT_RICH_SQL}) p
ORDER BY interest_score DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 5
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY unique_users DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, unique_users, total_sessions, total_events, purchases, purchase_rate
FROM ({GEO_SQL}) g ORDER BY unique_users DESC, country ASC NULLS LAST LIMIT 5
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, users, {round2_sql('users / sum(users) OVER () * 100')} AS percentage
FROM (SELECT segment, count(*) AS users FROM ({RFM_NTILE_SQL}) r GROUP BY segment) s
ORDER BY users DESC, segment ASC
"""

DEVICE_SUMMARY_SQL = f"""
SELECT device_type, CAST(sum(total_events) AS BIGINT) AS events, avg(purchase_rate) AS avg_purchase_rate,
       avg(avg_session_duration) AS avg_session_sec
FROM ({DEVICE_SQL}) d GROUP BY device_type ORDER BY events DESC, device_type
"""

FUNNEL_SUMMARY_SQL = f"""
SELECT {round2_sql('avg(visitor_to_session_rate)')} AS avg_visit_to_session,
       {round2_sql('avg(view_to_cart_rate)')} AS avg_view_to_cart,
       {round2_sql('avg(cart_to_purchase_rate)')} AS avg_cart_to_purchase,
       {round2_sql('avg(overall_conversion_rate)')} AS avg_conversion
FROM ({CONVERSION_FUNNEL_SQL}) f
"""

ORDERED_PREVIEW_SQL = f"""
SELECT year, month, day, event_hour, total_events, unique_users, unique_sessions, purchases, conversion_rate
FROM ({HOURLY_BATCH_SQL}) h ORDER BY year, month, day, event_hour LIMIT 5
"""

LATEST_SESSIONS_SQL = f"""
SELECT * FROM ({SESSIONS_BATCH_SQL}) s
ORDER BY session_start DESC, user_id ASC NULLS LAST, session_id ASC NULLS LAST LIMIT 5
"""

LOAD_AUDIT_SQL = f"""
SELECT rows_read, rows_after_cleaning, rows_read - rows_after_cleaning AS invalid_removed,
       rows_after_cleaning - rows_written AS duplicates_removed, rows_written, sessions_built
FROM (SELECT (SELECT count(*) FROM shop_events) AS rows_read,
             (SELECT count(*) FROM ({CLEAN_RICH_SQL}) c) AS rows_after_cleaning,
             (SELECT count(*) FROM ({ENRICH_RICH_SQL}) e) AS rows_written,
             (SELECT count(*) FROM ({SESSIONS_RICH_SQL}) s) AS sessions_built) t
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SHOP_TABLES)
