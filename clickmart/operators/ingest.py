"""Bronze landing of events, orders and dimension snapshots.

Landing keeps every row as it arrived, repeats included, and adds the
partition fields of the event (or order) time.  Events land by
``year/month/day`` and replace only the days present in the input;
orders are added by ``year/month``; product and user snapshots replace the
previous snapshot whole.  Unparsable times go to the NULL partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.times import event_time_column, time_sql
from clickmart.schemas import BRONZE_EVENT, BRONZE_ORDER
from clickmart.session import scratch_path
from clickmart.sources.files import read_partitioned, replace_table, write_partitioned
from clickmart.sources.tables import shop_events, shop_orders, shop_products, shop_users

DAY_KEYS = ["year", "month", "day"]
MONTH_KEYS = ["year", "month"]
SNAPSHOT_SOURCE = "generator"

BRONZE_EVENT_STORED = T.StructType(BRONZE_EVENT.fields + [T.StructField(k, T.IntegerType(), True) for k in DAY_KEYS])
BRONZE_ORDER_STORED = T.StructType(BRONZE_ORDER.fields + [T.StructField(k, T.IntegerType(), True)
                                                          for k in MONTH_KEYS])


def with_landing_metadata(df: DataFrame) -> DataFrame:
    """Keep landing time and source file as landed; fill them only where absent."""
    changes = {}
    if "ingestion_timestamp" not in df.columns:
        changes["ingestion_timestamp"] = F.current_timestamp()
    if "source_file" not in df.columns:
        changes["source_file"] = F.col("_metadata.file_path")
    return df.withColumns(changes) if changes else df


def with_day_partitions(df: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    ts = event_time_column(df, time_col)
    return df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def with_month_partitions(df: DataFrame, time_col: str = "order_timestamp") -> DataFrame:
    ts = event_time_column(df, time_col)
    return df.withColumns({"year": F.year(ts), "month": F.month(ts)})


def land_events(events: DataFrame, bronze_path: str) -> None:
    """Land events; each day present in the input replaces that day's stored rows."""
    landed = with_day_partitions(with_landing_metadata(events))
    write_partitioned(landed, bronze_path, DAY_KEYS, mode="overwrite_partitions")


def land_orders(orders: DataFrame, bronze_path: str) -> None:
    """Add orders to bronze by year and month of the order time; status updates stay as separate rows.

    Nothing stored is replaced, so a load may hold any part of a month.  Orders landed twice are harmless:
    silver orders keep one row per order.
    """
    if "ingestion_timestamp" not in orders.columns:
        orders = orders.withColumn("ingestion_timestamp", F.current_timestamp())
    write_partitioned(with_month_partitions(orders), bronze_path, MONTH_KEYS, mode="append")


def snapshot(df: DataFrame) -> DataFrame:
    """A dimension snapshot: one ingest time for all rows and the data source label."""
    return df.withColumns({"ingestion_timestamp": F.current_timestamp(), "data_source": F.lit(SNAPSHOT_SOURCE)})


def land_snapshot(df: DataFrame, path: str) -> None:
    replace_table(snapshot(df), path)


def read_bronze_events(spark: SparkSession, path: str) -> DataFrame:
    """Stored events with their declared columns; the event time is text or a timestamp, as it was stored.

    File landings keep the time as it arrived, streams store it parsed.
    """
    try:
        stored = dict(spark.read.parquet(path).dtypes).get("event_timestamp")
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored = None  # a table without files yet
    parsed = T.StructField("event_timestamp", T.TimestampType())
    fields = [parsed if f.name == parsed.name and stored == "timestamp" else f for f in BRONZE_EVENT_STORED.fields]
    return read_partitioned(spark, path, T.StructType(fields))


def read_bronze_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, BRONZE_ORDER_STORED)


# Jobs over the stored tables: land into a new folder, read the landing back.

def ingest_events_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "bronze_events")
    land_events(shop_events(spark, root), path)
    return read_bronze_events(spark, path)


def ingest_orders_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "bronze_orders")
    land_orders(shop_orders(spark, root), path)
    return read_bronze_orders(spark, path)


def ingest_products_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "bronze_products")
    land_snapshot(shop_products(spark, root), path)
    return spark.read.parquet(path)


def ingest_users_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "bronze_users")
    land_snapshot(shop_users(spark, root), path)
    return spark.read.parquet(path)


# DuckDB SQL stating the same result.
_ET = time_sql("event_timestamp")
_OT = time_sql("order_timestamp")

INGEST_EVENTS_SQL = f"""
SELECT *, CAST(year({_ET}) AS INTEGER) AS year, CAST(month({_ET}) AS INTEGER) AS month,
       CAST(day({_ET}) AS INTEGER) AS day
FROM shop_events
"""

INGEST_ORDERS_SQL = f"""
SELECT *, CAST(year({_OT}) AS INTEGER) AS year, CAST(month({_OT}) AS INTEGER) AS month FROM shop_orders
"""

INGEST_PRODUCTS_SQL = f"SELECT *, now()::TIMESTAMP AS ingestion_timestamp, '{SNAPSHOT_SOURCE}' AS data_source FROM shop_products"
INGEST_USERS_SQL = f"SELECT *, now()::TIMESTAMP AS ingestion_timestamp, '{SNAPSHOT_SOURCE}' AS data_source FROM shop_users"

