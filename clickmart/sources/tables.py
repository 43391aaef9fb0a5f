"""Access to the tables of a data set stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import prepare, table_path

SHOP_TABLES = ["shop_events", "event_messages", "shop_orders", "shop_products", "shop_users"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def shop_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def shop_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_products")


def shop_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_users")
