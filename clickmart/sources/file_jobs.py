"""Sink jobs over a data set's stored tables: write into a new folder under the shared root, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.enrich import silver_lean
from clickmart.operators.marts import PRODUCT_LEAN_SQL, product_lean
from clickmart.session import scratch_path
from clickmart.sources.files import csv_roundtrip, read_json_lines, write_json_lines, write_mirrored
from clickmart.sources.tables import shop_events, shop_orders, shop_products


def csv_roundtrip_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return csv_roundtrip(shop_products(spark, root), scratch_path(spark, "products_csv"))


def sink_json_from_tables(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    orders = shop_orders(spark, root)
    path = scratch_path(spark, "orders_json")
    write_json_lines(orders, path, files)
    return read_json_lines(spark, path, orders.schema)


def sink_mirrored_from_tables(spark: SparkSession, root: str) -> DataFrame:
    mart = product_lean(silver_lean(shop_events(spark, root)))
    primary, mirror = scratch_path(spark, "products_primary"), scratch_path(spark, "products_mirror")
    write_mirrored(mart, primary, mirror)
    return spark.read.schema(mart.schema).parquet(mirror)


# DuckDB SQL stating the same result: each read-back equals its input table or mart.
CSV_ROUNDTRIP_SQL = "SELECT * FROM shop_products"
SINK_JSON_SQL = "SELECT * FROM shop_orders"
SINK_MIRRORED_SQL = PRODUCT_LEAN_SQL
