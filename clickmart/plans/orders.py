"""The order job: newly arrived orders to bronze, silver orders, daily revenue and product sales.

Silver is merged month by month: only months that hold, or held, an order with news are built again, from the
bronze records of their orders.  So a cancellation that arrives late takes back the revenue of the order's own day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.ingest import MONTH_KEYS, land_orders, read_bronze_orders
from clickmart.operators.orders import SILVER_ORDERS_SQL, order_revenue_daily, product_sales, silver_orders
from clickmart.plans.storage import counts, read_arrival, read_stored, replace_parts, store, store_arrival, table_at
from clickmart.session import scratch_path
from clickmart.sources.files import write_partitioned
from clickmart.sources.tables import shop_orders, shop_products

ORDER_TABLES = ["bronze_orders", "silver_orders", "gold_order_revenue", "gold_product_sales"]


def _in_months(months: list[tuple]) -> Column:
    return reduce(or_, [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months])


def merge_silver_orders(bronze: DataFrame, new: DataFrame, path: str) -> None:
    """Bring silver orders stored at ``path`` up to date with ``new`` orders, which ``bronze`` holds already."""
    # An order may have moved to another month, or lost its time, with an update: all its months are touched.
    news = bronze.join(new.select("order_id").distinct(), "order_id", "left_semi")
    months = [tuple(row) for row in news.select(*MONTH_KEYS).distinct().collect()]
    ids = bronze.filter(_in_months(months)).select("order_id").distinct()
    rebuilt = silver_orders(bronze.drop(*MONTH_KEYS).join(ids, "order_id", "left_semi"))
    replace_parts(rebuilt.filter(_in_months(months)), path, MONTH_KEYS, months)


def run_orders(spark: SparkSession, orders: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Take the ``orders`` that no earlier run has taken, told by arrival; returns the stored tables' row counts.

    A run that stopped half-way is repeated by the next: what it had landed is not landed again, and the arrival
    mark moves only after all tables are written.
    """
    bronze_path, silver_path, arrival_path = (table_at(root, name) for name in ("bronze_orders", "silver_orders", "state_arrival"))
    since = read_arrival(spark, arrival_path)
    later = F.lit(True) if since is None else F.col("ingestion_timestamp") > F.lit(since)
    new = orders.filter(later)
    until = new.agg(F.max("ingestion_timestamp")).first()[0]
    if until is not None:
        landed = read_stored(spark, root, "bronze_orders")
        left = None if landed is None else read_bronze_orders(spark, bronze_path).filter(later).select(*orders.columns)
        land_orders(new if left is None or left.isEmpty() else new.exceptAll(left), bronze_path)
        bronze = read_bronze_orders(spark, bronze_path)
        if since is None or read_stored(spark, root, "silver_orders") is None:
            write_partitioned(silver_orders(bronze.drop(*MONTH_KEYS)), silver_path, MONTH_KEYS, mode="overwrite")
        else:
            merge_silver_orders(bronze, new, silver_path)
        silver = spark.read.parquet(silver_path)
        store(order_revenue_daily(silver), root, "gold_order_revenue")
        store(product_sales(silver, products), root, "gold_product_sales")
        store_arrival(spark, arrival_path, until)
    return counts(spark, root, ORDER_TABLES).drop("mark")


def order_etl_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_orders(spark, shop_orders(spark, root), shop_products(spark, root), scratch_path(spark, "order_run"))


# DuckDB SQL stating the same result.
ORDER_ETL_RUN_SQL = f"""
WITH latest AS (SELECT *, CAST(order_timestamp AS DATE) AS order_date FROM ({SILVER_ORDERS_SQL}) s),
sold AS (SELECT unnest(items).product_id AS product_id FROM latest WHERE order_status IS DISTINCT FROM 'cancelled')
SELECT 'bronze_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'silver_orders', count(*) FROM latest
UNION ALL SELECT 'gold_order_revenue', count(*) FROM (SELECT DISTINCT order_date FROM latest)
UNION ALL SELECT 'gold_product_sales', count(DISTINCT product_id) FROM sold
"""
