"""Silver orders, one row per order in its latest state, and daily revenue from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.times import parse_event_time, time_sql
from clickmart.schemas import BRONZE_ORDER
from clickmart.session import scratch_path
from clickmart.sources.files import write_partitioned
from clickmart.sources.tables import shop_orders, shop_products


def silver_orders(orders: DataFrame) -> DataFrame:
    """The last received state of each order, with a parsed time and the net amount.

    Of records received at the same time, the smallest by the other columns is kept, so neither repeated rows
    nor their order matter.  An order whose time cannot be parsed stays, with no date.
    """
    others = [F.col(c).asc_nulls_first() for c in orders.columns if c not in ("order_id", "ingestion_timestamp")]
    latest = Window.partitionBy("order_id").orderBy(F.col("ingestion_timestamp").desc_nulls_last(), *others)
    net = F.col("total_amount") - F.col("total_amount") * F.col("discount_applied") + F.col("shipping_cost")
    return (orders.withColumn("__rank", F.row_number().over(latest)).filter("__rank = 1").drop("__rank")
            .withColumns({"order_timestamp": parse_event_time("order_timestamp"),
                          "order_status": F.lower(F.trim("order_status")), "net_amount": net})
            .withColumns({"order_date": F.to_date("order_timestamp"), "year": F.year("order_timestamp"),
                          "month": F.month("order_timestamp")}))


def order_revenue_daily(orders: DataFrame) -> DataFrame:
    """Orders, cancellations, revenue and mean discount per day of silver ``orders``; cancelled ones earn nothing."""
    cancelled = F.col("order_status").eqNullSafe("cancelled")
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(cancelled).alias("cancelled_orders"),
        F.sum(F.when(~cancelled, F.col("total_amount"))).alias("gross_revenue"),
        F.sum(F.when(~cancelled, F.col("net_amount"))).alias("net_revenue"),
        F.avg(F.when(~cancelled, F.col("discount_applied"))).alias("avg_discount"),
        F.count_if(~cancelled & F.col("net_amount").isNull()).alias("unpriced_orders"))


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, buyers, units, revenue and margin per product sold, from the items of silver ``orders``.

    Cancelled orders are left out.  An order counts once for a product however often it lists it.  Revenue is
    before the order's discount and shipping; the margin is NULL for products without a known cost.
    """
    items = (orders.filter(~F.col("order_status").eqNullSafe("cancelled"))
             .select("order_id", "user_id", F.explode("items").alias("item"))
             .select("order_id", "user_id", "item.product_id", "item.price", "item.quantity")
             .filter(F.col("product_id").isNotNull()))
    # Cost is one value per product, so units and revenue of the items that have a price give the margin.
    revenue = F.col("price") * F.col("quantity")
    sold = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("quantity").alias("units"), F.sum(revenue).alias("revenue"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))).alias("priced_units"))
    catalog = products.select("product_id", "product_name", "category", "cost")
    return sold.join(catalog, "product_id", "left").select(
        "product_id", "product_name", "category", "orders", "buyers", "units", "revenue",
        (F.col("revenue") - F.col("cost") * F.col("priced_units")).alias("margin"))


def silver_orders_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders stored by year and month, and read back."""
    path = scratch_path(spark, "silver_orders")
    silver = silver_orders(shop_orders(spark, root))
    write_partitioned(silver, path, ["year", "month"], mode="overwrite")
    return spark.read.schema(silver.schema).parquet(path)


def order_revenue_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return order_revenue_daily(silver_orders(shop_orders(spark, root)))


def product_sales_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return product_sales(silver_orders(shop_orders(spark, root)), shop_products(spark, root))


# DuckDB SQL stating the same silver orders.
_OTHERS = ", ".join(f"{f.name} NULLS FIRST" for f in BRONZE_ORDER.fields if f.name not in ("order_id", "ingestion_timestamp"))
SILVER_ORDERS_SQL = f"""
SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status, {time_sql('order_timestamp')} AS order_timestamp),
       total_amount - total_amount * discount_applied + shipping_cost AS net_amount
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, {_OTHERS}) = 1
"""
