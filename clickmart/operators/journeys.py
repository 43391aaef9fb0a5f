"""What buyers did before they ordered.

Orders are placed among the events of their session, and running totals tell what came before each, so no order
is ever paired with every event.  Totals run over hours first and inside the hour then, so that a session with
very many events is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.operators.orders import SILVER_ORDERS_SQL, silver_orders
from clickmart.sources.tables import shop_events, shop_orders

SESSION = ["user_id", "session_id"]
COUNTS = ["events_before", "product_views", "cart_adds"]


def order_journeys(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per silver order with counts over the events of its user and session up to the order's time.

    ``products_seen`` counts ordered products that occur in those events.  An order without a user, session or
    time, or without earlier events, has counts of 0 and no ``minutes_to_order``.  Orders of one session may share events.
    """
    placed = orders.filter(F.col("order_timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    sessions = placed.select(*SESSION).distinct()
    seen = events.select(*SESSION, "event_timestamp", "action", "product_id").join(sessions, SESSION, "left_semi")
    counted = {"events_before": F.lit(1), "product_views": F.col("action").eqNullSafe("product_view").cast("int"),
               "cart_adds": F.col("action").eqNullSafe("add_to_cart").cast("int")}
    timeline = seen.select(*SESSION, F.col("event_timestamp").alias("at"), F.col("event_timestamp").alias("first"),
                           *[count.alias(name) for name, count in counted.items()], F.lit(None).cast("string").alias("order_id")).unionByName(
        placed.select(*SESSION, F.col("order_timestamp").alias("at"), F.lit(None).cast("timestamp").alias("first"),
                      *[F.lit(0).alias(name) for name in COUNTS], "order_id")).withColumn("hour", F.date_trunc("hour", "at"))
    earlier = Window.partitionBy(*SESSION).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timeline.groupBy(*SESSION, "hour").agg(F.min("first").alias("first"), *[F.sum(c).alias(c) for c in COUNTS])
             .select(*SESSION, "hour", F.min("first").over(earlier).alias("_first"),
                     *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in COUNTS]))
    # Events at the very time of the order count as before it, which is how a range frame treats equal times.
    so_far = Window.partitionBy(*SESSION, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = timeline.withColumns({"first": F.min("first").over(so_far), **{c: F.sum(c).over(so_far) for c in COUNTS}})
    journeys = inside.filter(F.col("order_id").isNotNull()).join(hours, [*SESSION, "hour"]).select(
        "order_id", F.least("_first", "first").alias("first"), *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in COUNTS])

    ordered = orders.select("order_id", *SESSION, "order_timestamp", F.explode(F.array_distinct("items.product_id")).alias("product_id"))
    first_seen = seen.filter(F.col("product_id").isNotNull()).groupBy(*SESSION, "product_id").agg(F.min("event_timestamp").alias("seen_at"))
    products = (ordered.filter(F.col("product_id").isNotNull()).join(first_seen, [*SESSION, "product_id"], "left")
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("products_ordered"),
                                         F.count_if(F.col("seen_at") <= F.col("order_timestamp")).alias("products_seen")))
    minutes = (F.unix_micros("order_timestamp") - F.unix_micros("first")) / 60e6
    return (orders.select("order_id", "order_timestamp", "net_amount").join(journeys, "order_id", "left").join(products, "order_id", "left")
            .select("order_id", "order_timestamp", "net_amount", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
                    minutes.alias("minutes_to_order"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("products_ordered", "products_seen")]))


def order_journeys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return order_journeys(silver_orders(shop_orders(spark, root)), silver_rich(shop_events(spark, root)))


# DuckDB SQL stating the same result.
ORDER_JOURNEYS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), e AS ({ENRICH_RICH_SQL}),
before AS (
  SELECT o.order_id, count(*) AS events_before, count(*) FILTER (WHERE action = 'product_view') AS product_views,
         count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds, min(e.event_timestamp) AS first, list(e.product_id) AS products
  FROM o JOIN e ON o.user_id = e.user_id AND o.session_id = e.session_id AND e.event_timestamp <= o.order_timestamp
  GROUP BY o.order_id),
bought AS (SELECT order_id, list_distinct(list_transform(coalesce(items, []), lambda i: i.product_id)) AS products FROM o)
SELECT o.order_id, o.order_timestamp, o.net_amount, coalesce(events_before, 0) AS events_before,
       coalesce(product_views, 0) AS product_views, coalesce(cart_adds, 0) AS cart_adds,
       (epoch_us(o.order_timestamp) - epoch_us(first)) / 60000000.0 AS minutes_to_order,
       len(bought.products) AS products_ordered,
       len(list_filter(bought.products, lambda p: list_contains(coalesce(before.products, []), p))) AS products_seen
FROM o LEFT JOIN before USING (order_id) JOIN bought USING (order_id)
"""
