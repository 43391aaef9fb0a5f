"""Declared schemas of every input the engine reads.

Schemas are declared once here; inference is used only where a job is
explicitly about inferred JSON (``sources.bronze.scan_json``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields a user event carries, in message order.
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("session_id", T.StringType()),
    ("user_id", T.StringType()),
    ("username", T.StringType()),
    ("event_timestamp", T.StringType()),
    ("event_type", T.StringType()),
    ("action", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DoubleType()),
    ("page_url", T.StringType()),
    ("device", T.StringType()),
    ("browser", T.StringType()),
    ("ip_address", T.StringType()),
    ("country", T.StringType()),
    ("membership_level", T.StringType()),
    ("session_duration_sec", T.IntegerType()),
]

EVENT_PAYLOAD = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Landed (bronze) events: the payload plus landing metadata.
BRONZE_EVENT = T.StructType(EVENT_PAYLOAD.fields + [
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
    T.StructField("source_file", T.StringType(), True),
])

EVENT_COLUMNS = [f.name for f in BRONZE_EVENT.fields]

ORDER_ITEM = T.StructType([
    T.StructField("product_id", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("quantity", T.IntegerType(), True),
])

ORDER_PAYLOAD = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("order_timestamp", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("items_count", T.IntegerType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
    T.StructField("discount_applied", T.DoubleType(), True),
    T.StructField("shipping_cost", T.DoubleType(), True),
    T.StructField("payment_method", T.StringType(), True),
    T.StructField("order_status", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("items", T.ArrayType(ORDER_ITEM, True), True),
])

BRONZE_ORDER = T.StructType(ORDER_PAYLOAD.fields + [
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

METRIC_PAYLOAD = T.StructType([
    T.StructField("event_type", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("page", T.StringType(), True),
])

PAGE_VIEW_PAYLOAD = T.StructType([
    T.StructField("event_id", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_timestamp", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("page_url", T.StringType(), True),
    T.StructField("referrer", T.StringType(), True),
    T.StructField("device", T.StringType(), True),
    T.StructField("browser", T.StringType(), True),
    T.StructField("load_time_ms", T.IntegerType(), True),
    T.StructField("country", T.StringType(), True),
])

# Broker messages as read from a topic, with text key and value.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("subcategory", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("cost", T.DoubleType(), True),
    T.StructField("stock_quantity", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("created_date", T.DateType(), True),
])

USER = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("registration_date", T.DateType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("age_group", T.StringType(), True),
    T.StructField("membership_level", T.StringType(), True),
])

MARK = T.StructType([T.StructField("last_processed_date", T.StringType(), True)])

TOPIC_USER_EVENTS = "shop.user-events"
TOPIC_ORDERS = "shop.orders"
TOPIC_PAGE_VIEWS = "shop.page-views"
TOPIC_METRICS = "shop.metrics"
