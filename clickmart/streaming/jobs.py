"""Stream jobs over a data set's landed broker messages (``<root>/event_messages.parquet``).

Each job reads the messages as a stream, runs the streaming operator into a
new folder under the shared root with its own checkpoint, drains what is
available, and returns the sink's committed output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.numbers import pct_sql
from clickmart.operators.decode import DECODE_EVENTS_SQL, DECODE_METRICS_SQL, DECODE_ORDERS_SQL, PLACED_EVENTS_SQL
from clickmart.operators.ingest import read_bronze_events
from clickmart.schemas import TOPIC_METRICS, TOPIC_ORDERS, TOPIC_PAGE_VIEWS, TOPIC_USER_EVENTS
from clickmart.session import prepare, scratch_path, table_path
from clickmart.sources.broker import land_messages, landed_messages_stream
from clickmart.sources.tables import event_messages
from clickmart.streaming import ingest, live, unique, windows

ALL_TOPICS = [TOPIC_USER_EVENTS, TOPIC_ORDERS, TOPIC_PAGE_VIEWS, TOPIC_METRICS]


def messages(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    prepare(spark)
    # Written as a glob, the path fits a table stored as one file and one stored as a folder of files.
    return landed_messages_stream(spark, table_path(root, "event_messages").removesuffix("t") + "[t]", topics)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_path(spark, f"{name}_out"), scratch_path(spark, f"{name}_checkpoint")


def stream_events_to_bronze_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "stream_events")
    ingest.events_to_bronze(messages(spark, root), out, ck, available_now=True).awaitTermination()
    return read_bronze_events(spark, out).drop("source_file")


def stream_orders_to_bronze_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "stream_orders")
    ingest.orders_to_bronze(messages(spark, root), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


SIZED_BATCH_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp", "action", "product_id", "price",
                       "device", "country", "session_duration_sec", "ingestion_timestamp"]


def stream_sized_batches_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "stream_batches")
    ingest.events_in_sized_batches(messages(spark, root), out, ck, available_now=True).awaitTermination()
    stored = spark.read.parquet(out)
    return stored.select(*SIZED_BATCH_COLUMNS, F.col("batch_id").cast("bigint").alias("batch_id"))


def land_raw_json_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "raw_json")
    ingest.land_raw_json(messages(spark, root), out, ck, available_now=True).awaitTermination()
    return spark.read.text(out)


def source_kafka_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """All topics' messages from the earliest offset, stored batch by batch, then read back.

    They are first put into files of the largest batch allowed, and each batch takes one file.
    """
    out, ck = _paths(spark, "messages")
    folder = scratch_path(spark, "messages_landed")
    land_messages(event_messages(spark, root), folder)
    stream = landed_messages_stream(spark, folder, ALL_TOPICS, max_files_per_trigger=1)
    (stream.writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", ck).trigger(availableNow=True).start(out).awaitTermination())
    return spark.read.parquet(out)


TYPE_WINDOW_COLUMNS = ["window_start", "window_end", "event_type", "total_events", "total_value", "avg_value"]


def stream_type_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "type_window")
    windows.to_parquet(windows.type_window(messages(spark, root)), out, ck, partition_by=["event_type"],
                       available_now=True).awaitTermination()
    return spark.read.parquet(out).select(*TYPE_WINDOW_COLUMNS)


def stream_activity_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "activity_window")
    windows.to_parquet(windows.activity_window(messages(spark, root)), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_activity_window_approx_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "activity_window_approx")
    windows.to_parquet(windows.activity_window(messages(spark, root), approx=True), out, ck,
                       available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_kpi_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "kpi_window")
    windows.to_parquet(windows.kpi_window(messages(spark, root)), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_fanout_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "fanout")
    console_ck = scratch_path(spark, "fanout_console_checkpoint")
    parquet, console = windows.fanout(lambda: windows.type_window(messages(spark, root)), out, ck, console_ck,
                                      partition_by=["event_type"], available_now=True)
    parquet.awaitTermination()
    console.awaitTermination()
    return spark.read.parquet(out).select(*TYPE_WINDOW_COLUMNS)


def stream_revenue_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "revenue_window")
    windows.to_parquet(live.revenue_window(messages(spark, root)), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def _unique_events(spark: SparkSession, root: str) -> str:
    out, ck = _paths(spark, "unique_events")
    unique.unique_events(messages(spark, root), out, ck, available_now=True).awaitTermination()
    return out


def stream_unique_events_from_tables(spark: SparkSession, root: str) -> DataFrame:
    stored = spark.read.schema(unique.UNIQUE_EVENT).parquet(_unique_events(spark, root))
    return stored.select(*[c for c in stored.columns if c not in unique.PLACE], *unique.PLACE)


def stream_abandoned_carts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Abandoned carts over the stored unique events, which are read as two streams."""
    out, ck = _paths(spark, "abandoned_carts")
    stored = _unique_events(spark, root)
    adds, purchases = (unique.unique_events_stream(spark, stored) for _ in range(2))
    windows.to_parquet(live.abandoned_carts(adds, purchases), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_live_sessions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _paths(spark, "live_sessions")
    events = unique.unique_events_stream(spark, _unique_events(spark, root))
    windows.to_parquet(live.live_sessions(events), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


# DuckDB SQL stating the same result.  After one pass over the whole table the sink holds
# exactly the windows that end at or before the final watermark: the latest
# event time minus the delay.


def _bucket_sql(col: str, seconds: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})"


STREAM_EVENTS_TO_BRONZE_SQL = DECODE_EVENTS_SQL
STREAM_ORDERS_TO_BRONZE_SQL = DECODE_ORDERS_SQL
STREAM_SIZED_BATCHES_SQL = (f"SELECT {', '.join(SIZED_BATCH_COLUMNS)}, CAST(NULL AS BIGINT) AS batch_id "
                            f"FROM ({DECODE_EVENTS_SQL}) d")
LAND_RAW_JSON_SQL = (f"SELECT value FROM event_messages WHERE topic = '{TOPIC_USER_EVENTS}' AND value IS NOT NULL "
                     f"AND json_valid(value)")
SOURCE_KAFKA_SQL = ('SELECT encode(key) AS key, encode(value) AS value, topic, "partition", "offset", "timestamp" '
                    'FROM event_messages')

STREAM_TYPE_WINDOW_SQL = f"""
WITH t AS (SELECT *, {_bucket_sql('event_time', 30)} AS window_start FROM ({DECODE_METRICS_SQL}) m
           WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, event_type, count(*) AS total_events,
       sum(value) AS total_value, avg(value) AS avg_value
FROM t GROUP BY window_start, event_type
HAVING window_start + INTERVAL 30 SECOND <= (SELECT max(event_time) FROM t) - INTERVAL 1 MINUTE
"""

_ACTIVITY = """
WITH t AS (SELECT *, {bucket} AS window_start FROM ({events}) e WHERE event_timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, action, device, country, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       avg(session_duration_sec) AS avg_session_duration, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       now()::TIMESTAMP AS processing_time
FROM t GROUP BY window_start, action, device, country
HAVING window_start + INTERVAL 1 MINUTE <= (SELECT max(event_timestamp) FROM t) - INTERVAL 5 MINUTE
"""
STREAM_ACTIVITY_WINDOW_SQL = _ACTIVITY.format(bucket=_bucket_sql("event_timestamp", 60), events=DECODE_EVENTS_SQL)
STREAM_ACTIVITY_WINDOW_APPROX_SQL = STREAM_ACTIVITY_WINDOW_SQL

STREAM_KPI_WINDOW_SQL = f"""
WITH t AS (SELECT *, {_bucket_sql('event_timestamp', 120)} AS window_start FROM ({DECODE_EVENTS_SQL}) e
           WHERE event_timestamp IS NOT NULL)
SELECT window_start, window_end, total_events, active_users, active_sessions, cart_adds, purchases,
       {pct_sql('purchases', 'active_sessions')} AS conversion_rate
FROM (SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(*) AS total_events,
             count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS active_sessions,
             count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds,
             count(*) FILTER (WHERE action = 'purchase') AS purchases
      FROM t GROUP BY window_start
      HAVING window_start + INTERVAL 2 MINUTE <= (SELECT max(event_timestamp) FROM t) - INTERVAL 5 MINUTE) k
"""
STREAM_FANOUT_SQL = STREAM_TYPE_WINDOW_SQL

STREAM_REVENUE_WINDOW_SQL = f"""
WITH e AS (SELECT event_timestamp AS t, session_id FROM ({DECODE_EVENTS_SQL}) d WHERE event_timestamp IS NOT NULL),
o AS (SELECT order_timestamp AS t, * FROM ({DECODE_ORDERS_SQL}) d WHERE order_timestamp IS NOT NULL AND order_id IS NOT NULL),
rows AS (SELECT {_bucket_sql('t', 120)} AS window_start, session_id, NULL AS order_id, NULL AS user_id, NULL AS net FROM e
         UNION ALL SELECT {_bucket_sql('t', 120)}, NULL, order_id, user_id, net_amount FROM o),
paid AS (SELECT window_start, sum(net) AS net FROM (SELECT window_start, order_id, max(net) AS net FROM rows GROUP BY ALL) x GROUP BY ALL),
w AS (SELECT window_start, count(DISTINCT session_id) AS active_sessions, count(DISTINCT order_id) AS orders,
             count(DISTINCT user_id) AS buyers FROM rows GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, active_sessions, orders, buyers,
       coalesce(net, 0.0) AS net_revenue, {pct_sql('orders', 'active_sessions')} AS order_rate
FROM w JOIN paid USING (window_start)
WHERE window_start + INTERVAL 2 MINUTE <= least((SELECT max(t) FROM e), (SELECT max(t) FROM o)) - INTERVAL 5 MINUTE
"""

STREAM_UNIQUE_EVENTS_SQL = f"""
SELECT * EXCLUDE ("timestamp", "partition", "offset"), "partition", "offset" FROM ({PLACED_EVENTS_SQL}) e
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") = 1
"""
_TOLD = f"SELECT * FROM ({STREAM_UNIQUE_EVENTS_SQL}) u WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL"

STREAM_ABANDONED_CARTS_SQL = f"""
WITH u AS ({_TOLD}), p AS (SELECT * FROM u WHERE action = 'purchase'), a AS (SELECT * FROM u WHERE action = 'add_to_cart')
SELECT event_id, user_id, session_id, product_id, price, event_timestamp AS added_at FROM a
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = a.user_id AND p.event_timestamp >= a.event_timestamp
                  AND p.event_timestamp <= a.event_timestamp + INTERVAL 30 MINUTE)
  AND event_timestamp + INTERVAL 30 MINUTE
      <= least((SELECT max(event_timestamp) FROM a), (SELECT max(event_timestamp) FROM p)) - INTERVAL 5 MINUTE
"""

STREAM_LIVE_SESSIONS_SQL = f"""
WITH u AS ({_TOLD}),
g AS (SELECT *, event_timestamp > lag(event_timestamp) OVER w + INTERVAL 30 MINUTE AS apart FROM u
      WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
n AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS run FROM g)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds, count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM n GROUP BY user_id, run
HAVING max(event_timestamp) + INTERVAL 30 MINUTE <= (SELECT max(event_timestamp) FROM u) - INTERVAL 5 MINUTE
"""
