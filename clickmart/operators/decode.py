"""Decoding of broker messages into typed rows.

Each message value is a JSON object, read strictly into one row per message: a
field of the wrong type (a price sent as text, an id sent as a number) becomes
NULL, and a NULL, truncated or non-object value gives a row whose fields are all
NULL, so bad messages are kept and counted downstream instead of failing a
micro-batch.  The same functions decode a batch read
of landed messages and a live stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.json_text import json_fields
from clickmart.functions.times import parse_event_time, time_sql
from clickmart.schemas import (EVENT_FIELDS, EVENT_PAYLOAD, METRIC_PAYLOAD, ORDER_PAYLOAD, PAGE_VIEW_PAYLOAD, TOPIC_METRICS,
                               TOPIC_ORDERS, TOPIC_PAGE_VIEWS, TOPIC_USER_EVENTS)
from clickmart.sources.tables import event_messages

EVENT_NAMES = [n for n, _ in EVENT_FIELDS]


def _payload(messages: DataFrame, schema: T.StructType) -> DataFrame:
    return json_fields(messages, F.col("value").cast("string"), schema)


def only_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_events(messages: DataFrame, with_hour: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """User-event messages as flat event rows with a parsed time and partition fields.

    Columns of the messages to ``keep``, such as their place on the broker, come first.
    """
    rows = json_fields(messages, F.col("value").cast("string"), EVENT_PAYLOAD, keep)
    ts = F.col("event_timestamp")
    rows = rows.withColumn("event_timestamp", parse_event_time("event_timestamp"))
    added = {"ingestion_timestamp": F.current_timestamp(), "year": F.year(ts), "month": F.month(ts),
             "day": F.dayofmonth(ts)}
    if with_hour:
        added["hour"] = F.hour(ts)
    return rows.withColumns(added)


def decode_orders(messages: DataFrame) -> DataFrame:
    """Order messages with their item lists, the net amount and partition fields."""
    rows = _payload(messages, ORDER_PAYLOAD)
    rows = rows.withColumn("order_timestamp", parse_event_time("order_timestamp"))
    net = F.col("total_amount") - F.col("total_amount") * F.col("discount_applied") + F.col("shipping_cost")
    return rows.withColumns({
        "net_amount": net,
        "ingestion_timestamp": F.current_timestamp(),
        "year": F.year("order_timestamp"),
        "month": F.month("order_timestamp"),
    })


def decode_metrics(messages: DataFrame) -> DataFrame:
    """Five-field metric messages with their parsed event time."""
    rows = _payload(messages, METRIC_PAYLOAD)
    return rows.withColumn("event_time", parse_event_time("timestamp"))


def decode_page_views(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Page-view messages with their load time and referrer, a parsed time and partition fields.

    Columns of the messages to ``keep``, such as their place on the broker, come first.
    """
    rows = json_fields(messages, F.col("value").cast("string"), PAGE_VIEW_PAYLOAD, keep)
    ts = F.col("event_timestamp")
    return rows.withColumn("event_timestamp", parse_event_time("event_timestamp")).withColumns(
        {"ingestion_timestamp": F.current_timestamp(), "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def decode_events_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return decode_events(only_topic(event_messages(spark, root), TOPIC_USER_EVENTS))


def decode_orders_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return decode_orders(only_topic(event_messages(spark, root), TOPIC_ORDERS))


def decode_metrics_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return decode_metrics(only_topic(event_messages(spark, root), TOPIC_METRICS))


def decode_page_views_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return decode_page_views(only_topic(event_messages(spark, root), TOPIC_PAGE_VIEWS))


# DuckDB SQL stating the same result: JSON fields typed the way the decoder types them.
_OBJ = "(CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END)"


def _field_sql(name: str, kind: str, src: str = "j") -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type({src}, {path})"
    if kind == "string":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({src}, {path}) END)"
    if kind == "double":
        return f"(CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract({src}, {path}) AS DOUBLE) END)"
    if kind == "int":
        return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract({src}, {path}) AS VARCHAR) "
                f"AS INTEGER) END)")
    raise ValueError(kind)


def _kind(t: T.DataType) -> str:
    return {T.StringType(): "string", T.DoubleType(): "double", T.IntegerType(): "int"}[t]


def _payload_sql(fields: list[tuple[str, T.DataType]], topic: str, keep: str = "") -> str:
    cols = ", ".join(f"{_field_sql(n, _kind(t))} AS {n}" for n, t in fields)
    return f"SELECT {keep}{cols} FROM (SELECT *, {_OBJ} AS j FROM event_messages WHERE topic = '{topic}') m"


_ET = time_sql("event_timestamp")
#: User events as sent; the event time is still text.
USER_EVENTS_SQL = _payload_sql(EVENT_FIELDS, TOPIC_USER_EVENTS)
DECODE_EVENTS_SQL = f"""
SELECT * REPLACE ({_ET} AS event_timestamp), now()::TIMESTAMP AS ingestion_timestamp,
       CAST(year({_ET}) AS INTEGER) AS year, CAST(month({_ET}) AS INTEGER) AS month, CAST(day({_ET}) AS INTEGER) AS day
FROM ({USER_EVENTS_SQL}) p
"""
#: Decoded user events after their time, partition and offset on the broker.
PLACED_EVENTS_SQL = DECODE_EVENTS_SQL.replace(
    USER_EVENTS_SQL, _payload_sql(EVENT_FIELDS, TOPIC_USER_EVENTS, '"timestamp", "partition", "offset", '))

_PAGE_VIEW_FIELDS = [(f.name, f.dataType) for f in PAGE_VIEW_PAYLOAD.fields]
#: Page views with their place on the broker; the event time is still text.
DECODED_PAGE_VIEWS_SQL = _payload_sql(_PAGE_VIEW_FIELDS, TOPIC_PAGE_VIEWS, '"timestamp", "partition", "offset", ')
DECODE_PAGE_VIEWS_SQL = f"""
SELECT * REPLACE ({_ET} AS event_timestamp), now()::TIMESTAMP AS ingestion_timestamp,
       CAST(year({_ET}) AS INTEGER) AS year, CAST(month({_ET}) AS INTEGER) AS month, CAST(day({_ET}) AS INTEGER) AS day
FROM ({_payload_sql(_PAGE_VIEW_FIELDS, TOPIC_PAGE_VIEWS)}) p
"""

_METRIC_FIELDS = [(f.name, f.dataType) for f in METRIC_PAYLOAD.fields]
DECODE_METRICS_SQL = f"""
SELECT *, {time_sql('"timestamp"')} AS event_time FROM ({_payload_sql(_METRIC_FIELDS, TOPIC_METRICS)}) p
"""

_ORDER_SCALARS = [(f.name, f.dataType) for f in ORDER_PAYLOAD.fields if f.name != "items"]
_OT = time_sql("order_timestamp")
_ITEMS = ("(CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN list_transform(json_extract(j, '$.items[*]'), "
          "lambda it: {'product_id': " + _field_sql("product_id", "string", "it") + ", 'product_name': "
          + _field_sql("product_name", "string", "it") + ", 'price': " + _field_sql("price", "double", "it")
          + ", 'quantity': " + _field_sql("quantity", "int", "it") + "}) END)")
DECODE_ORDERS_SQL = f"""
SELECT * REPLACE ({_OT} AS order_timestamp),
       total_amount - total_amount * discount_applied + shipping_cost AS net_amount,
       now()::TIMESTAMP AS ingestion_timestamp, CAST(year({_OT}) AS INTEGER) AS year,
       CAST(month({_OT}) AS INTEGER) AS month
FROM (SELECT {", ".join(f"{_field_sql(n, _kind(t))} AS {n}" for n, t in _ORDER_SCALARS[:13])}, {_ITEMS} AS items
      FROM (SELECT {_OBJ} AS j FROM event_messages WHERE topic = '{TOPIC_ORDERS}') m) p
"""
