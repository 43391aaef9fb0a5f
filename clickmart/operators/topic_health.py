"""Health of the message topics: lost offsets, unreadable messages, repeated deliveries and delays.

None of these stops a stream, so they are counted here, per topic and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.json_text import is_json_object, json_fields
from clickmart.functions.times import parse_event_time, time_sql
from clickmart.schemas import TOPIC_METRICS, TOPIC_ORDERS
from clickmart.session import scratch_path
from clickmart.sources.files import replace_table
from clickmart.sources.tables import event_messages

PARTITION = ["topic", "partition"]
LATE_AFTER_SEC = 300
PERCENTS = {50: "median_delay_sec", 99: "p99_delay_sec"}
#: An hour, a second and a microsecond: each width is a multiple of the next.
WIDTHS = (3_600_000_000, 1_000_000, 1)

TIME_FIELDS = ["order_timestamp", "timestamp", "event_timestamp"]


def message_facts(messages: DataFrame) -> DataFrame:
    """Place, digest of the text, readability and delay in microseconds of each message.

    The delay runs from the time in the payload to the broker's own; it is NULL without a valid time.
    """
    value = F.col("value").cast("string")
    placed = messages.select(*PARTITION, "offset", "key", F.sha2(value, 256).alias("digest"), value.alias("value"),
                             F.coalesce(~is_json_object(value), F.lit(True)).alias("unreadable"),
                             F.unix_micros("timestamp").alias("sent"))
    times = T.StructType([T.StructField(name, T.StringType()) for name in TIME_FIELDS])
    read = json_fields(placed, F.col("value"), times, [*PARTITION, "offset", "key", "digest", "unreadable", "sent"])
    stated = (F.when(F.col("topic") == TOPIC_ORDERS, F.col("order_timestamp"))
              .when(F.col("topic") == TOPIC_METRICS, F.col("timestamp")).otherwise(F.col("event_timestamp")))
    return read.withColumn("delay", F.col("sent") - F.unix_micros(parse_event_time(stated))).drop("sent", *TIME_FIELDS)


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: list[int]) -> DataFrame:
    """Per ``keys`` and percent, the smallest value of a whole number that at least so many percent do not exceed.

    The values are counted in wide ranges first, then only inside the range that holds the answer.  So no task
    ever has to hold, or sort, all values of a key.
    """
    known = rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    wanted = (known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .select(*keys, "n", F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent"))
              .select(*keys, "percent", F.expr("(n * percent + 99) div 100").alias("place"), F.lit(0).cast("long").alias("low")))
    inside = F.lit(0).cast("long")
    for width in WIDTHS:
        low = F.col("v") - F.pmod(F.col("v"), F.lit(width))
        ranges = (known.withColumns({"low": inside, "next": low}).join(wanted, [*keys, "low"])
                  .groupBy(*keys, "percent", "place", "next").agg(F.count(F.lit(1)).alias("n")))
        so_far = F.sum("n").over(Window.partitionBy(*keys, "percent").orderBy("next"))
        wanted = (ranges.withColumn("so_far", so_far).filter("so_far >= place AND so_far - n < place")
                  .select(*keys, "percent", (F.col("place") - F.col("so_far") + F.col("n")).alias("place"), F.col("next").alias("low")))
        inside = low
    return wanted.select(*keys, "percent", F.col("low").alias(value))


def topic_health(facts: DataFrame) -> DataFrame:
    """One row per topic and partition of ``message_facts``, whose offsets occur once in a partition.

    A message is a repeat if an earlier one of its partition has the same key and the same text.
    """
    n = F.count(F.lit(1))
    texts = facts.groupBy(*PARTITION, "key", "digest").agg(
        n.alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"), F.count_if("unreadable").alias("unreadable"),
        F.count_if(F.col("delay") > LATE_AFTER_SEC * 1_000_000).alias("late"))
    repeats = F.when(F.col("digest").isNotNull(), F.col("n") - 1).otherwise(0)
    totals = texts.groupBy(*PARTITION).agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.sum("unreadable").alias("unreadable"), F.sum(repeats).alias("repeated"), F.sum("late").alias("late_messages"))
    delays = exact_percentiles(facts, PARTITION, "delay", list(PERCENTS)).groupBy(*PARTITION).agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("delay"))) / 1e6).alias(name) for p, name in PERCENTS.items()])
    return totals.join(delays, PARTITION, "left").select(
        *PARTITION, "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "unreadable", "repeated", *PERCENTS.values(), "late_messages")


def topic_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    # Messages are read and parsed once; the report passes over the few facts about them several times.
    path = scratch_path(spark, "message_facts")
    facts = message_facts(event_messages(spark, root))
    replace_table(facts, path)
    return topic_health(spark.read.schema(facts.schema).parquet(path))


# DuckDB SQL stating the same result.
def _text_sql(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"


TOPIC_AUDIT_SQL = f"""
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM event_messages),
stated AS (
  SELECT *, CASE topic WHEN '{TOPIC_ORDERS}' THEN {_text_sql('order_timestamp')}
                       WHEN '{TOPIC_METRICS}' THEN {_text_sql('timestamp')} ELSE {_text_sql('event_timestamp')} END AS told,
         value IS NOT NULL AND row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") > 1 AS again
  FROM parsed),
delayed AS (SELECT *, (epoch_us("timestamp") - epoch_us({time_sql('told')})) / 1e6 AS delay FROM stated)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, count(*) FILTER (WHERE j IS NULL) AS unreadable,
       count(*) FILTER (WHERE again) AS repeated, quantile_disc(delay, 0.5) AS median_delay_sec,
       quantile_disc(delay, 0.99) AS p99_delay_sec, count(*) FILTER (WHERE delay > {LATE_AFTER_SEC}) AS late_messages
FROM delayed GROUP BY topic, "partition"
"""
