"""Broker I/O: subscribing to topics, encoding rows as keyed JSON messages, publishing.

The broker source and sink need Spark's Kafka connector on the classpath.
The message shape (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``) is the same whether messages come from the broker or from a
landed copy, so every decoder and stream job also runs over landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.schemas import MESSAGE, TOPIC_ORDERS
from clickmart.sources.tables import shop_orders

DEFAULT_MAX_OFFSETS = 50_000
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting: str = "latest",
              max_offsets_per_trigger: int = DEFAULT_MAX_OFFSETS, fail_on_data_loss: bool = False) -> DataFrame:
    """A rate-limited stream of the topics' messages.

    Starts at the latest offsets unless ``starting="earliest"``; at most
    ``max_offsets_per_trigger`` offsets go into one micro-batch; offsets that
    vanished (retention, compaction) are skipped unless ``fail_on_data_loss``.
    Restarting from the query's checkpoint resumes after the committed offsets.
    """
    if starting not in ("latest", "earliest"):
        raise ValueError("starting must be 'latest' or 'earliest'")
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load())


def land_messages(messages: DataFrame, folder: str, per_file: int = DEFAULT_MAX_OFFSETS) -> None:
    """Store messages in files of at most ``per_file``, so that a stream can take them in batches of that size."""
    messages.write.option("maxRecordsPerFile", str(per_file)).parquet(folder)


def landed_messages_stream(spark: SparkSession, folder: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed broker messages (Parquet files in ``folder``) read as a stream, in the broker's shape.

    ``key`` and ``value`` become UTF-8 bytes as the broker delivers them.
    Files are the unit of rate limiting here (``maxFilesPerTrigger``);
    ``folder`` may be a glob, so that a table stored as one file can be streamed.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     "topic", "partition", "offset", "timestamp")


def to_messages(df: DataFrame, topic: str = TOPIC_ORDERS, key: str = "user_id") -> DataFrame:
    """Rows as broker messages: ``key`` from a column, ``value`` the whole row as a JSON object.

    NULL fields are left out of the object, nested lists become JSON arrays
    and timestamps ISO text in UTC; parsing ``value`` with the row's schema
    gives the row back.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": JSON_TIMESTAMP})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def publish(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write ``key``/``value``/``topic`` rows to the broker."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_keyed_json_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return to_messages(shop_orders(spark, root), TOPIC_ORDERS)
