"""Continuous ingest of broker messages into bronze.

Each job decodes with the batch decoders (``operators.decode``) and writes
through a checkpointed sink, so a restart resumes after the last committed
micro-batch, and output appears exactly once.

* ``events_to_bronze``: user events to Parquet by ``year/month/day``, as a
  plain table that compaction may rewrite between two runs of the stream.
* ``orders_to_bronze``: orders with items and net amount by ``year/month``.
* ``events_in_sized_batches``: each micro-batch written as its own unit under
  ``batch_id=<n>`` with ``max(1, rows // 100000)`` files; a retried batch
  replaces its own folder instead of adding to it.
* ``land_raw_json``: valid JSON message values as text lines, at most 500
  per file.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.json_text import is_json
from clickmart.operators.decode import decode_events, decode_orders, only_topic
from clickmart.operators.ingest import BRONZE_EVENT_STORED, DAY_KEYS, read_bronze_events
from clickmart.schemas import TOPIC_ORDERS, TOPIC_USER_EVENTS
from clickmart.sources.files import write_partitioned

DEFAULT_TRIGGER = "300 seconds"
ROWS_PER_FILE = 100_000
RAW_RECORDS_PER_FILE = 500


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def not_yet_stored(batch: DataFrame, path: str) -> DataFrame:
    """Rows of ``batch`` whose message is not in bronze; only the days of the batch are read."""
    spark = batch.sparkSession
    try:
        bronze = read_bronze_events(spark, path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return batch
    days = [F.struct(*[F.lit(value).cast("int").alias(key) for key, value in row.asDict().items()])
            for row in batch.select(*DAY_KEYS).distinct().collect()]
    if not days:
        return batch
    on_days = reduce(or_, [reduce(and_, [F.col(key).eqNullSafe(day[key]) for key in DAY_KEYS]) for day in days])
    return batch.join(bronze.filter(on_days).select("source_file"), "source_file", "left_anti").select(*batch.columns)


def bronze_writer(path: str):
    """A ``foreachBatch`` function that appends each batch to bronze once.

    Only the first batch after a start can have been written before, in part or whole, by a run that stopped
    before it was committed.  Its rows are told by ``source_file``, which names each message's place on the broker.
    """
    started = False

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        write_partitioned(batch if started else not_yet_stored(batch, path), path, DAY_KEYS, mode="append")
        started = True
    return write


def events_to_bronze(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                     available_now: bool = False) -> StreamingQuery:
    place = F.concat_ws("/", "topic", "partition", "offset")
    placed = only_topic(messages, TOPIC_USER_EVENTS).withColumn("source_file", place)
    decoded = decode_events(placed, keep=["source_file"])
    rows = decoded.select(*[f.name for f in BRONZE_EVENT_STORED.fields])
    writer = rows.writeStream.foreachBatch(bronze_writer(path)).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def orders_to_bronze(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                     available_now: bool = False) -> StreamingQuery:
    rows = decode_orders(only_topic(messages, TOPIC_ORDERS))
    writer = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("year", "month"))
    return _trigger(writer, trigger, available_now).start(path)


def files_for(rows: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    return max(1, rows // rows_per_file)


def batch_writer(path: str, rows_per_file: int = ROWS_PER_FILE):
    """A ``foreachBatch`` function writing each batch to its own ``batch_id=<n>`` folder.

    The folder is overwritten, so running a batch id again replaces its
    earlier output.  The batch is cached once because it is counted (to size
    the file count) and then written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            files = files_for(batch.count(), rows_per_file)
            (batch.repartition(files).write.mode("overwrite").option("compression", "snappy")
             .parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def events_in_sized_batches(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                            available_now: bool = False) -> StreamingQuery:
    rows = decode_events(only_topic(messages, TOPIC_USER_EVENTS))
    writer = rows.writeStream.foreachBatch(batch_writer(path)).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def land_raw_json(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                  available_now: bool = False, records_per_file: int = RAW_RECORDS_PER_FILE) -> StreamingQuery:
    """Land valid JSON values of the user-event topic unchanged, one per line."""
    value = F.col("value").cast("string")
    valid = only_topic(messages, TOPIC_USER_EVENTS).filter(is_json(value))
    writer = (valid.select(value.alias("value")).writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", str(records_per_file)))
    return _trigger(writer, trigger, available_now).start(path)
