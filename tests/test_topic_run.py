"""The path from the user-event topic to the marts: several runs, compaction, and writes that were cut off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickmart.operators.ingest import read_bronze_events
from clickmart.operators.maintenance import compact_all, compact_recent, staging_path
from clickmart.plans import topic
from clickmart.plans.storage import table_at
from clickmart.schemas import TOPIC_USER_EVENTS
from clickmart.sources.broker import landed_messages_stream
from clickmart.sources.files import finish_swap, swap_tables
from clickmart.sources.tables import event_messages
from clickmart.streaming.ingest import bronze_writer, events_to_bronze
from tests.compare import assert_same_rows

CLOCKS = ("processing_timestamp", "ingestion_timestamp")


def stored_rows(spark, root, names):
    return {name: sorted(str(r) for r in spark.read.parquet(table_at(root, name)).drop(*CLOCKS).collect()) for name in names}


def test_one_run_equals_sql(spark, sf0001):
    assert_same_rows(topic.topic_to_marts_run_from_tables(spark, sf0001), topic.TOPIC_TO_MARTS_RUN_SQL, sf0001)


def test_split_runs_equal_one_run(spark, sf0001, tmp_root):
    messages = event_messages(spark, sf0001)
    middle = messages.select(F.expr("timestamp_micros(CAST(percentile_disc(0.6) WITHIN GROUP (ORDER BY unix_micros(timestamp)) AS BIGINT))")).first()[0]
    once, split = os.path.join(tmp_root, "once"), os.path.join(tmp_root, "split")
    messages.write.parquet(f"{once}_in/all")
    expected = sorted(map(tuple, topic.run_topic(landed_messages_stream(spark, f"{once}_in/*"), once).collect()))
    for name, part in (("a", F.col("timestamp") <= middle), ("b", F.col("timestamp") > middle), (None, None)):
        if name:
            messages.filter(part).write.parquet(f"{split}_in/{name}")
        found = topic.run_topic(landed_messages_stream(spark, f"{split}_in/*"), split)
    assert sorted(map(tuple, found.collect())) == expected
    assert stored_rows(spark, split, topic.TOPIC_TABLES) == stored_rows(spark, once, topic.TOPIC_TABLES)


def test_streamed_bronze_can_be_compacted_between_runs(spark, sf0001, tmp_root):
    bronze, checkpoint = os.path.join(tmp_root, "bronze"), os.path.join(tmp_root, "checkpoint")
    messages = event_messages(spark, sf0001).filter(F.col("topic") == TOPIC_USER_EVENTS)

    def stream():
        events_to_bronze(landed_messages_stream(spark, f"{tmp_root}/in/*"), bronze, checkpoint, available_now=True).awaitTermination()

    messages.filter("offset % 2 = 0").write.parquet(f"{tmp_root}/in/even")
    stream()
    assert compact_recent(spark, bronze, "2024-12-14", days_back=2)
    compact_all(spark, bronze)
    messages.filter("offset % 2 = 1").write.parquet(f"{tmp_root}/in/odd")
    stream()
    stored = read_bronze_events(spark, bronze)
    assert (stored.count(), stored.select("source_file").distinct().count()) == (messages.count(),) * 2


def test_a_batch_that_was_cut_off_is_completed_once(spark, tmp_root):
    bronze = os.path.join(tmp_root, "bronze")
    rows = spark.range(20).selectExpr("concat('t/0/', id) AS source_file", "CAST(id AS STRING) AS event_id",
                                      "TIMESTAMP '2024-05-01' AS event_timestamp", "2024 AS year", "5 AS month",
                                      "IF(id % 3 = 0, NULL, CAST(id % 3 AS INT)) AS day")
    bronze_writer(bronze)(rows.limit(7), 4)
    write = bronze_writer(bronze)
    write(rows, 4)
    write(rows.withColumn("source_file", F.concat("source_file", F.lit("0000"))), 5)
    assert read_bronze_events(spark, bronze).groupBy("source_file").count().groupBy("count").count().collect() == [(1, 40)]


@pytest.mark.parametrize("renames", [1, 2])
def test_a_swap_that_was_cut_off_is_finished(spark, tmp_root, renames):
    now, new = os.path.join(tmp_root, "now"), os.path.join(tmp_root, "new")
    spark.range(1).write.parquet(now)
    spark.range(2).write.parquet(new)
    os.rename(now, now + "_swapping")
    if renames == 2:
        os.rename(new, now)
    finish_swap(spark, now, new)
    assert (spark.read.parquet(now).count(), spark.read.parquet(new).count()) == (2, 1)
    swap_tables(spark, now, new)
    assert (spark.read.parquet(now).count(), spark.read.parquet(new).count()) == (1, 2)
    assert staging_path(now) == now + "_compacted_tmp"
