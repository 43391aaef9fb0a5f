"""The streaming path from the user-event topic to the lean marts.

Messages that no earlier run has taken are streamed into bronze, bronze is compacted, and the incremental lean
run brings silver, sessions and marts up to date.  Each step finds what is new by itself, so a run that stops
anywhere is completed by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.decode import USER_EVENTS_SQL
from clickmart.operators.incremental import read_mark
from clickmart.operators.maintenance import compact_all, staging_path
from clickmart.plans.lean import LEAN_INCREMENTAL_RUN_SQL, LEAN_TABLES, run_lean, state_paths
from clickmart.plans.storage import counts, read_stored, table_at
from clickmart.schemas import TOPIC_USER_EVENTS
from clickmart.session import scratch_path
from clickmart.sources.files import finish_swap
from clickmart.streaming.ingest import events_to_bronze
from clickmart.streaming.jobs import messages as landed_messages

TOPIC_TABLES = ["bronze_events", *LEAN_TABLES]


def run_topic(messages: DataFrame, root: str) -> DataFrame:
    """Bring every table under ``root`` up to date with a stream of ``messages``; returns their row counts and the mark."""
    spark = messages.sparkSession
    bronze = table_at(root, "bronze_events")
    finish_swap(spark, bronze, staging_path(bronze))
    stream = events_to_bronze(messages, bronze, os.path.join(root, "state", "topic_checkpoint"), available_now=True)
    stream.awaitTermination()
    if any(progress["numInputRows"] for progress in stream.recentProgress):
        compact_all(spark, bronze)
    if read_stored(spark, root, "bronze_events") is not None:
        run_lean(spark, bronze, root)
    return counts(spark, root, TOPIC_TABLES, read_mark(spark, state_paths(root)[0]))


def topic_to_marts_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return run_topic(landed_messages(spark, root), scratch_path(spark, "topic_run"))


# DuckDB SQL stating the same result: the lean run over decoded messages in place of landed events.
TOPIC_TO_MARTS_RUN_SQL = f"""
WITH landed AS (SELECT *, TIMESTAMP '2024-12-14' AS ingestion_timestamp, '' AS source_file FROM ({USER_EVENTS_SQL}) m),
lean AS ({LEAN_INCREMENTAL_RUN_SQL.replace('FROM shop_events', 'FROM landed')})
SELECT * FROM lean
UNION ALL SELECT 'bronze_events', (SELECT count(*) FROM event_messages WHERE topic = '{TOPIC_USER_EVENTS}'),
                 (SELECT max(mark) FROM lean)
"""
