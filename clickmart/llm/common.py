"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.session import scratch_path, shared_root

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

#: Rows a table may have to be sent whole to every executor.
BROADCAST_ROWS = 200_000


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Bound the text that one Arrow batch brings into a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def frozen(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df``: its lineage is cut and lost executors do not recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, frozen, and marked for broadcast only if it has at most ``rows`` rows."""
    kept = frozen(df)
    return F.broadcast(kept) if kept.limit(rows + 1).count() <= rows else kept


