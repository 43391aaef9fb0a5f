"""Where a pipeline run stores its tables, and the shared steps of every run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.times import event_time_column
from clickmart.operators.ingest import DAY_KEYS
from clickmart.operators.incremental import touched_dates_of
from clickmart.sources.files import replace_table, write_partitioned


def table_at(root: str, name: str) -> str:
    return os.path.join(root, *name.split("_", 1))


def store(df: DataFrame, root: str, name: str, partitions: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` under ``root`` whole and return it read back from storage."""
    path = table_at(root, name)
    replace_table(df, path, partitions)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_at(root, name))
    except AnalysisException:
        return None


def counts(spark: SparkSession, root: str, names: list[str], mark: str | None = None) -> DataFrame:
    """Row count of each stored table, read back from storage, and the saved mark on every row."""
    rows = []
    for name in names:
        stored = read_stored(spark, root, name)
        rows.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                    if stored is not None else
                    spark.createDataFrame([(name, None)], "table_name string, rows bigint"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    mark_date = dt.date.fromisoformat(mark) if mark else None
    return out.withColumn("mark", F.lit(mark_date).cast("date"))


# Arrival watermark: the latest ingestion time a run has processed, kept as a
# table of one row like the date mark.  If it is lost while it is replaced, the
# next run takes all rows as new, which gives the same tables.

def read_arrival(spark: SparkSession, path: str) -> dt.datetime | None:
    try:
        stored = spark.read.schema("arrived_until timestamp").parquet(path).first()
    except AnalysisException:
        return None
    return stored["arrived_until"] if stored else None


def store_arrival(spark: SparkSession, path: str, until: dt.datetime) -> None:
    spark.createDataFrame([(until,)], "arrived_until timestamp").coalesce(1).write.mode("overwrite").parquet(path)


def replace_parts(rows: DataFrame, path: str, keys: list[str], parts: list[tuple]) -> None:
    """Store ``rows`` in place of the partitions ``parts`` of a table, given by their values of ``keys``.

    ``rows`` must not be read from that table.  Replacing partitions leaves alone those that got no rows, such as
    a day whose last event moved to another day, so these are emptied.
    """
    rows = rows.persist()
    try:
        filled = {tuple(row) for row in rows.select(*keys).distinct().collect()}
        held = {tuple(row) for row in rows.sparkSession.read.schema(rows.schema).parquet(path).select(*keys).distinct().collect()}
        for part in held & set(parts) - filled:
            folder = [f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for key, value in zip(keys, part)]
            rows.limit(0).drop(*keys).write.mode("overwrite").parquet(os.path.join(path, *folder))
        write_partitioned(rows, path, keys, mode="overwrite_partitions")
    finally:
        rows.unpersist()


def refresh_silver_dates(all_rows: DataFrame, new_rows: DataFrame, build_silver, silver_path: str,
                         first_run: bool) -> None:
    """Bring stored silver up to date with ``new_rows`` (already part of ``all_rows``).

    A first run builds silver from everything.  Later runs rebuild only the
    event dates the new rows touch: every copy of an event on those dates is
    deduplicated against all of its copies, wherever they fall, and the
    winners dated on the touched days replace those day partitions.
    """
    if first_run:
        write_partitioned(build_silver(all_rows), silver_path, DAY_KEYS, mode="overwrite")
        return
    dates = touched_dates_of(all_rows, new_rows, whole_sessions=False)
    if not dates:
        return
    on_dates = all_rows.filter(F.to_date(event_time_column(all_rows)).isin(dates))
    ids = on_dates.filter(F.col("event_id").isNotNull()).select("event_id").distinct()
    candidates = all_rows.join(ids, "event_id", "left_semi")
    rebuilt = build_silver(candidates).filter(F.col("event_date").isin(dates))
    replace_parts(rebuilt, silver_path, DAY_KEYS, [(day.year, day.month, day.day) for day in dates])
