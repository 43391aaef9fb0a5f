"""File sinks and round trips: partitioned Parquet, JSON lines, CSV, mirrored copies.

Writes into date partitions are clustered with the ``rebalance`` hint on the
partition keys: adaptive execution then sizes each write task to the
advisory partition size, splitting a heavy day across tasks instead of
sending it all to one, and merging small days.  ``maxRecordsPerFile`` caps
file sizes as a second guard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")
MAX_RECORDS_PER_FILE = 5_000_000


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Cluster rows by ``keys`` for writing, letting adaptive execution split skew."""
    return df.hint("rebalance", *keys) if keys else df.hint("rebalance")


def write_partitioned(df: DataFrame, path: str, keys: list[str] | None = None, mode: str = "append",
                      in_order: bool = False) -> None:
    """Write Snappy Parquet partitioned by ``keys``.

    ``append`` adds files; ``overwrite`` replaces everything under ``path``;
    ``overwrite_partitions`` replaces only the partitions present in ``df``.
    ``in_order`` writes the rows as they come, without a shuffle, for rows read from a table with the same ``keys``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    keys = list(keys or [])
    writer = ((df if in_order else clustered(df, keys)).write.option("compression", "snappy")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if mode == "overwrite_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("append")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partitions: list[str] | None = None, in_order: bool = False) -> None:
    """Replace a stored table whole; no file or partition of the old version survives."""
    write_partitioned(df, path, partitions, mode="overwrite", in_order=in_order)


def _moves(spark: SparkSession, *paths: str):
    """The file system of ``paths``, and each path in its form."""
    located = [spark._jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    return located[0].getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), *located


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def finish_swap(spark: SparkSession, current: str, other: str) -> None:
    """Carry out what a stopped ``swap_tables`` of the same two tables left to do, if anything."""
    files, now, new, aside = _moves(spark, current, other, current.rstrip("/") + "_swapping")
    if files.exists(aside):
        if not files.exists(now):
            _move(files, new, now)
        _move(files, aside, new)


def swap_tables(spark: SparkSession, current: str, other: str) -> None:
    """Exchange two stored tables by renaming their folders; no file is copied or deleted.

    Each folder is whole at every moment.  A run that stops between the renames is completed by ``finish_swap``.
    """
    finish_swap(spark, current, other)
    files, now, aside = _moves(spark, current, current.rstrip("/") + "_swapping")
    _move(files, now, aside)
    finish_swap(spark, current, other)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read partitioned Parquet with a declared schema (partition columns typed as declared)."""
    return spark.read.schema(schema).parquet(path)


def write_json_lines(df: DataFrame, path: str, files: int = 1) -> None:
    """Write one JSON object per row into at most ``files`` files (NULL fields are omitted)."""
    if files < 1:
        raise ValueError("files must be at least 1")
    df.coalesce(files).write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header, then read it back with ``df``'s own schema.

    Values holding commas, quotes or line breaks are quoted with quotes
    doubled inside, and records may span lines on reading; NULL is an empty
    field, so an empty string would read back as NULL.
    """
    options = {"header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(maxRecordsPerFile="1000000", **options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(multiLine="true", **options).csv(path)


def write_mirrored(df: DataFrame, primary: str, mirror: str, partitions: list[str] | None = None) -> None:
    """Store identical copies of one computation in two places.

    The table is written to the primary path first, then copied from those
    files to the mirror, so both copies hold the same rows even when the
    computation is not deterministic (clock columns) and it runs only once.
    A failure of the mirror write leaves the primary complete and is raised.
    """
    replace_table(df, primary, partitions)
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(primary) if not partitions else spark.read.parquet(primary)
    try:
        replace_table(stored.select(*df.columns), mirror, partitions)
    except Exception as exc:
        raise RuntimeError(f"mirror copy at {mirror} failed; primary copy at {primary} is complete") from exc
