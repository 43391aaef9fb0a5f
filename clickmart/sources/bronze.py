"""Bronze readers: inferred JSON lines, partitioned Parquet, format choice, fallback copies."""

from __future__ import annotations

import re
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.json_text import STRICT, is_json_object
from clickmart.operators.ingest import read_bronze_events

CORRUPT = "_corrupt_record"
FORMATS = ("parquet", "json")


class EmptyBronze(Exception):
    """Raised by jobs that must stop, writing nothing, when bronze holds no rows."""


def _key_types(objects: DataFrame) -> dict[str, str]:
    """Type of every key of the JSON objects in ``line``; one row per key reaches the Spark driver."""
    values = objects.select(F.explode(F.from_json("line", "map<string,variant>", STRICT)).alias("key", "value"))
    kinds = values.groupBy("key").agg(F.schema_of_variant_agg("value").alias("kind")).collect()
    types = {}
    for key, kind in kinds:
        kind = re.sub(r"DECIMAL\(\d+,\s*\d+\)|FLOAT", "DOUBLE", kind.replace("OBJECT<", "STRUCT<"))
        types[key] = re.sub(r"\b(VARIANT|VOID)\b", "STRING", kind)
    return types


def _told_apart(keys: list[str]) -> dict[str, str]:
    """A column name for each key: the key, with a number where an earlier one differs only in letter case."""
    names: dict[str, str] = {}
    taken = {key.lower() for key in keys}
    for key in keys:
        clash = key.lower() in {other.lower() for other in names}
        names[key] = next(f"{key}_{n}" for n in count(2) if f"{key}_{n}".lower() not in taken) if clash else key
        taken.add(names[key].lower())
    return names


def scan_json(spark: SparkSession, path: str, with_arrival: bool = False) -> DataFrame:
    """JSON lines with an inferred schema: one row per line, blank lines included.

    A line that is anything but one JSON object lands in ``_corrupt_record``, with all keys NULL.  A key
    holding only integers is bigint, only numbers double, and anything mixed or textual string (a number
    read into a string column is written as JSON).  Columns come in sorted name order; of keys that differ only
    in letter case, later ones get a number (``A``, ``a_2``).
    ``with_arrival`` adds ``ingestion_timestamp`` (the file's modification
    time) and ``source_file`` where the payloads lack them, so incremental
    loads can find new arrivals in raw landings.
    """
    arrived = {"ingestion_timestamp": F.col("_metadata.file_modification_time"), "source_file": F.col("_metadata.file_path")}
    lines = spark.read.text(path).select(F.col("value").alias("line"), *[c.alias(f"_{n}") for n, c in arrived.items()])
    line = F.when(is_json_object(F.col("line")), F.col("line"))
    types = _key_types(lines.select(line.alias("line")).filter("line IS NOT NULL"))
    schema = T.StructType([T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in types.items()])
    # Fields are read by their place, because names that differ only in letter case cannot be told apart.
    placed = T.StructType([T.StructField(f"_{i}", field.dataType) for i, field in enumerate(schema.fields)])
    rows = lines.withColumn("object", F.from_json(line, schema, STRICT).cast(placed) if types else F.lit(None))
    found = {name: F.col(f"object._{i}") for i, name in enumerate(types)}
    found[CORRUPT] = F.when(line.isNull(), F.col("line"))
    named = _told_apart(sorted(found))
    added = [F.col(f"_{name}").alias(name) for name in arrived if with_arrival and name not in types]
    return rows.select(*[found[name].alias(named[name]) for name in named], *added)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Date-partitioned bronze Parquet with ``year``, ``month``, ``day`` restored as ints."""
    return read_bronze_events(spark, path)


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown bronze format {fmt!r}; expected one of {FORMATS}")
    return fmt


def scan_by_format(spark: SparkSession, fmt: str, path: str, with_arrival: bool = False) -> DataFrame:
    """Open bronze in ``fmt`` (parquet or json); any other format fails before reading."""
    check_format(fmt)
    return scan_parquet(spark, path) if fmt == "parquet" else scan_json(spark, path, with_arrival)


def require_rows(df: DataFrame) -> DataFrame:
    """Stop the calling job (``EmptyBronze``) when ``df`` has no rows; reads one row at most."""
    if df.isEmpty():
        raise EmptyBronze("bronze holds no rows")
    return df


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def scan_with_fallback(spark: SparkSession, primary: str, mirror: str, optional: bool = False,
                       schema: T.StructType | None = None) -> DataFrame | None:
    """Read ``primary``; only when that path does not exist, read ``mirror``.

    When neither exists this raises, unless ``optional``, which returns
    ``None`` so callers can skip the marts that need the table.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    for path in (primary, mirror):
        try:
            df = reader.parquet(path)
            if schema is not None:
                # A declared schema defers listing; make a missing path fail here.
                spark.read.parquet(path).schema
            return df
        except AnalysisException as exc:
            if not _is_missing_path(exc):
                raise
    if optional:
        return None
    raise FileNotFoundError(f"neither {primary} nor {mirror} exists")
