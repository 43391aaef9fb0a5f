"""Readers and writers: inferred JSON, CSV and JSON round trips, keyed messages, fallbacks, write modes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmart.schemas import BRONZE_ORDER, PRODUCT, USER
from clickmart.sources.bronze import EmptyBronze, require_rows, scan_by_format, scan_json, scan_with_fallback
from clickmart.sources.broker import to_messages
from clickmart.sources.files import csv_roundtrip, read_json_lines, write_json_lines, write_partitioned


def test_scan_json_types_and_corrupt_lines(spark, tmp_root):
    path = os.path.join(tmp_root, "raw")
    os.makedirs(path)
    # Made-up landing lines: a price sent as text, a non-object, a truncated object.
    lines = ['{"a": 1, "price": 12.5, "n": null}', '{"a": 2, "price": "13", "n": null}', "[1, 2, 3]",
             '{"a": 3, "pr', '{"a": 4, "b": "x"}']
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = scan_json(spark, path)
    assert df.columns == ["_corrupt_record", "a", "b", "n", "price"]
    types = dict(df.dtypes)
    assert types["a"] == "bigint" and types["price"] == "string" and types["n"] == "string"
    rows = df.collect()
    # Brute force: every line that parses to an object gives its fields; the rest are corrupt.
    objects = []
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        objects.append(value if isinstance(value, dict) else None)
    assert len(rows) == len(lines)
    assert sorted(r["_corrupt_record"] for r in rows if r["_corrupt_record"]) == sorted(
        line for line, obj in zip(lines, objects) if obj is None)
    assert sorted(r["price"] for r in rows if r["price"] is not None) == ["12.5", "13"]


def test_scan_by_format_rejects_unknown_and_stops_on_empty(spark, tmp_root):
    with pytest.raises(ValueError):
        scan_by_format(spark, "PARQUET", tmp_root)
    empty = spark.createDataFrame([], "a int")
    with pytest.raises(EmptyBronze):
        require_rows(empty)


def test_fallback_reads_mirror_only_when_primary_is_missing(spark, tmp_root):
    users = spark.createDataFrame([("U1", "u", None, dt.date(2024, 1, 1), "Norvalia", None, "25-34", "vip")], USER)
    primary, mirror = os.path.join(tmp_root, "p"), os.path.join(tmp_root, "m")
    users.write.parquet(mirror)
    assert scan_with_fallback(spark, primary, mirror).count() == 1
    assert scan_with_fallback(spark, primary, os.path.join(tmp_root, "none"), optional=True) is None
    with pytest.raises(FileNotFoundError):
        scan_with_fallback(spark, primary, os.path.join(tmp_root, "none"))
    os.makedirs(primary)
    with open(os.path.join(primary, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception) as info:
        scan_with_fallback(spark, primary, mirror).collect()
    assert not isinstance(info.value, FileNotFoundError)


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_root):
    # Made-up products with commas, quotes, a line break and a very long name.
    rows = [("P1", 'say "hi", twice', "home", None, 1.25, None, 3, None, dt.date(2020, 2, 29)),
            ("P2", "line\nbreak", None, "x", 1e-7, 2.0, None, 4.5, None),
            ("P3", "z" * 5000, "books", "a,b", 123456789.125, 0.1, 10**12, 1.0, dt.date(1999, 12, 31))]
    df = spark.createDataFrame(rows, PRODUCT)
    back = csv_roundtrip(df, os.path.join(tmp_root, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_lines_keep_items_and_micros(spark, tmp_root):
    # Made-up orders: an exact repeat, NULL fields and an empty item list.
    ts = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    items = [("P1", "a", 1.5, 2), ("P2", None, 3.0, 1)]
    rows = [("O1", "U1", "n", "S1", "2024-05-01T09:00:00", "order", 2, 4.5, None, 1.0, "card", "pending", "X", items, ts),
            ("O1", "U1", "n", "S1", "2024-05-01T09:00:00", "order", 2, 4.5, None, 1.0, "card", "pending", "X", items, ts),
            ("O2", None, None, None, "n/a", "order", 0, 0.0, 0.1, None, None, None, None, [], ts)]
    df = spark.createDataFrame(rows, BRONZE_ORDER)
    path = os.path.join(tmp_root, "json")
    write_json_lines(df, path, files=1)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) <= 1
    back = read_json_lines(spark, path, df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_keyed_messages_parse_back_to_the_row(spark):
    # Made-up orders, one with every optional field NULL.
    ts = dt.datetime(2024, 5, 1, 10, 0, 0, 5)
    rows = [("O1", "U1", "n", "S1", "2024-05-01T09:00:00", "order", 1, 9.5, 0.1, 1.0, "card", "done", "X",
             [("P1", "a", 9.5, 1)], ts),
            ("O2", None, None, None, None, None, None, None, None, None, None, None, None, None, ts)]
    df = spark.createDataFrame(rows, BRONZE_ORDER)
    messages = to_messages(df, "shop.orders")
    assert [r["key"] for r in messages.collect()] == ["U1", None]
    assert "user_id" not in messages.collect()[1]["value"]
    back = messages.select(F.from_json("value", BRONZE_ORDER, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
                           .alias("r")).select("r.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_write_modes(spark, tmp_root):
    df = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)], "v int, year int, month int")
    path = os.path.join(tmp_root, "t")
    write_partitioned(df.filter("month = 1"), path, ["year", "month"], "append")
    write_partitioned(df, path, ["year", "month"], "append")
    assert spark.read.parquet(path).count() == 3
    write_partitioned(df, path, ["year", "month"], "overwrite_partitions")
    assert spark.read.parquet(path).count() == 2
    write_partitioned(df.filter("month = 2"), path, ["year", "month"], "overwrite")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(ValueError):
        write_partitioned(df, path, ["year"], "upsert")
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(tmp_root, "missing")).count()


def test_mirror_failure_keeps_primary_and_is_raised(spark, tmp_root):
    from clickmart.sources.files import write_mirrored
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    blocker = os.path.join(tmp_root, "blocker")
    with open(blocker, "w") as fh:
        fh.write("a file where the mirror's parent folder should be")
    primary, mirror = os.path.join(tmp_root, "primary"), os.path.join(blocker, "mirror")
    with pytest.raises(RuntimeError):
        write_mirrored(df, primary, mirror)
    assert sorted(map(tuple, spark.read.parquet(primary).collect())) == [(1, "a"), (2, "b")]


def test_json_arrival_columns(spark, tmp_root):
    path = os.path.join(tmp_root, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write('{"event_id": "e1"}\n')
    df = scan_json(spark, path, with_arrival=True)
    row = df.collect()[0]
    assert row["source_file"].endswith("part-0.json") and row["ingestion_timestamp"] is not None
    assert "ingestion_timestamp" not in scan_json(spark, path).columns
