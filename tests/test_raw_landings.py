"""Raw landings whose keys or types change, damaged tables, and runs repeated over the same selection."""

from __future__ import annotations

import json
import os

from clickmart.operators.reports import table_counts
from clickmart.plans.rich import run_rich_mode
from clickmart.plans.storage import table_at
from clickmart.sources.bronze import scan_json


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(map(json.dumps, lines)))


def test_keys_that_differ_in_letter_case_stay_apart(spark, tmp_root):
    write_lines(tmp_root, "lines.json", [{"a": 1, "A": "x"}, {"a": 2, "a_2": True}])
    found = scan_json(spark, tmp_root)
    assert found.columns == ["A", "_corrupt_record", "a_3", "a_2"]
    assert sorted(found.select("A", "a_3", "a_2").collect(), key=str) == sorted([("x", 1, None), (None, 2, True)], key=str)


def event(i, price):
    """A made-up event."""
    return {"event_id": f"e{i}", "user_id": "U", "session_id": "S", "action": "purchase", "price": price,
            "event_timestamp": f"2024-05-0{i}T10:00:00", "product_id": "P"}


def test_json_runs_with_changing_types_share_silver(spark, tmp_root):
    raw, root = os.path.join(tmp_root, "raw"), os.path.join(tmp_root, "run")
    write_lines(raw, "1.json", [event(1, 2.5)])
    run_rich_mode(spark, raw, root, "full", "2024-06-01", fmt="json")
    write_lines(raw, "2.json", [event(2, "3.5")])
    for _ in range(2):
        rows = {r["table_name"]: r["rows"] for r in run_rich_mode(spark, raw, root, "full", "2024-06-01", fmt="json").collect()}
    silver = spark.read.parquet(table_at(root, "silver_events"))
    assert rows["silver_events"] == 2 and sorted(r["price"] for r in silver.collect()) == [2.5, 3.5]
    assert spark.read.parquet(table_at(root, "landing_selected")).count() == 2


def test_a_damaged_table_counts_null(spark, tmp_root):
    good, bad = os.path.join(tmp_root, "good"), os.path.join(tmp_root, "bad")
    spark.range(3).write.parquet(good)
    spark.range(3).coalesce(1).write.parquet(bad)
    name = next(f for f in os.listdir(bad) if f.endswith(".parquet"))
    # A file cut short, made up for this test.
    with open(os.path.join(bad, name), "r+b") as file:
        file.truncate(40)
    os.remove(os.path.join(bad, f".{name}.crc"))
    found = table_counts(spark, {"good": good, "bad": bad, "missing": os.path.join(tmp_root, "none")})
    assert sorted(map(tuple, found.collect())) == [("bad", None), ("good", 3), ("missing", None)]
