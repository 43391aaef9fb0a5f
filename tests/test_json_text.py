"""Strict JSON: expected values written by hand for texts made up to be nearly right."""

from __future__ import annotations

import os

from clickmart.functions.json_text import is_json, json_fields
from clickmart.operators.decode import decode_page_views
from clickmart.plans.page_views import run_page_views
from clickmart.schemas import ORDER_PAYLOAD, T
from clickmart.sources.bronze import scan_json

FIELDS = T.StructType([T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType()),
                       T.StructField("count", T.IntegerType())])
EXPECTED = [
    ('{"name": " a ", "price": 1, "count": 2, "more": []}', True, (" a ", 1.0, 2)),
    ('{"name": 123, "price": "1.5", "count": 2.0}', True, (None, None, None)),
    ('{"name": "a", "price": "NaN", "count": 99999999999}', True, ("a", None, None)),
    ('{"name": {"b": 1}, "count": "3"}', True, (None, None, None)),
    (' {"name": "x", "name": "x"} ', True, ("x", None, None)),
    ("{'name': 'a'}", False, (None, None, None)),
    ('{"name": "a"} junk', False, (None, None, None)),
    ('{"name": "a"}] junk', False, (None, None, None)),
    ('{"name": "a"}{"name": "b"}', False, (None, None, None)),
    ('{"name": "a"},{"name": "b"}', False, (None, None, None)),
    ('{"name": "a", "price": NaN}', False, (None, None, None)),
    ('{"name": "a"', False, (None, None, None)),
    ('[{"name": "a"}]', True, (None, None, None)),
    ("[]", True, (None, None, None)),
    ("null", True, (None, None, None)),
    ('"{"', True, (None, None, None)),
    ("", False, (None, None, None)),
    (None, False, (None, None, None)),
]


def test_only_whole_objects_and_fields_of_the_declared_type(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(EXPECTED)], "i int, text string")
    rows = json_fields(df, df["text"], FIELDS, keep=["i"]).collect()
    assert {r["i"]: tuple(r)[1:] for r in rows} == {i: fields for i, (_, _, fields) in enumerate(EXPECTED)}
    valid = {r[0]: r[1] for r in df.select("i", is_json(df["text"])).collect()}
    assert valid == {i: whole for i, (_, whole, _) in enumerate(EXPECTED)}


def test_nested_items_keep_their_type_rule(spark):
    text = '{"order_id": "o", "items": [{"product_id": "p", "price": 2, "quantity": 1}, {"product_id": 7, "quantity": "1"}]}'
    df = spark.createDataFrame([(text,)], "text string")
    order = json_fields(df, df["text"], ORDER_PAYLOAD).first()
    assert [tuple(i) for i in order["items"]] == [("p", None, 2.0, 1), (None, None, None, None)]


def test_scan_json_gives_one_row_per_line(spark, tmp_root):
    path = os.path.join(tmp_root, "lines")
    lines = ['{"b": 1, "a": 41.0}', '{"b": 2, "a": "x", "c": null}', '[{"z": 2}, {"z": 3}]', "[]", "", '{"b": 4} junk',
             '{"b": 3, "d": 2.5}', '{"d": 1, "e": {"f": 1}}', "{'b': 1}"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    found = scan_json(spark, path)
    assert [(n, t) for n, t in found.dtypes if n != "e"] == [
        ("_corrupt_record", "string"), ("a", "string"), ("b", "bigint"), ("c", "string"), ("d", "double")]
    rows = found.collect()
    assert len(rows) == len(lines)
    assert [r["_corrupt_record"] for r in rows] == [None, None, *lines[2:6], None, None, lines[8]]
    assert [(r["a"], r["b"], r["d"]) for r in rows if r["_corrupt_record"] is None] == [
        ("41.0", 1, None), ("x", 2, None), (None, 3, 2.5), (None, None, 1.0)]


def test_page_views_count_each_event_once(spark, tmp_root):
    def message(offset, event, time, load, user="u1", page="/A?x=1", referrer='"r"'):
        return ("shop.page-views", 0, offset, "k", f'{{"event_id": "{event}", "user_id": "{user}", "event_timestamp": "{time}", '
                f'"load_time_ms": {load}, "page_url": "{page}", "referrer": {referrer}}}', None)

    # Made-up deliveries: one event sent twice, one with a changed time, a broken one and one without a time.
    rows = [message(0, "a", "2024-05-01T10:00:00", 100), message(1, "a", "2024-05-01T10:00:00", 120),
            message(2, "b", "2024-05-01T10:59:59", 300, "u2", " /a ", '"q"'), message(3, "c", "2024-05-01T10:10:00", '"5"', referrer=5),
            message(4, "d", "n/a", 1), ("shop.page-views", 0, 5, "k", '{"event_id": "e', None)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    assert decode_page_views(messages).count() == 6
    for _ in range(2):
        hourly = [tuple(r)[1:] for r in run_page_views(messages, tmp_root).collect()]
        assert hourly == [(10, "/a", 3, 2, 0, 210.0, 120, 300, "q")]
    assert {r["offset"] for r in spark.read.parquet(f"{tmp_root}/quarantine").collect()} == {4, 5}
