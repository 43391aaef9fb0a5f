"""Column helpers: event-time parsing, label normalisation and rounded ratios."""

from __future__ import annotations

import datetime as dt

from clickmart.functions import lower_trim, parse_event_time, pct, ratio, title_case


def test_parse_event_time(spark):
    texts = ["2024-06-15T17:59:46.260363", "2024-06-15 17:59:46", "2024-13-01T00:00:00", "1712345678", "",
             "yesterday", "2024-06-15", "2024-06-15T10:00:00Z", None, "2031-01-01T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [dt.datetime(2024, 6, 15, 17, 59, 46, 260363), dt.datetime(2024, 6, 15, 17, 59, 46), None, None,
                   None, None, None, None, None, dt.datetime(2031, 1, 1)]


def test_labels(spark):
    df = spark.createDataFrame([("  ísvald ",), ("PELL-ANSA",), ("marrow  isles",), (" Page_View ",), (None,)], "s string")
    rows = df.select(title_case("s").alias("t"), lower_trim("s").alias("l")).collect()
    assert [r["t"] for r in rows] == ["Ísvald", "Pell-ansa", "Marrow  Isles", "Page_view", None]
    assert [r["l"] for r in rows] == ["ísvald", "pell-ansa", "marrow  isles", "page_view", None]


def test_ratio_and_pct_round_half_up_and_null_on_zero(spark):
    df = spark.createDataFrame([(41, 40), (1, 3), (5, 0), (None, 2)], "a bigint, b bigint")
    rows = df.select(ratio("a", "b").alias("r"), pct("a", "b").alias("p")).collect()
    assert [(r["r"], r["p"]) for r in rows] == [(1.03, 102.5), (0.33, 33.33), (None, None), (None, None)]
