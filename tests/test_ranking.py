"""Distributed ntile and percent_rank equal Spark's single-partition window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmart.operators.ranking import with_ntile, with_percent_rank
from clickmart.operators.segments import segment, NTILE_SEGMENTS


def _table(spark, values):
    return spark.createDataFrame([(f"u{i:04d}", v) for i, v in enumerate(values)], "user_id string, v int")


def test_small_case(spark):
    df = _table(spark, [1, 1, 2, 3, 4])
    ranked = with_percent_rank(df, "v", "p")
    ranked = with_ntile(ranked, [F.col("v").asc(), F.col("user_id").asc()], 4, "t")
    rows = sorted((r["user_id"], r["p"], r["t"]) for r in ranked.collect())
    assert [r[1] for r in rows] == [0.0, 0.0, 0.5, 0.75, 1.0]
    assert [r[2] for r in rows] == [1, 1, 2, 3, 4]


def test_one_row_and_all_tied(spark):
    one = with_percent_rank(_table(spark, [7]), "v", "p").collect()
    assert one[0]["p"] == 0.0
    tied = with_percent_rank(_table(spark, [3] * 9), "v", "p").collect()
    assert {r["p"] for r in tied} == {0.0}
    tiles = with_ntile(_table(spark, [3] * 9), [F.col("v"), F.col("user_id")], 4, "t").collect()
    assert sorted(r["t"] for r in tiles) == [1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_matches_builtin_windows(spark):
    rng = random.Random(7)
    for n in (1, 2, 3, 4, 5, 13, 100, 257):
        values = [rng.randint(0, 12) for _ in range(n)]
        df = _table(spark, values).repartition(3)
        ours = with_ntile(df, [F.col("v").desc(), F.col("user_id").asc()], 4, "t")
        ours = with_percent_rank(ours, "v", "p")
        w_tile = Window.orderBy(F.col("v").desc(), F.col("user_id").asc())
        w_rank = Window.orderBy("v")
        theirs = df.select("user_id", F.ntile(4).over(w_tile).alias("t"), F.percent_rank().over(w_rank).alias("p"))
        got = sorted((r["user_id"], r["t"], round(r["p"], 12)) for r in ours.collect())
        want = sorted((r["user_id"], r["t"], round(r["p"], 12)) for r in theirs.collect())
        assert got == want, n


def test_segment_ladder(spark):
    df = spark.createDataFrame([(4, 4, 4), (3, 2, 1), (4, 1, 4), (2, 3, 1), (2, 1, 1), (1, 4, 4), (1, 1, 1)],
                               "r int, f int, m int")
    got = [r[0] for r in df.select(segment(F.col("r"), F.col("f"), F.col("m"), NTILE_SEGMENTS)).collect()]
    assert got == NTILE_SEGMENTS


def test_stacked_scores_match_builtin_windows(spark):
    from clickmart.operators.ranking import with_ntiles, with_percent_ranks
    rng = random.Random(11)
    for n in (1, 3, 4, 9, 101):
        rows = [(f"u{i:04d}", rng.randint(0, 5), rng.randint(0, 3), rng.random() * 10) for i in range(n)]
        df = spark.createDataFrame(rows, "user_id string, a int, b bigint, c double").repartition(3)
        ours = with_ntiles(df, "user_id", [("ta", "a", True), ("tb", "b", False)], 4)
        ours = with_percent_ranks(ours, [("pa", "a"), ("pc", "c")])
        theirs = df.select(
            "user_id",
            F.ntile(4).over(Window.orderBy(F.col("a").asc(), "user_id")).alias("ta"),
            F.ntile(4).over(Window.orderBy(F.col("b").desc(), "user_id")).alias("tb"),
            F.percent_rank().over(Window.orderBy("a")).alias("pa"),
            F.percent_rank().over(Window.orderBy("c")).alias("pc"))
        cols = ["user_id", "ta", "tb", "pa", "pc"]
        got = sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r)
                     for r in ours.select(*cols).collect())
        want = sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r)
                      for r in theirs.select(*cols).collect())
        assert got == want, n
