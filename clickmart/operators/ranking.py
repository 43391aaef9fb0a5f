"""Exact global ranking without a single-partition window.

A window ordered over the whole table (``ntile``, ``percent_rank``) makes
Spark move every row into one task.  These operators compute the same
numbers in parallel:

1. range-partition the rows on the sort key, so each task holds one
   contiguous slice of the order (Spark samples the key to balance slices;
   a sort key made unique with a tie-breaker also splits a huge tie group);
2. freeze that assignment with a reliable checkpoint, so every later use
   sees the same slices even if tasks are retried;
3. sum the weight of each slice (one row per slice, a bound set by the
   partition count, so it is safe to broadcast) and turn the slice totals
   into offsets;
4. add the running sum inside each slice to its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import shared_root


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_sum(df: DataFrame, order: list[Column], weight: Column | None = None,
               before: str = "__before", total: str = "__total") -> DataFrame:
    """Add ``before`` (sum of ``weight`` over rows strictly earlier in ``order``)
    and ``total`` (sum over all rows).  ``order`` must be a total order."""
    spark = df.sparkSession
    shared_root(spark)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    tagged = (df.withColumn("__w", w)
              .repartitionByRange(_partitions(df), *order)
              .withColumn("__slice", F.spark_partition_id()))
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy("__slice").agg(F.sum("__w").alias("__slice_total"))
    # One row per slice: the window below runs over at most the partition count.
    ordered = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    slices = slices.select(
        "__slice",
        F.coalesce(F.sum("__slice_total").over(ordered), F.lit(0)).alias("__offset"),
        F.sum("__slice_total").over(everything).alias(total),
    )
    inside = Window.partitionBy("__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum("__w").over(inside), F.lit(0)))
    out = local.join(F.broadcast(slices), "__slice")
    return out.withColumn(before, F.col("__offset") + F.col("__local")).drop("__slice", "__w", "__offset", "__local")


def with_ntile(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """``ntile(tiles)`` over the whole table in ``order`` (a total order):
    rows split into ordered tiles, the first ``n mod tiles`` one row larger."""
    ranked = prefix_sum(df, order)
    rn = F.col("__before") + 1
    n = F.col("__total")
    q = F.floor(n / tiles).cast("bigint")
    r = n % tiles
    big = r * (q + 1)
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(r + F.floor((rn - 1 - big) / q) + 1)
    return ranked.withColumn(name, tile.cast("int")).drop("__before", "__total")


def with_percent_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """``percent_rank()`` ascending by ``value`` over the whole table:
    (r - 1) / (n - 1) where r is 1 plus the rows with a smaller value, and 0 when n is 1.

    Only the histogram of distinct values is ranked; it is joined back on
    the value (Spark's adaptive join handles a value held by many rows).
    """
    hist = df.groupBy(F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = prefix_sum(hist, [F.col("__v").asc_nulls_first()], F.col("__cnt"))
    ranked = ranked.select(
        "__v",
        F.when(F.col("__total") > 1, F.col("__before") / (F.col("__total") - 1)).otherwise(F.lit(0.0))
        .cast("double").alias(name))
    joined = df.join(ranked, df[value].eqNullSafe(ranked["__v"]), "left")
    return joined.drop("__v")


def _tile(rn: Column, n: Column, tiles: int) -> Column:
    q = F.floor(n / tiles).cast("bigint")
    r = n % tiles
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(r + F.floor((rn - 1 - big) / q) + 1)


def with_ntiles(df: DataFrame, key: str, specs: list[tuple[str, str, bool]], tiles: int = 4) -> DataFrame:
    """Several ``ntile(tiles)`` scores in one ranking pass.

    ``specs`` holds ``(output, column, ascending)`` for integral columns; ties
    are broken by ``key`` ascending, which must be unique.  The metrics are
    stacked into one table ordered by (metric, value, key), so one
    range-partitioned prefix sum numbers all of them; a descending metric is
    ranked on its negated value, with NULLs kept last as a descending sort
    keeps them.
    """
    parts = []
    for i, (_, column, ascending) in enumerate(specs):
        c = F.col(column).cast("bigint")
        parts.append(df.select(
            F.col(key).alias("__key"), F.lit(i).alias("__m"),
            (c.isNotNull() if ascending else c.isNull()).cast("int").alias("__null"),
            (c if ascending else -c).alias("__k")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    ranked = prefix_sum(stacked, [F.col("__m").asc(), F.col("__null").asc(), F.col("__k").asc_nulls_first(),
                                  F.col("__key").asc_nulls_first()])
    n = (F.col("__total") / len(specs)).cast("bigint")
    rn = F.col("__before") - F.col("__m") * n + 1
    scored = ranked.select("__key", "__m", _tile(rn, n, tiles).cast("int").alias("__tile"))
    pivot = scored.groupBy("__key").agg(*[F.max(F.when(F.col("__m") == i, F.col("__tile"))).alias(name)
                                          for i, (name, _, _) in enumerate(specs)])
    return df.join(pivot, df[key].eqNullSafe(pivot["__key"]), "left").drop("__key")


def with_percent_ranks(df: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
    """Several ascending ``percent_rank()`` columns, ``specs`` = ``(output, column)``.

    The value histograms of all metrics are stacked and ranked in one pass;
    each histogram has one row per distinct value.
    """
    hists = []
    for i, (_, column) in enumerate(specs):
        hists.append(df.groupBy(F.col(column).cast("double").alias("__v"))
                     .agg(F.count(F.lit(1)).alias("__cnt")).withColumn("__m", F.lit(i)))
    stacked = hists[0]
    for h in hists[1:]:
        stacked = stacked.unionByName(h)
    ranked = prefix_sum(stacked, [F.col("__m").asc(), F.col("__v").asc_nulls_first()], F.col("__cnt"))
    n = (F.col("__total") / len(specs)).cast("bigint")
    smaller = F.col("__before") - F.col("__m") * n
    ranked = ranked.select("__m", "__v", F.when(n > 1, smaller / (n - 1)).otherwise(F.lit(0.0)).cast("double")
                           .alias("__p"))
    out = df
    for i, (name, column) in enumerate(specs):
        one = ranked.filter(F.col("__m") == i).select(F.col("__v").alias(f"__v{i}"), F.col("__p").alias(name))
        out = out.join(one, F.col(column).cast("double").eqNullSafe(F.col(f"__v{i}")), "left").drop(f"__v{i}")
    return out
