"""Products that visitors look at together, and what to show each visitor next.

Two products are related by how many sessions hold both.  Sessions of usual size are paired product by product.
A session that holds much of the catalogue would give far too many pairs, and most of them would be alike: products
that occur in the same large sessions differ only in how often they occur at all.  So these are treated as one
class, and only the best few of a class can be among the most related products of anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.enrich import ENRICH_RICH_SQL, silver_rich
from clickmart.session import scratch_path
from clickmart.sources.files import replace_table
from clickmart.sources.tables import shop_events, shop_products

SESSION = ["user_id", "session_id"]
#: The most products of a session that are paired one by one.
USUAL = 50


def products_touched(events: DataFrame, keys: list[str]) -> DataFrame:
    """Each product of each group of ``keys`` once, without automated traffic."""
    return events.filter(F.col("product_id").isNotNull() & ~F.col("is_bot")).select(*keys, "product_id").distinct()


def _pairs(held: DataFrame) -> DataFrame:
    """``product_id``, ``related_id`` and ``together`` for products that share a session, in both directions."""
    sessions = held.groupBy(*SESSION).agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    first = sessions.select("products", F.posexplode("products").alias("at", "a"))
    pairs = (first.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    directions = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")])
    return pairs.select(F.inline(directions), "together")


def _add_large_sessions(pairs: DataFrame, held: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``pairs`` with the sessions of ``held`` counted too, and with every new pair that can be among the ``k`` best.

    Of products that share equally many sessions with another one, those in the fewest sessions are the most similar.
    """
    # Products with equal hashes over their sessions are in the same ones; the least of them names the class.
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *SESSION)).alias(f"h{seed}") for seed in (1, 2)]
    marked = held.groupBy("product_id").agg(*hashes)
    names = marked.groupBy("h1", "h2").agg(F.min("product_id").alias("class"))
    classes = marked.join(names, ["h1", "h2"]).select("product_id", "class")
    where = held.join(names.select(F.col("class").alias("product_id")), "product_id", "left_semi")
    shared = (where.withColumnRenamed("product_id", "class").join(where.withColumnRenamed("product_id", "other"), SESSION)
              .groupBy("class", "other").agg(F.count(F.lit(1)).alias("shared")))

    others = classes.select(F.col("product_id").alias("related_id"), F.col("class").alias("other"))
    # One more than asked for, as a product is not related to itself.
    rarest = F.row_number().over(Window.partitionBy("other").orderBy("related_sessions", "related_id"))
    few = known.join(others, "related_id").withColumn("place", rarest).filter(F.col("place") <= k + 1)
    rarest = F.row_number().over(Window.partitionBy("class", "shared").orderBy("related_sessions", "related_id"))
    best = shared.join(few, "other").withColumn("place", rarest).filter(F.col("place") <= k + 1)
    new = classes.join(best, "class").filter("product_id != related_id").select("product_id", "related_id", F.col("shared").alias("together"))

    counted = (pairs.join(classes, "product_id", "left").join(others, "related_id", "left").join(shared, ["class", "other"], "left")
               .select("product_id", "related_id", (F.col("together") + F.coalesce("shared", F.lit(0))).alias("together")))
    # A pair found both ways has its full count in ``counted``, which is the greater one.
    return counted.unionByName(new).groupBy("product_id", "related_id").agg(F.max("together").alias("together"))


def related_products(events: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of the catalogue most similar to each product, from rich silver ``events``.

    Similarity is the share of sessions with either product that hold both.  Equal ones rank by the sessions that
    hold both, then by id.  A product that shares no session with another has no rows.
    """
    spark = events.sparkSession
    path = scratch_path(spark, "session_products")
    width = F.count(F.lit(1)).over(Window.partitionBy(*SESSION))
    replace_table(products_touched(events, SESSION).withColumn("width", width), path)
    held = spark.read.parquet(path)
    sessions = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    known = products.select(F.col("product_id").alias("related_id"), F.col("product_name").alias("related_name")).join(
        sessions.select(F.col("product_id").alias("related_id"), F.col("sessions").alias("related_sessions")), "related_id")
    pairs, large = _pairs(held.filter(F.col("width") <= USUAL)), held.filter(F.col("width") > USUAL)
    if not large.isEmpty():
        pairs = _add_large_sessions(pairs, large, known.drop("related_name"), k)
    either = F.col("sessions") + F.col("related_sessions") - F.col("together")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("together"), "related_id")
    return (pairs.join(known, "related_id").join(sessions, "product_id").withColumn("similarity", F.col("together") / either)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("product_id", "rank", "related_id", "related_name", F.col("together").alias("sessions_together"), "similarity"))


def recommend_products(events: DataFrame, related: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that most of a user's products are related to, among those the user has not touched yet.

    ``related`` holds the related products of each product.  Equal ones rank by their greatest similarity, then by
    id.  A user whose products lead to no other has no rows.
    """
    touched = products_touched(events, ["user_id"])
    led_to = touched.join(related.select("product_id", "related_id", "similarity"), "product_id").select(
        "user_id", F.col("related_id").alias("product_id"), "similarity")
    # What the user has touched takes part as rows without a similarity, and takes its product out.
    both = touched.withColumn("similarity", F.lit(None).cast("double")).unionByName(led_to)
    candidates = (both.groupBy("user_id", "product_id")
                  .agg(F.count("similarity").alias("reasons"), F.max("similarity").alias("best_similarity"),
                       F.count_if(F.col("similarity").isNull()).alias("touched")).filter("touched = 0"))
    best = Window.partitionBy("user_id").orderBy(F.desc("reasons"), F.desc("best_similarity"), "product_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(products.select("product_id", "product_name"), "product_id").select(
        "user_id", "rank", "product_id", "product_name", "reasons", "best_similarity")


def related_products_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return related_products(silver_rich(shop_events(spark, root)), shop_products(spark, root))


# DuckDB SQL stating the same result.
RELATED_PRODUCTS_SQL = f"""
WITH held AS (SELECT DISTINCT user_id, session_id, product_id FROM ({ENRICH_RICH_SQL}) e WHERE product_id IS NOT NULL AND NOT is_bot),
n AS (SELECT product_id, count(*) AS sessions FROM held GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS sessions_together
  FROM held a JOIN held b USING (user_id, session_id) WHERE a.product_id <> b.product_id GROUP BY ALL),
scored AS (
  SELECT pairs.product_id, related_id, p.product_name AS related_name, sessions_together,
         sessions_together / (a.sessions + b.sessions - sessions_together) AS similarity
  FROM pairs JOIN shop_products p ON p.product_id = related_id JOIN n a ON a.product_id = pairs.product_id JOIN n b ON b.product_id = related_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, sessions_together DESC, related_id) AS INTEGER) AS rank,
       related_id, related_name, sessions_together, similarity
FROM scored QUALIFY rank <= 10
"""
