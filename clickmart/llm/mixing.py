"""Mixing of sources to target weights under one token budget.

The budget flows down a tree of domain, language and source.  At every node the
children share it by weight.  A child that cannot use its share, even by
repeating its documents for the allowed number of epochs, leaves the rest to its
siblings.  Only what a whole branch cannot use goes back to the level above.
Each leaf then yields the first tokens of its seeded epochs until its share is
spent.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.common import WORD_PATTERN, sized, stored
from clickmart.sources.tables import read_table

#: Weight of a node among its siblings, by its path from the top; 1 where not given.
WEIGHTS = {"web": 3.0, "books": 1.0, "web/en": 6.0, "web/de": 2.0, "books/en": 4.0}
#: Documents of a leaf are counted in so many slices of their seeded order.
SLICES = 256


def domain_of(source: Column) -> Column:
    """Domain of a source: the feeds src0 to src13 are crawled pages, the others are books."""
    number = F.regexp_extract(source, "^src(\\d{1,6})$", 1).try_cast("int")
    return F.when(number <= 13, "web").when(number > 13, "books").otherwise("other")


def weight_of(path: list[str], weights: dict[str, float]) -> Column:
    """The weight given for a branch; 1 for those without one."""
    key = F.concat_ws("/", *path)
    return F.coalesce(*[F.when(key == name, F.lit(float(value))) for name, value in weights.items()], F.lit(1.0))


def _level_budgets(nodes: DataFrame, parent: list[str], weights: dict[str, float], path: list[str]) -> DataFrame:
    """Split ``budget`` of each parent among its children in proportion to weight, none above ``capacity``.

    Children are ranked by the budget per weight at which they are full.  Those that fill up keep their
    capacity, and the others share what is left.
    """
    weight = weight_of(path[1:], weights)
    siblings = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *path)
    before = siblings.rowsBetween(Window.unboundedPreceding, -1)
    onwards = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    ranked = (nodes.withColumn("weight", weight)
              .withColumn("level", left / F.sum("weight").over(onwards))
              .withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight")))
    # The first child that does not fill up sets the level for itself and all after it.
    opened = F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), *path, "level"))).over(
        Window.partitionBy(*parent))
    share = F.when(F.col("full") | opened.isNull(), F.col("capacity")).otherwise(opened["level"] * F.col("weight"))
    return ranked.withColumn("share", share).select(*path, F.col("share").alias("budget"))


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: Column, epochs: int,
                 weights: dict[str, float]) -> DataFrame:
    """Tokens to take from each leaf; ``leaves`` holds the ``tokens`` available for each path of ``levels``."""
    # Leaves that nothing may be taken from are no capacity of the branches above them.
    open_leaves = leaves.filter(reduce(and_, [weight_of(levels[:depth + 1], weights) > 0 for depth in range(len(levels))]))
    sizes = open_leaves.select(F.lit("all").alias("_root"), *levels, (F.col("tokens") * epochs).alias("capacity"))
    parents = leaves.groupBy(F.lit("all").alias("_root")).agg(budget.alias("budget"))
    for depth in range(len(levels)):
        path = ["_root", *levels[:depth + 1]]
        nodes = sizes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).join(parents, path[:-1])
        parents = _level_budgets(nodes, path[:-1], weights, path)
    return leaves.join(parents.drop("_root"), levels)


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, float], text: str = "text",
        share: float = 1.0, epochs: int = 4, seed: int = 0) -> DataFrame:
    """Documents taken into the mixture, with how often and how far each is read.

    ``levels`` names the tree's levels from the top and says how each follows from a document.  The budget is
    ``share`` of all tokens (words).  Added columns: one per level, ``tokens`` of the text, ``passes`` (how often
    the whole text is read), ``part`` (tokens read in one more pass that the budget cuts short, else 0) and
    ``taken`` (all tokens read).  Documents that the budget does not reach, that have no words, or whose branch
    has weight 0 are left out.  A missing level counts as ``unknown``.  Rows equal in every input column stand at
    the same place of the order, so the budget takes or leaves them together.  Columns of ``docs`` that carry one
    of the added names are replaced.
    """
    names = list(levels)
    order = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))])
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    read = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in {*names, "tokens", "passes", "part", "taken"}],
        *[F.coalesce(value.cast("string"), F.lit("unknown")).alias(name) for name, value in levels.items()],
        words.alias("tokens"), order.alias("_order"))
    counted = stored(read.select(*names, "tokens", "_order").filter("tokens > 0"), "mixing")

    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, share * F.sum("tokens"), epochs, weights).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_passes"),
        F.round(F.col("budget") % F.col("tokens")).cast("long").alias("_rest"))
    budgets = sized(budgets)

    # The last epoch is cut where its running total reaches the rest: first the slice of the seeded order
    # that holds the cut, then the place in this slice.
    place = F.xxhash64(F.lit(seed), F.col("_passes"), F.col("_order"))
    placed = counted.join(budgets, names).withColumn("_place", place).withColumn(
        "_slice", F.shiftright(F.col("_place"), 56).cast("int") + SLICES // 2)
    by_slice = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (placed.groupBy(*names, "_slice", "_rest").agg(F.sum("tokens").alias("n"))
            .withColumn("_before", F.coalesce(F.sum("n").over(by_slice), F.lit(0)))
            .filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("n") >= F.col("_rest")))
            .select(*names, "_slice", "_before"))
    in_slice = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    ends = (placed.join(cuts, [*names, "_slice"]).groupBy(*names, "_rest", "_before", "_place").agg(F.sum("tokens").alias("n"))
            .withColumn("_start", F.col("_before") + F.coalesce(F.sum("n").over(in_slice), F.lit(0)))
            .filter(F.col("_start") < F.col("_rest"))
            .groupBy(*names).agg(F.max(F.struct("_place", "_start")).alias("_end")))
    plan = sized(budgets.join(ends, names, "left").select(
        *names, "_passes", "_rest", F.col("_end._place").alias("_cut"), F.col("_end._start").alias("_start")))

    part = (F.when(place < F.col("_cut"), F.col("tokens"))
            .when(place == F.col("_cut"), F.least(F.col("tokens"), F.col("_rest") - F.col("_start"))).otherwise(0))
    mixed = read.filter("tokens > 0").join(plan, names).withColumn("_part", part)
    whole = F.col("_part") == F.col("tokens")
    return mixed.select(
        *[F.col(f"`{c}`") for c in read.columns if c != "_order"],
        (F.col("_passes") + whole.cast("int")).alias("passes"), F.when(whole, 0).otherwise(F.col("_part")).alias("part"),
        (F.col("_passes") * F.col("tokens") + F.col("_part")).alias("taken")).filter("taken > 0")


def mixture_of(docs: DataFrame) -> DataFrame:
    """The documents mixed by domain, language and source at the production weights."""
    return mix(docs, {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS)


def mixture_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The mixture drawn from all stored documents, without the texts."""
    return mixture_of(read_table(spark, root, "documents")).drop("text")
