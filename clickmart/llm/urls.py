"""URL filtering by rules, and by trust that flows along links between hosts.

A rule decides the pages it fits.  For every other page the host decides:
rank starts at hosts whose pages the rules allow and follows links forward,
divided among the links of each host.  Trust is the share of the rank arriving at a
host that comes from there, so it does not grow with the number of links.
Distrust is the chance that a reader who starts at a host and follows its links
meets a blocked page.  All are walks with restarts over the host graph, run as
joins and sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import frozen
from clickmart.sources.tables import read_table

#: Verdict and prefix (host, then path) of each rule.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased text from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]], value: int) -> Column:
    """Field ``value`` of the longest rule whose host (or a parent of it) and path prefix fit, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, slash, rest = rule[1].partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule[value])))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """One row per linked pair of different hosts: ``src``, ``dst`` and ``share`` of the links of ``src``."""
    targets = F.regexp_extract_all(F.col(html), F.lit("(?i)\\shref\\s*=\\s*[\"']?((?:https?:)?//[^\\s\"'>]+)"), F.lit(1))
    found = (pages.select(F.col(host).alias("src"), F.explode(targets).alias("url"))
             .select("src", host_of(F.regexp_replace("url", "^//", "http://")).alias("dst"))
             .filter("src != '' AND dst != '' AND src != dst")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    totals = found.groupBy("src").agg(F.sum("n").alias("total"))
    return found.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float, rounds: int, every: int = 5) -> DataFrame:
    """``score`` per host after ``rounds`` steps from the ``score`` of ``seeds``.

    Each step restarts at the seeds and sends ``damping`` of every host's score, times the ``share`` of the
    edge, along its edges.  A host keeps at least its own seed.
    """
    seeds = frozen(seeds.select("host", "score"))
    if seeds.isEmpty() or edges.isEmpty():
        return seeds
    scores = seeds
    for step in range(1, rounds + 1):
        sent = (scores.join(edges, scores["host"] == edges["src"])
                .select(F.col("dst").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
        scores = seeds.unionByName(sent).groupBy("host").agg(F.sum("score").alias("score"))
        if step % every == 0:
            scores = frozen(scores)
    return scores


def judge_urls(pages: DataFrame, url: str = "url", html: str = "html", rules: list[tuple[str, str]] = RULES,
               threshold: float = 0.5, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    The longest rule that fits a page decides it.  Other pages are blocked if the distrust of their host
    reaches ``threshold`` and is not less than its trust.  A host's seed is the share of its pages that rules allow
    or block, so a host of which a few sections are blocked is not condemned as a whole.  Pages with a null
    or malformed URL have an empty host and path, fit no rule and are allowed.  Columns that carry one of
    the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "trust", "distrust"]
    placed = pages.drop(*added).withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ruled = placed.withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules, 1),
                                "verdict": fitting_rule(F.col("host"), F.col("path"), rules, 0)})
    shares = frozen(ruled.filter("host != ''").groupBy("host").agg(
        *[F.avg((F.coalesce(F.col("verdict"), F.lit("")) == side).cast("double")).alias(side)
          for side in ("allow", "block")]))
    links = frozen(host_links(placed, "host", html))
    # A reader meets a blocked page on the host itself or, failing that, behind one of its links.
    reversed_links = links.join(shares, links["src"] == shares["host"]).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("share") * (1 - F.col("block"))).alias("share"))
    scored = [spread(shares.filter(seed > 0).select("host", seed.alias("score")), edges, damping, rounds).withColumnRenamed("score", name)
              for seed, name, edges in ((F.col("allow"), "trusted", links), (F.lit(1.0), "any", links),
                                        (F.col("block"), "distrust", reversed_links))]
    # Hosts that are only linked to have no pages, and so no seeds.
    known = reduce(lambda a, b: a.join(b, "host", "full"), [shares.withColumn("seed", F.lit(1.0)), *scored]).fillna(0.0)
    arrived = F.try_divide(F.col("trusted") - F.col("allow"), F.col("any") - F.col("seed"))
    trust = F.greatest(F.col("allow"), damping * F.coalesce(arrived, F.lit(0.0)))
    hosts = known.select("host", trust.alias("trust"), "distrust")
    # Equal shares may differ in their last digits.
    suspect = (F.col("distrust") >= threshold) & (F.col("distrust") >= F.col("trust") - 1e-9)
    judged = ruled.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(suspect, "block").otherwise("allow")))


def urls_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every stored page."""
    return judge_urls(read_table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict")
