"""Search for benchmark questions in documents, re-parameterised copies included.

Numbers, names and units are replaced by typed placeholders, so a question asked
again with other values has the same template.  Windows of template words are
joined by hash, and so are windows of the words as they are, for questions that
are short, consist of values, or are copied without their capitals.  A passage matches if it holds enough of a question's windows in
order, and if most names that recur in the question recur in the passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import let, sized
from clickmart.sources.tables import read_table

UNITS = ("mm|cm|km|kg|mg|lb|oz|ml|litres?|liters?|metres?|meters?|miles?|feet|inches|grams?|tons?|hours?|minutes?|"
         "seconds?|days?|weeks?|months?|years?|dollars?|euros?|pounds?|cents?|percent|degrees?")
#: Marks the words that become placeholders; the letter after it is the type.
MARK = "\x01"
#: What separates words: everything but letters, digits and marks.
SEPARATORS = "[^\\p{L}\\p{N}\\x01]+"
#: Letters of scripts written without spaces (Thai to Khmer, kana, Han); each counts as a word.
UNSPACED = "[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}]"


OPENERS = ("A|After|All|An|And|Are|As|At|Before|But|By|Calculate|Can|Compute|Did|Do|Does|During|Each|Every|Find|For|From|Given|"
           "He|Her|His|How|If|In|Is|It|Its|Let|My|No|Of|On|One|Our|She|Since|So|Solve|Some|Suppose|That|The|Their|Then|There|"
           "These|They|This|Those|To|Two|Was|We|What|When|Where|Which|While|Who|Whose|Why|Will|With|Write|You|Your")


def _marked(text: Column) -> Column:
    """Text in which each number, unit after a number, and capitalised word inside a sentence is marked by type."""
    valued = F.regexp_replace(text, f"(?i)([0-9])\\s?({UNITS})\\b", f"$1 {MARK}u$2")
    valued = F.regexp_replace(valued, "(?<![\\w\\x01])[0-9](?:[0-9.,:/]*[0-9])?", f"{MARK}n$0")
    numbered = F.when(text.rlike("[0-9]"), valued).otherwise(text)
    inside = F.regexp_replace(numbered, " (?=\\p{Lu}\\p{Ll})(?<=[\\p{Ll}0-9,;] )", f" {MARK}p")
    # A sentence begins with a capital anyway: there, words that often begin one are no names.
    return F.regexp_replace(inside, f"(?=\\p{{Lu}}\\p{{Ll}})(?<![^.!?\\n] |\\S)(?!(?:{OPENERS})\\b)", f"{MARK}p")


def _template(word: Column) -> Column:
    """The word, or only its mark and type if it is a value."""
    return F.when(F.startswith(word, F.lit(MARK)), F.substring(word, 1, 2)).otherwise(word)


def _plain(word: Column) -> Column:
    """The word without mark and type."""
    return F.when(F.startswith(word, F.lit(MARK)), F.substring(word, 3, 1 << 30)).otherwise(word)


def question_windows(df: DataFrame, text: str, keep: list[str], width: int, shorter: list[int], whole: bool) -> DataFrame:
    """One row per window: the ``keep`` columns, ``pos``, the words from there on, and whether it is ``exact``, its width ``n`` and ``hash``.

    Every ``width`` words give an exact window, and one of their template if it has at least two fixed words: with
    fewer it says too little.  Exact windows of the ``shorter`` widths are added; if ``whole``, only those that are
    all of their text.  One or two words count only if they are all of their text.
    """
    marked = F.lower(_marked(F.coalesce(F.col(text), F.lit(""))))
    spaced = F.when(marked.rlike(UNSPACED), F.regexp_replace(marked, UNSPACED, " $0 ")).otherwise(marked)
    split = df.select(*keep, F.split(F.trim(F.regexp_replace(spaced, SEPARATORS, " ")), " ").alias("words"))
    # Zipping the words with themselves, shifted, keeps every step in compiled code.
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(width)]
    window = [F.col(f"w.w{k}") for k in range(width)]
    values = sum((F.startswith(w, F.lit(MARK)).cast("int") for w in window), F.lit(0))
    full = window[-1].isNotNull()
    kinds = [(False, width, full & (values <= width - 2), F.xxhash64(*map(_template, window))),
             (True, width, full, F.xxhash64(*map(_plain, window)))]
    for n in shorter:
        fits = window[n - 1].isNotNull() & ((F.col("size") == n) if whole or n < 3 else F.lit(True))
        kinds.append((True, n, fits, F.xxhash64(*map(_plain, window[:n]))))
    hashes = F.array(*[F.struct(F.lit(exact).alias("exact"), F.lit(n).alias("n"), F.when(fits, value).alias("hash"))
                       for exact, n, fits, value in kinds])
    return (split.select(*keep, F.size("words").alias("size"), F.posexplode(F.arrays_zip(*shifted)).alias("pos", "w"))
            .filter(window[0] != "").select(*keep, "pos", "w", F.explode(hashes).alias("h"))
            .filter("h.hash IS NOT NULL").select(*keep, "pos", "w", "h.*"))


def _values(window: str, width: int) -> Column:
    """The words of a window that stand behind placeholders, in order, each with the word after it."""
    words = [F.col(f"{window}.w{k}") for k in range(width)]
    pairs = [F.struct(word.alias("value"), after.alias("next")) for word, after in zip(words, [*words[1:], F.lit(None).cast("string")])]
    return F.filter(F.array(*pairs), lambda w: F.startswith(w["value"], F.lit(MARK)))


def _clashes(slots: Column) -> Column:
    """How many of the distinct (``slot``, ``said``) give a slot yet another value."""
    return F.size(slots) - F.size(F.array_distinct(F.transform(slots, lambda s: s["slot"])))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", width: int = 5,
                         containment: float = 0.8, max_clashes: float = 0.25) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``n_windows`` of the item, ``n_found`` in the document, ``containment``
    (their ratio, at least ``containment``) and ``n_changed``, the values that differ from the benchmark's.
    An item is searched for by the templates of its windows and by their exact words without case; of the two, the
    search that finds more of it counts.  A copy may hold any values, but a number that the item repeats before the
    same word must be repeated in the copy, and of its pairs of asked and given names at most the share ``max_clashes``
    may give a name of the item yet another name.  Different values of the item may coincide in the copy.
    An item shorter than ``width`` words is one window, and one or two words are found only in a document that holds nothing else.  Null and empty texts match nothing.  Rows that share an id count as one document or item; a null id is an id like any other.
    """
    asked = question_windows(benchmark, item_text, [item_id], width, list(range(1, width)), True).select(
        F.col(item_id).alias("item_id"), F.col("pos").alias("item_pos"), "exact", "n", "hash", _values("w", width).alias("asked"))
    asked = sized(asked.distinct())
    totals = asked.groupBy(F.col("item_id").alias("_item"), F.col("exact").alias("_exact")).agg(
        F.countDistinct("item_pos").alias("n_windows"))
    shorter = [r["n"] for r in asked.filter(F.col("n") < width).select("n").distinct().collect()]
    # Rows that share an id may hold copies with different names at the same place.
    told = docs.withColumn("_text", F.xxhash64(text))
    said = question_windows(told, text, [doc_id, "_text"], width, shorter, False).withColumnRenamed(doc_id, "doc_id")
    # Exact windows have no values to compare.
    pairs = F.when(~F.col("exact"), F.arrays_zip("asked", F.transform(_values("w", width), lambda w: w["value"]).alias("said"))).otherwise(F.array())
    hits = said.join(asked, ["exact", "n", "hash"]).select(
        "doc_id", "_text", "item_id", "exact", "item_pos", (F.col("pos") - F.col("item_pos")).alias("shift"), pairs.alias("pairs"))
    # Windows of one copy of a question share their shift; each copy has values of its own.
    copies = hits.groupBy("doc_id", "_text", "item_id", "exact", "shift").agg(
        F.collect_set("item_pos").alias("found"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("values"))
    # A question may hold one number twice by chance, but hardly before the same word.
    def slots(kind: str, slot) -> Column:
        chosen = F.filter("values", lambda p: F.startswith(p["asked"]["value"], F.lit(MARK + kind)))
        named = F.transform(chosen, lambda p: F.struct(slot(p["asked"]).alias("slot"), p["said"].alias("said")))
        return F.array_distinct(F.filter(named, lambda s: s["slot"].isNotNull()))

    numbers = let(slots("n", lambda asked: F.concat(asked["value"], F.lit(" "), asked["next"])), _clashes) == 0
    names = let(slots("p", lambda asked: asked["value"]), lambda found: _clashes(found) <= max_clashes * F.size(found))
    consistent = numbers & names
    changed = F.size(F.array_distinct(F.transform(F.filter("values", lambda p: p["asked"]["value"] != p["said"]),
                                                  lambda p: F.struct(p["asked"]["value"], p["said"]))))
    found = (copies.filter(consistent)
             .select("doc_id", "item_id", "exact", changed.alias("changed"), F.explode("found").alias("pos"))
             .groupBy("doc_id", "item_id", "exact")
             .agg(F.countDistinct("pos").alias("n_found"), F.max("changed").alias("n_changed")))
    matched = found.join(totals, F.col("item_id").eqNullSafe(F.col("_item")) & (F.col("exact") == F.col("_exact")))
    share = (F.col("n_found") / F.col("n_windows")).alias("containment")
    best = F.max(F.struct(share, "exact", "n_windows", "n_found", "n_changed")).alias("best")
    return matched.groupBy("doc_id", "item_id").agg(best).filter(F.col("best.containment") >= containment).select(
        "doc_id", "item_id", "best.n_windows", "best.n_found", "best.containment", "best.n_changed")


def contamination_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
