"""Line-first quality rules for documents.

Every line is judged on its own: lines of symbols, menus, shouting, repeated
lines, legal boilerplate and lines without the punctuation of prose are taken
out.  A document that loses too much of its text that way is rejected.  All
rules are SQL expressions over one row, so the job is a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import WORD_PATTERN, let
from clickmart.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: A line of prose ends like this, or is a heading of at most HEADING_WORDS words.
SENTENCE_END = "[.!?:;\\u2026\\u3002\\uFF01\\uFF1F][\"'\\u201D\\u2019\\u00BB)\\]]*$"
HEADING_WORDS = 12
#: So many short lines in a row without such an end are no headings but a menu.
MENU_LINES = 4
#: Phrases of notices that site templates put on every page.  A notice has one for every NOTICE_WORDS words or fewer.
NOTICE_WORDS = 40
BOILERPLATE = ("(?i)(all rights reserved|terms of (use|service)|privacy policy|cookie|enable javascript|"
               "licensed under|released under the|sign up for|subscribe to our|click here)")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        # Equal windows become neighbours when sorted by hash; each repeated window covers
        # three words, less what the next repeated window covers as well.
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.array_sort(F.transform(
            F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"])),
            lambda x: x["i"])))
        spans = let(starts, lambda s: F.transform(
            s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    windows = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, counted).otherwise(0)


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.translate(line, " \t", "")) + 1


def _is_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(6)).rlike(SENTENCE_END)


def prose_lines(lines: Column) -> Column:
    """The lines that pass, without menus: MENU_LINES or more short lines in a row that are no sentences."""
    def kept(marks: Column) -> Column:
        # Of the seven lines around one, four in a row always include it.
        return F.filter(lines, lambda line, i: ~F.contains(F.substring(marks, i + 1, 2 * MENU_LINES - 1), F.lit("m" * MENU_LINES))
                        & line_passes(line))

    short = F.transform(lines, lambda line: F.when((_n_words(line) <= HEADING_WORDS) & ~_is_sentence(line), "m").otherwise("."))
    return let(F.concat(F.lit("." * (MENU_LINES - 1)), F.array_join(short, "")), kept)


def line_passes(line: Column, max_symbols: float = 0.1, max_shouts: float = 0.3, max_bars: float = 0.1) -> Column:
    """Whether a line reads as prose: no symbol noise, shouting, menu bars or site notices, and punctuated."""
    length = F.length(line)

    def share_of(rest: Column, limit: float, whole: Column) -> Column:
        return length - F.length(rest) <= limit * whole

    n_words = _n_words(line)
    punctuated = _is_sentence(line) | (n_words <= HEADING_WORDS)
    notice = F.when(line.rlike(BOILERPLATE), NOTICE_WORDS * F.regexp_count(line, F.lit(BOILERPLATE)) >= n_words).otherwise(False)
    return (punctuated & share_of(F.replace(line, F.lit("!!"), F.lit("")), 2 * max_shouts, n_words)
            & share_of(F.translate(line, "|\u00BB\u203A\u2022", ""), max_bars, n_words)
            & share_of(F.translate(line, SYMBOLS, ""), max_symbols, length)
            & ~notice)


def quality_rules(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_pct: int = 50,
                  max_lost: float = 0.5) -> DataFrame:
    """Add the cleaned text, line and word counts, and the verdict of every document.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``clean_text`` (the lines that pass, in order).  ``kept`` is false if
    the text has under ``min_words`` words, if over ``max_repeat_pct`` percent of them lie in repeated
    three-word windows, or if the lines that fail hold over ``max_lost`` of the characters in its
    distinct lines.  A null or empty text counts as no words and is rejected.  Other columns are passed on; those that carry one
    of the added names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # A line is compared with those before it by keeping the first of each.
    first_lines = F.array_distinct(lines)
    counts = let(_words(body), lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeats")))
    measured = docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.words").cast("long"),
        "word_chars": F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.repeats").cast("long"),
        "clean_text": F.concat_ws("\n", prose_lines(first_lines)),
    }).drop("_counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    # Repeats are not held against a document twice: the loss is measured on distinct lines.
    enough = F.length("clean_text") >= (1 - max_lost) * F.length(F.concat_ws("\n", first_lines))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & enough})


def quality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every stored document."""
    return quality_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
