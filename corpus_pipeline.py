"""Training corpus from stored documents, in stages that each keep what passes.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the data set's
tables, and returns documents; its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import contamination, language, mixing, passages, simhash
from clickmart.llm.common import stored
from clickmart.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with its predicted language; those without any letters go."""
    found = language.identify_stored(docs, docs).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: one with the smallest id, or without any if none has an id."""
    # Ids may be null or shared by different texts, so rows are told apart by their content as well.
    named = docs.withColumn("_row", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content")))
    classes = simhash.near_duplicates(named, doc_id="_row", width=4, budget=4)
    first = classes.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; documents of which nothing is left go.

    Documents of which nothing was cut stay as they are, with an empty text in place of a null one.
    """
    kept = passages.cut_repeats(docs)
    # A cut may part the bytes of one character: what is left of it is dropped.
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.translate(F.make_valid_utf8(whole), "\uFFFD", ""))
    left = kept.withColumn("text", text).filter((F.col("n_removed") == 0) | F.col("text").rlike("\\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, whether or not they have an id of their own."""
    named = docs.withColumn("_row", F.xxhash64(*docs.columns))
    found = contamination.find_benchmark_items(named, read_table(spark, sf_dir, "benchmark"), doc_id="_row")
    return named.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the mixture of sources, with how often each document is read; null texts and those without words are never drawn."""
    return mixing.mixture_of(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
