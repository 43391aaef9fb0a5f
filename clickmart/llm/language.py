"""Language identification with string kernels.

Two texts are alike if they use the same character n-grams, however often: the
blended-spectrum presence kernel adds the normalised overlap of their n-gram
sets for each n.  A kernel ridge regression per language, one against the rest,
is fitted in the space spanned by a few landmark texts (the Nystroem method).
N-grams are hashed to a fixed number of slots, so texts become rows of a matrix
and whole batches are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.common import sized, small_batches
from clickmart.sources.tables import read_table

#: Lengths of the n-grams, and the slots (a power of two) that the n-grams of each length are hashed to.
GRAMS, SLOTS = (1, 2, 3, 4), 8192
#: Label of texts that have no letters.
UNKNOWN = "und"
_MIX = np.uint32(2654435761)


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(text: str, letter: np.ndarray) -> np.ndarray:
    """Which n-gram slots a text uses, one row per n-gram length; all empty if it has no letters.

    Only letters count, in lower case; whatever stands between words becomes one space.
    """
    used = np.zeros((len(GRAMS), SLOTS), bool)
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = letter[points]
    if not letters.any():
        return used
    points = np.where(letters, points, np.uint32(32))[letters | np.append(True, letters[:-1])]
    hashed = np.zeros(len(points), np.uint32)
    for n in range(1, min(max(GRAMS), len(points)) + 1):
        hashed = hashed[:len(points) - n + 1] * np.uint32(16777619) ^ points[n - 1:]
        if n in GRAMS:
            used[GRAMS.index(n), (hashed * _MIX) >> np.uint32(33 - SLOTS.bit_length())] = True
    return used


def kernel_rows(used: np.ndarray) -> np.ndarray:
    """Presence as matrix rows whose dot products are the kernel: each n-gram length counts alike."""
    size = np.sqrt(np.maximum(used.sum(axis=2, keepdims=True), 1) * len(GRAMS)).astype(np.float32)
    return (used / size).reshape(len(used), -1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the weight of every n-gram slot for each of them."""
    languages: tuple[str, ...]
    weights: np.ndarray


def fit(labels: list[str], packed: list[bytes], landmarks: int, ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression over landmarks that are dealt evenly over the languages."""
    languages = tuple(sorted(set(labels)))
    shape = (-1, len(GRAMS), SLOTS)
    bits = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
    rank = np.array([labels[:i].count(x) for i, x in enumerate(labels)])
    chosen = np.argsort(rank, kind="stable")[:landmarks]
    marks = kernel_rows(np.unpackbits(bits[chosen], axis=1).reshape(shape))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    project = vectors[:, solid] / np.sqrt(values[solid])
    features = np.concatenate([
        kernel_rows(np.unpackbits(bits[i:i + 128], axis=1).reshape(shape)) @ marks.T @ project
        for i in range(0, len(bits), 128)])
    target = np.array([[x == language for language in languages] for x in labels], np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(labels) * np.eye(features.shape[1]), features.T @ target)
    # The kernel with each landmark is a dot product, so landmarks and coefficients fold into one matrix.
    return LanguageModel(languages, (marks.T @ (project @ solved)).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400,
          landmarks: int = 256, ridge: float = 1e-4) -> LanguageModel | None:
    """Fit a model on at most ``per_language`` texts of each language, chosen by hash; None without any."""
    key = F.xxhash64(text)
    usable = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike("\\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), key.alias("key"))
    # Texts are picked by key alone, so only the chosen ones are ever moved.
    picked = (usable.select("lang", "key").distinct()
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
              .filter(F.col("rank") <= per_language).drop("rank"))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(presence(t.as_py(), letter.value)).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["key"], pa.array(rows, pa.binary())], ["lang", "key", "used"])

    small_batches(labelled.sparkSession)
    letter = labelled.sparkSession.sparkContext.broadcast(letter_table())
    sample = (usable.join(sized(picked), ["lang", "key"]).select("lang", "key", "text")
              .mapInArrow(used, "lang string, key long, used binary").dropDuplicates(["lang", "key"])
              .orderBy("key", "lang").collect())
    return fit([r["lang"] for r in sample], [bytes(r["used"]) for r in sample], landmarks, ridge) if sample else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", block: int = 64) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    A null text or one without letters gets the language ``und`` and score 0, as does every text if there is
    no model.  Of languages that score alike, the first by name is taken.  Columns of ``docs`` that carry one of
    the added names are replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    kept = docs.drop("lang_pred", "score")
    languages, weights = (model.languages, model.weights) if model else ((), None)
    shared = spark.sparkContext.broadcast((weights, letter_table()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, letter = shared.value
        for batch in batches:
            names, scores = [], []
            for start in range(0, batch.num_rows, block):
                used = np.stack([presence(t.as_py() or "", letter) for t in batch[text][start:start + block]])
                readable = used.any(axis=(1, 2)) & bool(languages)
                if not readable.any():
                    names += [UNKNOWN] * len(used)
                    scores += [0.0] * len(used)
                    continue
                found = kernel_rows(used) @ weights
                best = found.argmax(axis=1)
                names += [languages[b] if ok else UNKNOWN for b, ok in zip(best, readable)]
                scores += np.where(readable, np.clip(found.max(axis=1), 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)


def held_out(doc_id: str) -> Column:
    """Documents kept out of training: a fixed quarter by checksum of the id; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_stored(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of ``docs`` with a model trained on the part of ``labelled`` that is not held out."""
    return identify(docs, train(labelled.filter(F.col("doc_id").isNotNull() & ~held_out("doc_id"))))


def languages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every stored document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    return identify_stored(docs.select("doc_id", "text"), docs).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
