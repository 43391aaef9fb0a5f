"""Byte-level BPE encoding and decoding of texts of any length.

BPE merges bytes only within the pre-tokens that a split pattern cuts a text
into.  A text longer than ``CHUNK`` is cut into chunks that overlap, and the
chunks are split in parallel.  A chunk may begin inside a pre-token, so its first
cuts can be wrong; but the pattern never looks back, so from the first cut that
two neighbours share they agree for good.  The text is parted at those cuts and
the pieces are encoded in parallel.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.common import small_batches, stored
from clickmart.sources.tables import read_table

#: How a text is cut into pre-tokens: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the longest alternative of fixed length needs to see.
LOOKAHEAD = 3
CHUNK, OVERLAP = 32_768, 512


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line per id with its bytes in base64 and its number."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_vocabulary(ranks), special_tokens={})


def cuts(text: str, pattern: str, at_end: bool) -> list[int]:
    """Where a text can be parted: after pre-tokens that are no white space, whose own cut depends on what follows.

    Unless the text ends there too, ends that further text could move are left out.
    """
    found = []
    for token in regex.finditer(pattern, text):
        if not at_end and (token.end() == len(text) or token.start() + LOOKAHEAD > len(text)):
            break
        if not text[token.end() - 1].isspace():
            found.append(token.end())
    return found


def _pieces(long: DataFrame, text: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``_doc``, ``_piece`` and ``_text``: long texts parted between pre-tokens, a chunk or more to a piece."""
    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, body in zip(batch["_doc"].to_pylist(), batch["_text"]):
                body = body.as_py()
                starts = range(0, len(body), chunk)
                yield pa.RecordBatch.from_pydict(
                    {"_doc": pa.array([doc] * len(starts), pa.int64()), "_chunk": pa.array(range(len(starts)), pa.int64()),
                     "_text": pa.array([body[s:s + chunk + overlap] for s in starts], pa.string())})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for body in batch["_text"].to_pylist():
                ends = cuts(body, pattern, at_end=len(body) < chunk + overlap)
                heads.append([e for e in ends if e <= overlap])
                tails.append([e - chunk for e in ends if e > chunk])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             [*batch.schema.names, "_heads", "_tails"])

    chunks = long.select("_doc", F.col(text).alias("_text")).mapInArrow(chunked, "_doc long, _chunk long, _text string")
    cut = chunks.repartition("_doc", "_chunk").mapInArrow(
        split, "_doc long, _chunk long, _text string, _heads array<int>, _tails array<int>")
    order = Window.partitionBy("_doc").orderBy("_chunk")
    # Cuts of a chunk are right from the first one shared with a neighbour whose cuts are right.  Without any, as in a
    # word longer than the overlap, the rest of the text is one piece.
    shared = cut.withColumn("_shared", F.when(F.col("_chunk") == 0, 0).otherwise(
        F.array_min(F.array_intersect("_heads", F.lag("_tails").over(order)))))
    starts = shared.withColumn("_start", F.when(F.every(F.col("_shared").isNotNull()).over(order), F.col("_shared")))
    runs = starts.withColumns({"_piece": F.count("_start").over(order), "_end": F.lead("_start").over(order)})
    joined = runs.groupBy("_doc", "_piece").agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_text", "_end"))).alias("_parts"), F.max("_start").alias("_start"))
    last = F.element_at("_parts", -1)
    whole = F.concat_ws("", F.transform(F.slice("_parts", F.lit(1), F.size("_parts") - 1),
                                        lambda part: F.substring(part["_text"], 1, chunk)),
                        F.when(last["_end"].isNull(), last["_text"]).otherwise(F.substring(last["_text"], F.lit(1), last["_end"] + chunk)))
    return joined.select("_doc", "_piece", F.substring(whole, F.col("_start") + 1, F.length(whole)).alias("_text"))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = PATTERN, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """Add ``ids``, the token ids of each text, and ``n_tokens``, their number.

    The ids are those of encoding each text whole.  Strings that name special tokens are ordinary text.  A null
    or empty text has no ids.  Repeated rows stay; columns of ``docs`` that carry an added name are replaced.
    """
    small_batches(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in {"ids", "n_tokens"} - {text}]
    rows = docs.select(F.struct(*others).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, pattern)
        for batch in batches:
            ids = [encoding.encode_to_numpy(body.as_py(), disallowed_special=()) for body in batch["_text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
            kept = [name for name in batch.schema.names if name != "_text"]
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in kept], pa.ListArray.from_arrays(ends, flat)], [*kept, "ids"])

    def encoded(pieces: DataFrame) -> DataFrame:
        return pieces.mapInArrow(encode, pieces.drop("_text").withColumn("ids", F.array().cast("array<int>")).schema)

    short = encoded(rows.filter(F.length("_text") <= chunk))
    # The number of a row holds for all later steps because it is stored with the row.
    long = stored(rows.filter(F.length("_text") > chunk).withColumn("_doc", F.monotonically_increasing_id()), "long_texts")
    parts = encoded(_pieces(long, "_text", pattern, chunk, overlap).repartition("_doc", "_piece"))
    joined = parts.groupBy("_doc").agg(F.sort_array(F.collect_list(F.struct("_piece", "ids"))).alias("_parts"))
    whole = long.select("_doc", "_row").join(joined, "_doc").select("_row", F.flatten("_parts.ids").alias("ids"))
    out = short.unionByName(whole)
    named = [F.col(f"_row.`{c}`") for c in out.schema["_row"].dataType.names if c != "ids" and c != "n_tokens"]
    return out.select(*named, "ids", F.size("ids").cast("long").alias("n_tokens"))


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; none for null, and an unknown id is an error."""
    small_batches(encoded.sparkSession)
    kept = encoded.drop(*({"decoded"} - {ids}))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in _vocabulary(ranks).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ())) for row in batch[ids]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit(b"")).schema)


def tokens_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token counts, and hashes of the ids and of the decoded bytes, of every stored document.

    ``folder`` holds the rank file; it defaults to the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks).select("doc_id", "n_tokens", "ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
