"""Encoding of parted texts against encoding each text whole, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from clickmart.llm import tokens

SIGNS = ["a", "b", "'", "s", "re", " ", "  ", "\n", "\t", "1", "é", "中", "!", "..", "　", "'ll", "\U0001F600", "word"]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole(ranks):
    encoding = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=tokens._vocabulary(ranks), special_tokens={})
    return lambda text: encoding.encode_ordinary(text or "")


def test_parted_texts_have_the_ids_of_whole_ones(spark, ranks, whole):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.choice([0, 1, 30, 200, 600]))) for _ in range(400)]
    texts += [None, "x" * 700, "x" * 700, " " * 300, "<|endoftext|>" * 20, "one two " * 200]
    rows = [(i if i % 50 else None, text, "old") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "id int, text string, ids string")
    found = tokens.encode_texts(docs, ranks, chunk=64, overlap=12)
    assert found.columns == ["id", "text", "ids", "n_tokens"]
    got = [(r["id"], r["text"], list(r["ids"]), r["n_tokens"]) for r in found.collect()]
    expected = [(i, text, whole(text), len(whole(text))) for i, text, _ in [*rows, rows[-1]]]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_default_chunks_and_round_trip(spark, ranks, whole):
    long = " ".join(f"word{i}, it's {i * 7}\n" for i in range(9_000))
    docs = spark.createDataFrame([(1, long), (2, "café \U0001F600"), (3, None), (4, "")], "id int, text string")
    decoded = tokens.decode_ids(tokens.encode_texts(docs, ranks), ranks)
    found = {r["id"]: r for r in decoded.collect()}
    assert len(long) > 2 * tokens.CHUNK and list(found[1]["ids"]) == whole(long)
    assert {i: bytes(r["decoded"]).decode() for i, r in found.items()} == {1: long, 2: "café \U0001F600", 3: "", 4: ""}


def test_empty_table_and_null_ids(spark, ranks):
    docs = spark.createDataFrame([], "text string")
    assert tokens.encode_texts(docs, ranks).count() == 0
    rows = spark.createDataFrame([(None,), ([],), ([0, 1],)], "ids array<int>")
    assert sorted(bytes(r["decoded"]) for r in tokens.decode_ids(rows, ranks).collect()) == [b"", b"", b'!"']
