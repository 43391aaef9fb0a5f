"""Every corpus operator on empty tables, odd rows, very long texts and columns with clashing names; and a whole pipeline run."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm import archives, contamination, language, licenses, mixing, pages, passages, quality, simhash, urls
from tests.llm.test_operators import prose

QUESTION = "how many stone bridges cross the river between the old market and the harbor"
NOTICE = licenses.TEMPLATES[0][1]

TEXTS = [prose(1, 80), prose(1, 80), f"{prose(2, 40)} {QUESTION} {prose(3, 40)}", f"{prose(4, 30)} {NOTICE} {prose(5, 30)}",
         f"{prose(6, 90_000)} {QUESTION} {NOTICE}", "x" * 300_000, None, "", " \n\t", "?!", "é\U0001F600 法国"]
DOCUMENT = "doc_id long, text string, lang string, source string"
PAGE = "page_id long, url string, html string"


def items(docs):
    return docs.sparkSession.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string")


ON_DOCUMENTS = {
    "language": lambda docs: language.identify_stored(docs, docs),
    "near_duplicates": lambda docs: simhash.near_duplicates(docs, width=4, budget=4),
    "passages": passages.cut_repeats,
    "quality": quality.quality_rules,
    "licenses": licenses.scan_licenses,
    "contamination": lambda docs: contamination.find_benchmark_items(docs, items(docs)),
    "mixture": mixing.mixture_of,
}
ON_PAGES = {"text": pages.extract_text, "urls": urls.judge_urls, "archives": archives.page_records}
#: Names that results or steps in between carry as well.
CLASHING = ["lang_pred", "score", "fingerprint", "component_id", "kept", "n_removed", "n_words", "license", "item_id", "domain", "tokens",
            "taken", "host", "path", "rule", "verdict", "n_chars", "archive", "offset", "record", "hash", "pos", "key", "n", "src", "dst",
            "words", "lines", "row", "fp", "node", "root", "exact", "anchor", "body", "count"]


def documents(spark):
    rows = [(i, text, "en" if i % 2 else "de", f"src{i % 3}") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], rows[6], (None, None, None, None), (None, TEXTS[0], None, None)], DOCUMENT)


def web_pages(spark):
    rows = [(i, f"http://h{i % 3}.org/{i}", f"<p>{text}</p><a href='http://h1.org/'>" if text else text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, None, None), (50, "no host", "<<<>"), (51, "://", "&#0;&bogus;<!--")], PAGE)


def held(df, names):
    return sorted(map(str, df.select(*names).collect()))


CASES = [*[(documents, name, job) for name, job in ON_DOCUMENTS.items()], *[(web_pages, name, job) for name, job in ON_PAGES.items()]]


@pytest.mark.parametrize("table,job", [(table, job) for table, _, job in CASES], ids=[name for _, name, _ in CASES])
def test_odd_rows_and_clashing_names(spark, table, job):
    given = table(spark)
    assert job(given.limit(0)).count() == 0
    plain = job(given)
    # What an operator adds stays the same, whatever else the rows carry.
    names = [c for c in plain.columns if c not in {"passes", "part", "taken"}]
    expected = held(plain, names)
    assert expected
    crowded = given.withColumns({name: F.lit(7) for name in CLASHING})
    assert held(job(crowded), names) == expected


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tmp_root, name, stage):
    given = documents(spark).withColumns({"n_chars": F.length("text"), "kept": F.lit(7), "hash": F.lit(None).cast("string")})
    items(given).write.parquet(f"{tmp_root}/benchmark.parquet")
    found = stage(spark, given, tmp_root)
    assert found.columns[:2] == ["doc_id", "text"] and found.count() > 0
    if name != "mixture":
        assert found.columns == given.columns
    assert stage(spark, given.limit(0), tmp_root).count() == 0


def test_a_whole_run_takes_out_what_was_planted_and_keeps_the_rest(spark, tmp_root):
    rng = random.Random(8)
    clean = {i: prose(100 + i, 150) for i in range(40)}
    shared = prose(77, 60)
    near = clean[0].split()
    near[70] = "changed"
    planted = {100: clean[1], 101: " ".join(near), 102: f"{prose(300, 60)} {QUESTION} {prose(301, 60)}",
               103: f"{prose(302, 90)} {shared} {prose(303, 90)}", 104: f"{prose(304, 90)} {shared} {prose(305, 90)}", 105: "12 !", 106: None}
    rows = [(i, text, "en", f"src{i % 2}", len(text or "")) for i, text in [*clean.items(), *planted.items()]]
    rng.shuffle(rows)
    spark.createDataFrame(rows, f"{DOCUMENT}, n_chars int").write.parquet(f"{tmp_root}/documents.parquet")
    items(spark.createDataFrame(rows)).write.parquet(f"{tmp_root}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tmp_root), "stage")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(clean) <= set(kept) and all(kept[i] == text for i, text in clean.items())
    assert set(kept) - set(clean) <= {101, 103, 104}
    assert shared in kept[103] and shared[5:-5] not in kept[104]
    mixed = corpus_pipeline.run(spark, tmp_root)
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= set(kept) and mixed.filter("taken > 0").count() == mixed.count() > 0
